import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from stakeflow.sources.ingest import LEDGER_INGEST_SQL, ingest_ledger
from stakeflow.sources.ledger import SchemaMismatch, jdbc_split_options, read_table
from stakeflow.sources.schemas import LEDGER_TABLES
from tests.oracle import assert_same


def test_ingest_report_and_quarantine(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="ingest-")
    report = ingest_ledger(spark, odd_dir, out)
    assert_same(report, odd_dir, LEDGER_INGEST_SQL)
    for name in LEDGER_TABLES:
        source = read_table(spark, odd_dir, name)
        first = source.columns[0]
        quarantined = spark.read.parquet(f"{out}/quarantine/{name}")
        stored = spark.read.parquet(f"{out}/tables/{name}.parquet")
        assert quarantined.count() == source.where(F.col(first).isNull()).count()
        assert stored.count() == source.where(F.col(first).isNotNull()).count()
    assert os.path.isdir(f"{out}/tables/epoch_stake.parquet/epoch_no=300")


def test_type_mismatch_fails(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="mismatch-")
    for name in LEDGER_TABLES:
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), folder)
    os.remove(os.path.join(folder, "reward.parquet"))
    (read_table(spark, sf0001, "reward").withColumn("amount", F.col("amount").cast("double"))
     .coalesce(1).write.parquet(os.path.join(folder, "reward_tmp")))
    part = [f for f in os.listdir(os.path.join(folder, "reward_tmp")) if f.endswith(".parquet")][0]
    shutil.move(os.path.join(folder, "reward_tmp", part), os.path.join(folder, "reward.parquet"))
    with pytest.raises(SchemaMismatch):
        ingest_ledger(spark, folder, tempfile.mkdtemp(prefix="ingest-"))


def test_jdbc_split_covers_every_id_once():
    options = jdbc_split_options("tx_out", 5, 1004, 64)
    assert options["partitionColumn"] == "id"
    # Spark's ranges are [lowerBound, upperBound) stretched at both ends, so every id lands in one task.
    assert (int(options["lowerBound"]), int(options["upperBound"])) == (5, 1005)
    assert options["numPartitions"] == "64"
    assert int(options["fetchsize"]) > 0


def test_jdbc_split_small_and_empty_tables():
    assert jdbc_split_options("pool_hash", 1, 3, 64)["numPartitions"] == "3"
    empty = jdbc_split_options("pool_hash", None, None, 64)
    assert "partitionColumn" not in empty and empty["dbtable"] == "pool_hash"


def test_repeated_rows_counted_within_repeated_ids(spark):
    from stakeflow.sources.ingest import _repeated_rows

    # Made-up rows: exact copies, one id with two different rows, NULL ids with copies, and a unique row.
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "x"), (None, "x"), (None, "y"),
            (3, "d"), (3, "d"), (3, "d")]
    df = spark.createDataFrame(rows, "id long, v string")
    got = spark.range(1).select(_repeated_rows(df).alias("r")).first().r
    assert got == len(rows) - len(set(rows)) == 4
    unique = spark.createDataFrame([(1, "a"), (2, "a")], "id long, v string")
    assert spark.range(1).select(_repeated_rows(unique).alias("r")).first().r == 0
