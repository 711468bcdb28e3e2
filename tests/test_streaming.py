"""Streaming results equal the batch results whatever the arrival order, batch size or restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stakeflow import jobs
from stakeflow.operators.storage import FoldedBatches
from stakeflow.plans import feeds
from stakeflow.sources.schemas import SCHEMAS
from tests.oracle import normalized


def _split(spark, df, folder, parts, seed):
    """Write ``df`` as ``parts`` files in shuffled order, returning their paths in arrival order."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}")
        shuffled.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, src_paths, dest, upto):
    """Move the first ``upto`` prepared files into the watched folder."""
    os.makedirs(dest, exist_ok=True)
    for path in src_paths[:upto]:
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                target = os.path.join(dest, os.path.basename(path) + ".parquet")
                if not os.path.exists(target):
                    os.link(os.path.join(path, f), target)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_streams_read_tables_stored_as_folders(spark, sf0001, work):
    for name in ("block", "tx", "tx_out", "tx_in", "tx_metadata"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{work}/{name}.parquet")
    for name in set(SCHEMAS) - {"block", "tx", "tx_out", "tx_in", "tx_metadata"}:
        os.symlink(f"{sf0001}/{name}.parquet", f"{work}/{name}.parquet")
    for job in (jobs.stream_epoch_stats, jobs.stream_utxo_state, jobs.stream_latest_prices, jobs.stream_hot_address_alert):
        rows = normalized(job(spark, work).collect())
        assert rows and rows == normalized(job(spark, sf0001).collect())


def test_short_runs_come_to_fold(spark, work):
    for n in range(6):  # every run starts anew and writes one batch
        log = FoldedBatches(spark, work, "n long", lambda df: df, fold_every=2)
        log.write(spark.range(n, n + 1).toDF("n"), n)
    assert any(name.startswith("base-") for name in os.listdir(work))
    assert sorted(r.n for r in log.read().collect()) == list(range(6))
