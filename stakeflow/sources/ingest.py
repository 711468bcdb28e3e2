"""Typed ingest of the ledger tables with a data-quality report.

Each table is read with its declared schema (a column of another type fails
the job), rows with a NULL id go to a quarantine folder, and the rest is
stored unchanged, epoch tables partitioned by epoch so later epoch filters
prune files. The report counts the whole input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.operators.context import broadcast_within
from stakeflow.sources.ledger import read_table
from stakeflow.sources.schemas import EPOCH_PARTITION, LEDGER_TABLES, REFERENCES


def _dangling(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """One-row count of rows whose references point at missing ids (a row counts once)."""
    df = tables[name]
    refs = REFERENCES.get(name, [])
    if not refs:
        return df.sparkSession.range(1).select(F.lit(0).cast("long").alias("dangling_refs"))
    rows = df.select(*[F.col(c).alias(f"_ref{i}") for i, (c, _) in enumerate(refs)])
    missing = []
    for i, (_, target) in enumerate(refs):
        ids = tables[target].select(F.col("id").alias(f"_hit{i}")).distinct().withColumn(f"_ok{i}", F.lit(True))
        rows = rows.join(ids, rows[f"_ref{i}"] == ids[f"_hit{i}"], "left")
        missing.append(F.col(f"_ref{i}").isNotNull() & F.col(f"_ok{i}").isNull())
    any_missing = reduce(lambda a, b: a | b, missing)
    return rows.agg(F.count(F.when(any_missing, 1)).cast("long").alias("dangling_refs"))


def _repeated_rows(df: DataFrame) -> Column:
    """Rows equal to another row counted before them, without shuffling whole rows.

    Equal rows share their first column (the id), so only ids seen more than
    once can hold repeats. Ids are counted with a map-side partial aggregate
    (copies collapse before the shuffle, however many there are); the rows of
    repeated ids, picked by a null-safe semi join (NULL ids included) with the
    repeated ids broadcast when their count is within the bound, are the only
    ones compared whole.
    """
    first = df.columns[0]
    repeated = df.groupBy(first).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    in_repeated = repeated.agg(F.sum("n")).scalar()
    keys = broadcast_within(repeated.select(F.col(first).alias("_key")))
    rows = df.join(keys, df[first].eqNullSafe(keys["_key"]), "left_semi")
    distinct_rows = rows.distinct().agg(F.count(F.lit(1))).scalar()
    return F.coalesce(in_repeated, F.lit(0)) - distinct_rows


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, NULL ids, exact repeats and dangling references."""
    parts = []
    for name in LEDGER_TABLES:
        df = tables[name]
        first = df.columns[0]
        counts = df.agg(F.count(F.lit(1)).alias("rows"),
                        F.count(F.when(F.col(first).isNull(), 1)).alias("key_nulls"))
        parts.append(counts.select(
            F.lit(name).alias("table_name"), F.col("rows").cast("long"), F.col("key_nulls").cast("long"),
            _repeated_rows(df).cast("long").alias("repeated_rows"),
            _dangling(tables, name).scalar().alias("dangling_refs")))
    return reduce(DataFrame.unionByName, parts)


def ingest_ledger(spark: SparkSession, location: str, output: str) -> DataFrame:
    """Read, check, quarantine and store the twelve tables; return the report.

    ``read_ledger`` reads the stored tables from ``{output}/tables``;
    quarantined rows land in ``{output}/quarantine/{name}``.
    """
    tables = {name: read_table(spark, location, name, check=True) for name in LEDGER_TABLES}
    for name, df in tables.items():
        first = df.columns[0]
        df.where(F.col(first).isNull()).write.mode("overwrite").parquet(f"{output}/quarantine/{name}")
        kept = df.where(F.col(first).isNotNull()).write.mode("overwrite")
        if name in EPOCH_PARTITION:
            kept = kept.partitionBy(EPOCH_PARTITION[name])
        kept.parquet(f"{output}/tables/{name}.parquet")
    return quality_report(tables)


def _quality_sql() -> str:
    parts = []
    for name in LEDGER_TABLES:
        refs = REFERENCES.get(name, [])
        if refs:
            cond = " or ".join(f"(t.{c} is not null and not exists (select 1 from {target} x where x.id = t.{c}))"
                               for c, target in refs)
            dangling = f"(select count(*) from {name} t where {cond})"
        else:
            dangling = "0"
        first = "id"
        parts.append(
            f"select '{name}' as table_name, (select count(*) from {name}) as rows, "
            f"(select count(*) from {name} where {first} is null) as key_nulls, "
            f"(select count(*) from {name}) - (select count(*) from (select distinct * from {name})) as repeated_rows, "
            f"cast({dangling} as bigint) as dangling_refs")
    return "\nunion all\n".join(parts)


# Check statement of the quality report, one SELECT per table.
LEDGER_INGEST_SQL = _quality_sql()
