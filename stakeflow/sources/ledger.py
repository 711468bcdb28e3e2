"""The ledger bundle: one lazily scanned DataFrame per table."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.sources.schemas import SCHEMAS


class SchemaMismatch(TypeError):
    """A stored table does not have the declared column types."""


def _compatible(declared, found) -> bool:
    return declared.simpleString() == found.simpleString()


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str, check: bool = True) -> DataFrame:
    """Scan one table with its declared schema.

    With ``check`` the file footer is compared with the declared schema first
    and any column of another type raises :class:`SchemaMismatch`; the scan
    itself always uses the declared schema so pruning and pushdown apply.
    """
    declared = SCHEMAS[name]
    path = table_path(location, name)
    if check:
        found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
        for field in declared.fields:
            if field.name not in found:
                raise SchemaMismatch(f"{name}.{field.name} is missing")
            if not _compatible(field.dataType, found[field.name]):
                raise SchemaMismatch(
                    f"{name}.{field.name} is {found[field.name].simpleString()}, "
                    f"declared {field.dataType.simpleString()}")
    return spark.read.schema(declared).parquet(path)


@dataclass(frozen=True)
class Ledger:
    """The twelve ledger tables as DataFrames."""

    block: DataFrame
    slot_leader: DataFrame
    pool_hash: DataFrame
    pool_update: DataFrame
    pool_retire: DataFrame
    stake_address: DataFrame
    tx: DataFrame
    tx_out: DataFrame
    tx_in: DataFrame
    tx_metadata: DataFrame
    epoch_stake: DataFrame
    reward: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def replace(self, **tables: DataFrame) -> "Ledger":
        return Ledger(**{**self.tables(), **tables})


def read_ledger(spark: SparkSession, location: str, check: bool = False) -> Ledger:
    """Scan the twelve tables stored as ``{location}/{table}.parquet``."""
    return Ledger(**{name: read_table(spark, location, name, check) for name in SCHEMAS})


def jdbc_split_options(source: str, lo: int | None, hi: int | None, partitions: int,
                       fetch_size: int = 10_000) -> dict[str, str]:
    """Reader options that split a table on its integer ``id`` column.

    Each of ``partitions`` tasks reads one id range, so the scan is parallel
    and no task holds the table; ``fetchsize`` streams rows in batches instead
    of buffering a whole range (some drivers fetch everything by default).
    An empty table (no bounds) is read by one task.
    """
    options = {"dbtable": source, "fetchsize": str(fetch_size), "preferTimestampNTZ": "true"}
    if lo is not None and hi is not None:
        options.update(partitionColumn="id", lowerBound=str(lo), upperBound=str(hi + 1),
                       numPartitions=str(max(1, min(partitions, hi - lo + 1))))
    return options


def read_table_jdbc(spark: SparkSession, url: str, name: str, properties: dict[str, str] | None = None,
                    dbtable: str | None = None, partitions: int = 64) -> DataFrame:
    """Read one table from a live index database, split on its id column.

    ``dbtable`` may be a table name or a parenthesised query with an alias
    (for example one that assembles the token arrays); it defaults to ``name``.
    The id bounds come from one ``min``/``max`` query run in the database.
    Columns are cast to the declared schema, so plans downstream are the same
    as for Parquet.
    """
    source = dbtable or name
    base = {"url": url, **(properties or {})}
    bounds = (spark.read.format("jdbc").options(**base)
              .option("query", f"SELECT min(id) AS lo, max(id) AS hi FROM {source} AS src").load().first())
    options = jdbc_split_options(source, bounds["lo"], bounds["hi"], partitions)
    raw = spark.read.format("jdbc").options(**base, **options).load()
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_ledger_jdbc(spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                     queries: dict[str, str] | None = None, partitions: int = 64) -> Ledger:
    """The twelve tables read from a database over JDBC; ``queries`` overrides the source per table."""
    queries = queries or {}
    return Ledger(**{name: read_table_jdbc(spark, url, name, properties, queries.get(name), partitions)
                     for name in SCHEMAS})
