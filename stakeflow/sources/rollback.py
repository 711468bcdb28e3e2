"""Versions of a whole stored ledger, and the way back to an earlier block after a chain reorganisation."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.functions.columns import wall_time
from stakeflow.operators.context import broadcast_within
from stakeflow.sources.ledger import table_path
from stakeflow.sources.schemas import SCHEMAS

TABLES = (*SCHEMAS, "epoch_param", "instant_reward")
# The column that names a row's transaction, and the one that says in which epoch a row counts.
TX_COLUMNS = {"tx_out": "tx_id", "tx_in": "tx_in_id", "tx_metadata": "tx_id", "pool_update": "registered_tx_id", "pool_retire": "announced_tx_id"}
EPOCH_COLUMNS = {"epoch_stake": "epoch_no", "epoch_param": "epoch_no", "reward": "spendable_epoch", "instant_reward": "spendable_epoch"}


class LedgerVersions:
    """All tables of a ledger in one folder per version, of which exactly one counts.

    A version is written in full first. Then one empty file, whose name holds
    the version's number and folder, puts it in force; making that file is a
    single step. A stop at any point before leaves the old version as it was.
    One writer at a time is assumed; older versions are kept.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _commits(self) -> list[str]:
        folder = self._path(f"{self.root}/commits")
        return sorted(s.getPath().getName() for s in self._files.listStatus(folder)) if self._files.exists(folder) else []

    def current(self) -> str | None:
        """The folder of the version in force, None before the first."""
        commits = self._commits()
        return f"{self.root}/{commits[-1].partition('-')[2]}" if commits else None

    def commit(self, tables: dict[str, DataFrame]) -> str:
        """Store ``tables`` as the next version and put it in force; returns its folder."""
        number, name = len(self._commits()), f"version-{uuid.uuid4().hex}"
        for table, rows in tables.items():
            rows.write.parquet(table_path(f"{self.root}/{name}", table))
        self._files.create(self._path(f"{self.root}/commits/{number:08d}-{name}"), False).close()
        return f"{self.root}/{name}"


def end_of_last_full_epoch(block: DataFrame) -> dt.datetime | None:
    """Time of the last block of the epoch before the newest; of the last block at all if there is only one epoch."""
    epochs = block.groupBy("epoch_no").agg(F.max("time").alias("time")).where("epoch_no is not null").orderBy(F.col("epoch_no").desc()).limit(2)
    return epochs.orderBy("epoch_no").select("time").first()[0] if not epochs.isEmpty() else None


def kept_rows(tables: dict[str, DataFrame], keep_until: dt.datetime) -> dict[str, DataFrame]:
    """The tables without the blocks after ``keep_until`` and all that hangs on them.

    Transactions go with their block, and outputs, inputs, metadata,
    certificates and notices with their transaction. Stakes, parameters and
    rewards go where they belong to an epoch that no kept block has reached.
    Rows that name a block or transaction which was never there stay.
    """
    later = F.col("time") > wall_time(keep_until)
    block = tables["block"]
    gone_blocks = broadcast_within(block.where(later).select(F.col("id").alias("block_id")))
    gone = broadcast_within(tables["tx"].join(gone_blocks, "block_id", "left_semi").select(F.col("id").alias("gone")))
    kept = dict(tables)
    kept["block"] = block.where(~F.coalesce(later, F.lit(False)))
    kept["tx"] = tables["tx"].join(gone_blocks, "block_id", "left_anti").select(tables["tx"].columns)
    for table, column in TX_COLUMNS.items():
        kept[table] = tables[table].join(gone, F.col(column) == F.col("gone"), "left_anti")
    last = kept["block"].agg(F.max("epoch_no"), F.count(F.lit(1))).first()
    for table, column in EPOCH_COLUMNS.items():
        beyond = F.lit(True) if not last[1] else F.coalesce(F.col(column) > F.lit(last[0]), F.lit(False))
        kept[table] = tables[table].where(~beyond)
    return kept


def roll_back(spark: SparkSession, location: str, versions: LedgerVersions, keep_until: dt.datetime | None = None) -> DataFrame:
    """Store the ledger at ``location`` without its newest blocks as a new version.

    ``keep_until`` is the time of the last block to keep, by default the end of
    the last full epoch. Returns ``table_name``, ``kept`` and ``removed`` rows.
    """
    tables = {name: spark.read.parquet(table_path(location, name)) for name in TABLES}
    keep_until = keep_until or end_of_last_full_epoch(tables["block"])
    stored = versions.commit(tables if keep_until is None else kept_rows(tables, keep_until))
    counts = []
    for name, rows in tables.items():
        kept = spark.read.schema(rows.schema).parquet(table_path(stored, name)).count()
        counts.append((name, kept, rows.count() - kept))
    return spark.createDataFrame(counts, "table_name string, kept bigint, removed bigint")


LEDGER_ROLLBACK_SQL = """
with cut as (select max(time) as t from block where epoch_no = (select max(epoch_no) from block where epoch_no < (select max(epoch_no) from block))),
gone_tx as (select t.id from tx t join block b on b.id = t.block_id where b.time > (select t from cut)),
last as (select max(epoch_no) as e from block where time <= (select t from cut)),
flags as (
""" + "\n  union all ".join(
    ["select 'block' as table_name, time > (select t from cut) as gone from block",
     "select 'tx', id in (select id from gone_tx) from tx",
     *[f"select '{table}', {column} in (select id from gone_tx) from {table}" for table, column in TX_COLUMNS.items()],
     *[f"select '{table}', {column} > (select e from last) from {table}" for table, column in EPOCH_COLUMNS.items()],
     *[f"select '{table}', false from {table}" for table in ("slot_leader", "pool_hash", "stake_address")]]) + """)
select table_name, count(*) filter (where gone is not true) as kept, count(*) filter (where gone) as removed from flags group by table_name
"""
