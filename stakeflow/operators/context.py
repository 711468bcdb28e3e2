"""Joins that give facts their transaction and block context."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.functions.columns import wall_time
from stakeflow.sources.ledger import Ledger

# Most rows a small side may have to be broadcast; a few hundred bytes each keeps it far below
# executor memory. Beyond it the planner's own join choice stands.
BROADCAST_ROW_LIMIT = 1_000_000
# The same where several such sides are held at once, as in the rounds of a loop.
FEW_ROWS = 100_000


def tx_block(ledger: Ledger, *tx_cols: str, block_cols: tuple[str, ...] = ("epoch_no", "time"),
             prefix: str = "") -> DataFrame:
    """Transactions whose block exists, with chosen block columns.

    Joining transactions to blocks before touching outputs or inputs keeps the
    larger fact table to a single shuffle on the transaction id.
    """
    tx = ledger.tx.select(F.col("id").alias(f"{prefix}tx_id"), "block_id", *tx_cols)
    blk = ledger.block.select(F.col("id").alias("block_id"), *block_cols)
    return tx.join(blk, "block_id")


def dated_spends(ledger: Ledger) -> DataFrame:
    """Spends with the block time of the spending transaction (missing ones dropped)."""
    ctx = tx_block(ledger, block_cols=("time",)).select(
        F.col("tx_id").alias("tx_in_id"), F.col("time").alias("spent_time"))
    return ledger.tx_in.select("tx_in_id", "tx_out_id", "tx_out_index").join(ctx, "tx_in_id")


def spent_keys_as_of(ledger: Ledger, as_of) -> DataFrame:
    """(tx_out_id, tx_out_index) of outputs spent at or before ``as_of``."""
    return (dated_spends(ledger).where(F.col("spent_time") <= wall_time(as_of))
            .select(F.col("tx_out_id").alias("tx_id"), F.col("tx_out_index").alias("index")))


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows: an exact count, so a broadcast has a proven size."""
    return df.count() <= max_rows


def broadcast_within(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    A larger input falls back to the planner's shuffle join. Meant for sides
    that grow with the number of pools, certificates or registered
    publishers, not with the chain's transactions.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def broadcast_or_merge(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``FEW_ROWS`` rows, else for a shuffled join.

    ``rows`` is the most rows that ``df`` can have, if known; otherwise they are
    counted. Written tables of repeated numbers take far less room in their
    files than in memory. Spark goes by the files, and would gather tables on
    its driver that don't fit there.
    """
    few = fits_broadcast(df, FEW_ROWS) if rows is None else rows <= FEW_ROWS
    return F.broadcast(df) if few else df.hint("merge")


def date_by_block(events: DataFrame, tx_col: str, ledger: Ledger,
                  block_cols: tuple[str, ...] = ("epoch_no", "slot_no", "epoch_slot_no", "time"),
                  small: bool | None = None) -> DataFrame:
    """Small event rows (certificates, notices, spends) with their transaction's block columns.

    The events meet ``tx`` first and then ``block``; with the events
    broadcast, each big table is scanned once and never shuffled, instead of
    joining every transaction with its block to date a few thousand rows.
    Transaction and block ids are unique, so each step keeps the events'
    row count and the bound checked once (``small``, counted here when not
    given) holds for both joins.
    """
    small = fits_broadcast(events) if small is None else small
    tx = ledger.tx.select(F.col("id").alias(tx_col), "block_id")
    blk = ledger.block.select(F.col("id").alias("block_id"), *block_cols)
    with_tx = (F.broadcast(events) if small else events).join(tx, tx_col)
    return (F.broadcast(with_tx) if small else with_tx).join(blk, "block_id").drop("block_id")
