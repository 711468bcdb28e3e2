"""Blocks, transactions, outputs and spends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stakeflow.functions.columns import hex_lower
from stakeflow.operators.context import broadcast_within, tx_block
from stakeflow.operators.ranking import row_number_over
from stakeflow.sources.ledger import Ledger

SUM = T.DecimalType(38, 0)


def _zero_sum(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM)


def block_producers(ledger: Ledger) -> DataFrame:
    """Every block whose slot leader is known, with the leader's pool.

    Blocks of unknown leaders are dropped; leaders without a pool (genesis
    keys) or with a pool missing from ``pool_hash`` give NULL pool columns.
    The leader and pool tables are one row per producer, not per block, so
    they are counted and broadcast within the bound and the blocks are
    scanned without a shuffle.
    """
    leaders = broadcast_within(ledger.slot_leader.select(F.col("id").alias("slot_leader_id"), "pool_hash_id"))
    pools = broadcast_within(ledger.pool_hash.select(F.col("id").alias("pool_hash_id"),
                                                     F.col("view").alias("pool_hash")))
    return (ledger.block.join(leaders, "slot_leader_id")
            .join(pools, "pool_hash_id", "left")
            .select(*ledger.block.columns, "pool_hash",
                    F.when(F.col("pool_hash").isNotNull(), F.col("pool_hash_id")).alias("pool_hash_id")))


def _tx_context(ledger: Ledger) -> DataFrame:
    return tx_block(
        ledger, F.col("hash").alias("tx_hash"), F.col("fee").alias("tx_fee"),
        F.col("deposit").alias("tx_deposit"), F.col("size").alias("tx_size"),
        block_cols=("epoch_no", "block_no", "slot_no", "epoch_slot_no", "slot_leader_id"))


_CONTEXT = ["tx_id", "tx_hash", "tx_hash_hex", "tx_fee", "tx_deposit", "tx_size", "block_id",
            "epoch_no", "block_no", "slot_no", "epoch_slot_no", "slot_leader_id"]


def tx_outputs(ledger: Ledger) -> DataFrame:
    """Each output with its transaction and block, ranked by value within the transaction.

    The rank window is partitioned by ``tx_id``, the key of the preceding
    join, so it reuses that shuffle.
    """
    ctx = _tx_context(ledger).withColumn("tx_hash_hex", hex_lower("tx_hash"))
    out = ledger.tx_out.select(
        "tx_id", F.col("address").alias("output_address"), F.col("address_raw").alias("output_address_raw"),
        "index", "value", "stake_address_id", "payment_cred")
    rank = row_number_over(["tx_id"], [F.col("value").desc_nulls_first(), F.col("index").asc()])
    return (out.join(ctx, "tx_id")
            .select(*_CONTEXT, "output_address", "output_address_raw", "index", "value",
                    "stake_address_id", "payment_cred", rank.alias("val_rank")))


def tx_inputs(ledger: Ledger) -> DataFrame:
    """Each input resolved to the output it spends, with the spending transaction's context.

    ``val_rank`` ranks the spent outputs within their producing transaction,
    whose rows stay where the join with the outputs brought them together.
    """
    spends = ledger.tx_in.select(F.col("tx_in_id").alias("tx_id"), "tx_out_id", "tx_out_index")
    outs = ledger.tx_out.select(
        F.col("tx_id").alias("spent_tx_id"), F.col("address").alias("input_address"), F.col("address_raw").alias("input_address_raw"),
        "index", "value", "stake_address_id", "payment_cred")
    # Written as a range, the index is no join key: rows are dealt by transaction alone, as the ranks need them.
    same_index = (F.col("index") >= F.col("tx_out_index")) & (F.col("index") <= F.col("tx_out_index"))
    resolved = spends.join(_tx_context(ledger), "tx_id").join(outs, (F.col("tx_out_id") == F.col("spent_tx_id")) & same_index)
    rank = row_number_over(["tx_out_id"], [F.col("value").desc_nulls_first(), F.col("index").asc()])
    return resolved.withColumn("val_rank", rank).withColumn("tx_hash_hex", hex_lower("tx_hash")).select(
        *_CONTEXT, "input_address", "input_address_raw", "index", "value", "stake_address_id", "payment_cred", "val_rank")


def spend_links(ledger: Ledger) -> DataFrame:
    """Every input with the output it spends (if present) and both block times."""
    times = tx_block(ledger, block_cols=("time",)).select("tx_id", "time")
    outs = (ledger.tx_out.groupBy(F.col("tx_id").alias("tx_out_id"), F.col("index").alias("tx_out_index"))
            .agg(F.min("id").alias("out_id")))
    spent = times.select(F.col("tx_id").alias("tx_in_id"), F.col("time").alias("spent_time"))
    created = times.select(F.col("tx_id").alias("tx_out_id"), F.col("time").alias("created_time"))
    links = (ledger.tx_in.select(F.col("id").alias("input_id"), "tx_in_id", "tx_out_id", "tx_out_index")
             .join(outs, ["tx_out_id", "tx_out_index"], "left")
             .join(spent, "tx_in_id", "left")
             .join(created, "tx_out_id", "left"))
    age = F.timestamp_diff("SECOND", F.col("created_time"), F.col("spent_time"))
    return links.select("input_id", "tx_in_id", "out_id", "created_time", "spent_time",
                        age.cast("long").alias("age_seconds"))


def epoch_chain_stats(ledger: Ledger) -> DataFrame:
    """Per epoch of the blocks: blocks, transactions, fees, deposits, outputs and value.

    Outputs are summed per transaction first, so the largest table is reduced
    to one row per transaction before it meets the block context.
    """
    outs = ledger.tx_out.groupBy("tx_id").agg(F.count(F.lit(1)).alias("n_out"), F.sum("value").alias("v_out"))
    txs = (ledger.tx.select(F.col("id").alias("tx_id"), "block_id", "fee", "deposit", "valid_contract")
           .join(outs, "tx_id", "left")
           .join(ledger.block.select(F.col("id").alias("block_id"), "epoch_no"), "block_id")
           .groupBy("epoch_no")
           .agg(F.count(F.lit(1)).alias("txs"), F.sum("fee").alias("fees"), F.sum("deposit").alias("deposits"),
                F.sum("n_out").alias("outputs"), F.sum("v_out").alias("output_value"),
                F.count(F.when(~F.col("valid_contract"), 1)).alias("invalid_txs")))
    blocks = ledger.block.groupBy("epoch_no").agg(F.count(F.lit(1)).alias("blocks"))
    return (blocks.join(txs, "epoch_no", "left")
            .select("epoch_no", F.col("blocks").cast("long"),
                    F.coalesce("txs", F.lit(0)).cast("long").alias("txs"),
                    F.coalesce("fees", F.lit(0)).cast(SUM).alias("fees"),
                    F.coalesce("deposits", F.lit(0)).cast(SUM).alias("deposits"),
                    F.coalesce("outputs", F.lit(0)).cast("long").alias("outputs"),
                    F.coalesce("output_value", F.lit(0)).cast(SUM).alias("output_value"),
                    F.coalesce("invalid_txs", F.lit(0)).cast("long").alias("invalid_txs")))


def ledger_epochs(ledger: Ledger) -> DataFrame:
    """Distinct block epochs with their time span, block count and slot range."""
    return (ledger.block.groupBy("epoch_no")
            .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"),
                 F.count(F.lit(1)).alias("blocks"), F.min("slot_no").alias("first_slot"),
                 F.max("slot_no").alias("last_slot")))


def daily_activity(ledger: Ledger) -> DataFrame:
    """Per UTC day with blocks: transactions, fees, active and first-seen addresses.

    Outputs are reduced once to distinct (day, address) pairs; the partial
    aggregate collapses a hot address on the map side before any shuffle.
    Both address counts come from the pairs: active addresses per day, and
    each address's first day (the smallest day of its pairs, since the day
    only grows with time) for first-seen addresses.
    """
    days = ledger.block.select(F.col("id").alias("block_id"), F.to_date("time").alias("day"))
    txs = ledger.tx.select(F.col("id").alias("tx_id"), "block_id", "fee").join(days, "block_id")
    per_day = txs.groupBy("day").agg(F.count(F.lit(1)).alias("txs"), F.sum("fee").alias("fees"))
    pairs = (ledger.tx_out.select("tx_id", "address").join(txs.select("tx_id", "day"), "tx_id")
             .select("day", "address").distinct())
    active = pairs.groupBy("day").agg(F.count(F.lit(1)).alias("active_addresses"))
    new = (pairs.groupBy("address").agg(F.min("day").alias("day"))
           .groupBy("day").agg(F.count(F.lit(1)).alias("new_addresses")))
    return (days.select("day").distinct()
            .join(per_day, "day", "left").join(active, "day", "left").join(new, "day", "left")
            .select("day", F.coalesce("txs", F.lit(0)).cast("long").alias("txs"),
                    F.coalesce("fees", F.lit(0)).cast(SUM).alias("fees"),
                    F.coalesce("active_addresses", F.lit(0)).cast("long").alias("active_addresses"),
                    F.coalesce("new_addresses", F.lit(0)).cast("long").alias("new_addresses")))


def fee_by_size_bucket(ledger: Ledger, band_bytes: int = 1024) -> DataFrame:
    """Transactions per size band: count, total fee and fee per byte."""
    return (ledger.tx.groupBy(F.call_function("div", F.col("size"), F.lit(band_bytes)).cast("int").alias("band"))
            .agg(F.count(F.lit(1)).alias("txs"), F.sum("fee").cast(SUM).alias("fee_total"),
                 F.sum("size").alias("bytes"))
            .select("band", "txs", "fee_total",
                    F.try_divide(F.col("fee_total").cast("double"), F.col("bytes").cast("double"))
                    .alias("fee_per_byte")))


def tx_balance_check(ledger: Ledger) -> DataFrame:
    """Per transaction: inputs, resolved inputs, value in and out, and the surplus."""
    outs = ledger.tx_out.select(F.col("tx_id").alias("tx_out_id"), F.col("index").alias("tx_out_index"), "value")
    ins = (ledger.tx_in.select("tx_in_id", "tx_out_id", "tx_out_index")
           .join(outs, ["tx_out_id", "tx_out_index"], "left")
           .groupBy(F.col("tx_in_id").alias("tx_id"))
           .agg(F.count(F.lit(1)).alias("inputs"), F.count("value").alias("resolved"),
                F.sum("value").alias("value_in")))
    out_value = ledger.tx_out.groupBy("tx_id").agg(F.sum("value").alias("value_out"))
    value_in = F.coalesce("value_in", F.lit(0)).cast(SUM)
    value_out = F.coalesce("value_out", F.lit(0)).cast(SUM)
    return (ledger.tx.select(F.col("id").alias("tx_id"), "fee", "deposit")
            .join(ins, "tx_id", "left").join(out_value, "tx_id", "left")
            .select("tx_id", F.coalesce("inputs", F.lit(0)).cast("long").alias("inputs"),
                    F.coalesce("resolved", F.lit(0)).cast("long").alias("resolved"),
                    value_in.alias("value_in"), value_out.alias("value_out"),
                    (value_in - value_out - F.col("fee") - F.col("deposit")).cast(SUM).alias("surplus"),
                    (F.coalesce("inputs", F.lit(0)) == F.coalesce("resolved", F.lit(0))).alias("complete")))


def address_lifetimes(ledger: Ledger) -> DataFrame:
    """Per output address: first and last block time, outputs received and spent, value."""
    spent_keys = (ledger.tx_in.select(F.col("tx_out_id").alias("tx_id"), F.col("tx_out_index").alias("index"))
                  .distinct().withColumn("is_spent", F.lit(1)))
    times = tx_block(ledger, block_cols=("time",)).select("tx_id", "time")
    outs = (ledger.tx_out.select("tx_id", "index", "address", "value")
            .join(times, "tx_id", "left")
            .join(spent_keys, ["tx_id", "index"], "left"))
    return (outs.groupBy("address")
            .agg(F.min("time").alias("first_seen"), F.max("time").alias("last_seen"),
                 F.count(F.lit(1)).alias("received"), F.count("is_spent").alias("spent"),
                 F.sum("value").cast(SUM).alias("value_received")))


BLOCK_PRODUCERS_SQL = """
select b.*, ph.view as pool_hash, ph.id as pool_hash_id
from block b
join slot_leader sl on sl.id = b.slot_leader_id
left join pool_hash ph on ph.id = sl.pool_hash_id
"""

TX_OUTPUTS_SQL = """
select t.id as tx_id, t.hash as tx_hash, lower(hex(t.hash)) as tx_hash_hex, t.fee as tx_fee,
       t.deposit as tx_deposit, t.size as tx_size, b.id as block_id, b.epoch_no, b.block_no, b.slot_no,
       b.epoch_slot_no, b.slot_leader_id, o.address as output_address, o.address_raw as output_address_raw,
       o.index, o.value, o.stake_address_id, o.payment_cred,
       row_number() over (partition by o.tx_id order by o.value desc, o.index) as val_rank
from tx_out o join tx t on t.id = o.tx_id join block b on b.id = t.block_id
"""

TX_INPUTS_SQL = """
select t.id as tx_id, t.hash as tx_hash, lower(hex(t.hash)) as tx_hash_hex, t.fee as tx_fee,
       t.deposit as tx_deposit, t.size as tx_size, b.id as block_id, b.epoch_no, b.block_no, b.slot_no,
       b.epoch_slot_no, b.slot_leader_id, o.address as input_address, o.address_raw as input_address_raw,
       o.index, o.value, o.stake_address_id, o.payment_cred,
       row_number() over (partition by o.tx_id order by o.value desc, o.index) as val_rank
from tx_in i
join tx_out o on o.tx_id = i.tx_out_id and o.index = i.tx_out_index
join tx t on t.id = i.tx_in_id
join block b on b.id = t.block_id
"""

SPEND_LINKS_SQL = """
with tb as (select t.id, b.time from tx t join block b on b.id = t.block_id),
outs as (select tx_id, index, min(id) as out_id from tx_out group by tx_id, index)
select i.id as input_id, i.tx_in_id, o.out_id, c.time as created_time, s.time as spent_time,
       cast(date_diff('second', c.time, s.time) as bigint) as age_seconds
from tx_in i
left join outs o on o.tx_id = i.tx_out_id and o.index = i.tx_out_index
left join tb s on s.id = i.tx_in_id
left join tb c on c.id = i.tx_out_id
"""

EPOCH_CHAIN_STATS_SQL = """
with o as (select tx_id, count(*) as n, sum(value) as v from tx_out group by tx_id),
t as (select b.epoch_no, count(*) as txs, sum(t.fee) as fees, sum(t.deposit) as deposits,
             sum(o.n) as outputs, sum(o.v) as output_value,
             count(*) filter (where not t.valid_contract) as invalid_txs
      from tx t join block b on b.id = t.block_id left join o on o.tx_id = t.id group by b.epoch_no),
bl as (select epoch_no, count(*) as blocks from block group by epoch_no)
select bl.epoch_no, cast(bl.blocks as bigint) as blocks, cast(coalesce(txs, 0) as bigint) as txs,
       cast(coalesce(fees, 0) as decimal(38,0)) as fees, cast(coalesce(deposits, 0) as decimal(38,0)) as deposits,
       cast(coalesce(outputs, 0) as bigint) as outputs,
       cast(coalesce(output_value, 0) as decimal(38,0)) as output_value,
       cast(coalesce(invalid_txs, 0) as bigint) as invalid_txs
from bl left join t on t.epoch_no is not distinct from bl.epoch_no
"""

LEDGER_EPOCHS_SQL = """
select epoch_no, min(time) as first_time, max(time) as last_time, count(*) as blocks,
       min(slot_no) as first_slot, max(slot_no) as last_slot
from block group by epoch_no
"""

DAILY_ACTIVITY_SQL = """
with d as (select id, cast(time as date) as day, time from block),
t as (select t.id, t.fee, d.day, d.time from tx t join d on d.id = t.block_id),
o as (select o.address, t.day, t.time from tx_out o join t on t.id = o.tx_id),
per_day as (select day, count(*) as txs, sum(fee) as fees from t group by day),
active as (select day, count(distinct address) as n from o group by day),
firsts as (select cast(min(time) as date) as day, address from o group by address),
new as (select day, count(*) as n from firsts group by day)
select dd.day, cast(coalesce(per_day.txs, 0) as bigint) as txs,
       cast(coalesce(per_day.fees, 0) as decimal(38,0)) as fees,
       cast(coalesce(active.n, 0) as bigint) as active_addresses,
       cast(coalesce(new.n, 0) as bigint) as new_addresses
from (select distinct day from d) dd
left join per_day using (day) left join active using (day) left join new using (day)
"""

FEE_BY_SIZE_BUCKET_SQL = """
select cast(size // 1024 as integer) as band, count(*) as txs, cast(sum(fee) as decimal(38,0)) as fee_total,
       cast(sum(fee) as double) / cast(sum(size) as double) as fee_per_byte
from tx group by 1
"""

TX_BALANCE_CHECK_SQL = """
with i as (select i.tx_in_id, count(*) as inputs, count(o.value) as resolved, sum(o.value) as value_in
           from tx_in i left join tx_out o on o.tx_id = i.tx_out_id and o.index = i.tx_out_index
           group by i.tx_in_id),
o as (select tx_id, sum(value) as value_out from tx_out group by tx_id)
select t.id as tx_id, cast(coalesce(i.inputs, 0) as bigint) as inputs,
       cast(coalesce(i.resolved, 0) as bigint) as resolved,
       cast(coalesce(i.value_in, 0) as decimal(38,0)) as value_in,
       cast(coalesce(o.value_out, 0) as decimal(38,0)) as value_out,
       cast(coalesce(i.value_in, 0) - coalesce(o.value_out, 0) - t.fee - t.deposit as decimal(38,0)) as surplus,
       coalesce(i.inputs, 0) = coalesce(i.resolved, 0) as complete
from tx t left join i on i.tx_in_id = t.id left join o on o.tx_id = t.id
"""

ADDRESS_LIFETIMES_SQL = """
with s as (select distinct tx_out_id, tx_out_index from tx_in),
tb as (select t.id, b.time from tx t join block b on b.id = t.block_id)
select o.address, min(tb.time) as first_seen, max(tb.time) as last_seen, count(*) as received,
       count(s.tx_out_id) as spent, cast(sum(o.value) as decimal(38,0)) as value_received
from tx_out o left join tb on tb.id = o.tx_id
left join s on s.tx_out_id = o.tx_id and s.tx_out_index = o.index
group by o.address
"""
