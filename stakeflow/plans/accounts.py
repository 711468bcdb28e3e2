"""Histories of staking accounts: statements, sessions, holding periods, resting money and reward income."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stakeflow.functions.columns import hex_lower, policy_bytes
from stakeflow.operators.context import broadcast_within, tx_block
from stakeflow.operators.running import apart_from_busy_keys, running_total
from stakeflow.plans.feeds import publisher_spends, quotes_of
from stakeflow.sources.ledger import Ledger

SUM = T.DecimalType(38, 0)


def _dated_tx(ledger: Ledger, block_cols: tuple[str, ...] = ("epoch_no",)) -> DataFrame:
    return tx_block(ledger, "block_index", block_cols=("time", *block_cols)).drop("block_id")


def first_spends(ledger: Ledger, block_cols: tuple[str, ...] = ("epoch_no",)) -> DataFrame:
    """For every output that is spent, the first transaction to do so, by block time, place in the block and id.

    Spends whose transaction or block is missing are ignored. ``block_cols``
    are the columns of its block that ``spend`` holds besides the time.
    """
    spends = ledger.tx_in.select(F.col("tx_in_id").alias("tx_id"), "tx_out_id", "tx_out_index").join(_dated_tx(ledger, block_cols), "tx_id")
    return (spends.groupBy("tx_out_id", "tx_out_index").agg(F.min(F.struct("time", "block_index", "tx_id", *block_cols)).alias("spend"))
            .select(F.col("tx_out_id").alias("tx_id"), F.col("tx_out_index").alias("index"), "spend"))


STATEMENT_ORDER = ("time", "block_index", "tx_id")


def account_changes(ledger: Ledger, block_cols: tuple[str, ...] = ("epoch_no",)) -> DataFrame:
    """Value that staking accounts received and spent, a row each time an output is created or first spent.

    ``block_cols`` are the columns of the transaction's block to give besides its time.
    """
    when = (*STATEMENT_ORDER, *block_cols)
    outputs = (ledger.tx_out.where("stake_address_id is not null").select("tx_id", "index", "stake_address_id", "value")
               .join(_dated_tx(ledger, block_cols), "tx_id").join(first_spends(ledger, block_cols), ["tx_id", "index"], "left"))
    zero = F.lit(0).cast("decimal(20,0)")
    created = F.struct(*when, F.col("value").alias("received"), zero.alias("spent"))
    spent = F.struct(*[F.col(f"spend.{c}").alias(c) for c in when], zero.alias("received"), F.col("value").alias("spent"))
    changes = F.array_compact(F.array(created, F.when(F.col("spend").isNotNull(), spent)))
    return outputs.select("stake_address_id", F.inline(changes))


def account_moves(changes: DataFrame) -> DataFrame:
    """What each transaction brought to and took from a staking account, in any order; see :func:`account_statement`."""
    when = [c for c in changes.columns if c not in ("received", "spent")]
    return (changes.groupBy(*when).agg(F.sum("received").cast(SUM).alias("received"), F.sum("spent").cast(SUM).alias("spent"))
            .withColumn("net", (F.col("received") - F.col("spent")).cast(SUM)))


def account_statement(ledger: Ledger, parts: int | None = None,
                      then: Callable[[DataFrame, bool], DataFrame] | None = None) -> DataFrame:
    """What each transaction brought to and took from a staking account, with the balance after it.

    One row per account and transaction that creates or spends one of its
    outputs. An output that several inputs name is spent by the first only.
    Outputs without an account, or whose transaction or block is missing, are
    left out with their spends. Balances add up in the order of block time,
    place in the block and transaction id. A task does this for whole accounts;
    only the rows of a busy account are spread over many tasks (``parts`` sets
    the number of ranges).

    ``then(rows, whole)`` may go on with the statement, account by account. If
    ``whole`` is true, the rows of each account are still together in one task,
    which spares it shuffles.
    """
    account = ["stake_address_id"]

    def work(changes: DataFrame, whole: bool) -> DataFrame:
        rows = running_total(account_moves(changes), account, STATEMENT_ORDER, "net", "balance", parts, whole).select(
            "stake_address_id", "tx_id", "time", "epoch_no", "received", "spent", "net", "balance")
        return then(rows, whole) if then else rows

    return apart_from_busy_keys(account_changes(ledger), account, work)


def activity_sessions(statement: DataFrame, gap: dt.timedelta = dt.timedelta(days=1), whole: bool = False) -> DataFrame:
    """Bursts of activity of each account: rows of its statement that follow each other in less than ``gap``.

    Rows within one stretch of the clock of that length always belong
    together, so they are added up first, in any order. What is left to be put
    in order is at most one row per account and stretch. If tasks hold every
    account ``whole``, its rows are put in order as they are.
    """
    if not isinstance(gap, dt.timedelta) or gap <= dt.timedelta(0):
        raise ValueError(f"gap must be a duration above 0, got {gap!r}")
    micros = gap // dt.timedelta(microseconds=1)
    start = F.lit("1970-01-01").cast("timestamp_ntz")
    stretch = F.floor(F.timestamp_diff("MICROSECOND", start, F.col("time")) / F.lit(micros).cast("decimal(20,0)"))
    sums = [F.sum(c).cast(SUM).alias(c) for c in ("received", "spent")]
    if whole:
        parts = statement.select("stake_address_id", F.col("time").alias("started_at"), F.col("time").alias("ended_at"),
                                 F.lit(1).cast("bigint").alias("transactions"), "received", "spent")
    else:
        parts = statement.groupBy("stake_address_id", stretch.alias("stretch")).agg(
            F.min("time").alias("started_at"), F.max("time").alias("ended_at"), F.count(F.lit(1)).alias("transactions"), *sums)
    account = Window.partitionBy("stake_address_id").orderBy("started_at")
    pause = F.timestamp_diff("MICROSECOND", F.lag("ended_at").over(account), F.col("started_at"))
    numbered = parts.withColumn("opens", F.when(pause < micros, 0).otherwise(1)).withColumn("session", F.sum("opens").over(account))
    return (numbered.groupBy("stake_address_id", "session")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("transactions").alias("transactions"), *sums)
            .drop("session"))


def token_holding_periods(ledger: Ledger, policy: str | None = None, parts: int | None = None) -> DataFrame:
    """Unbroken periods in which each account held each token (of one policy, or of all).

    An output holds its tokens from its block's time until it is first spent.
    Each beginning counts +1 and each end -1, and an account holds a token
    while the running count is above 0; so periods that overlap or touch
    are one, and a token moved within an account stays held. ``held_until`` is
    NULL while it is still held. Outputs spent at or before their own time
    never hold anything.
    """
    outputs = ledger.tx_out.where("stake_address_id is not null and assets is not null")
    token = F.col("a.quantity") > 0
    if policy is not None:
        token = token & (F.col("a.policy") == F.lit(policy_bytes(policy)))
    spends = first_spends(ledger).select("tx_id", "index", F.col("spend.time").alias("until"))
    held = (outputs.select("tx_id", "index", "stake_address_id", F.explode("assets").alias("a"))
            .where(token & F.col("a.policy").isNotNull() & F.col("a.name").isNotNull())
            .join(_dated_tx(ledger).select("tx_id", "time"), "tx_id").join(spends, ["tx_id", "index"], "left")
            .where("until is null or until > time"))
    ends = F.array(F.struct(F.col("time"), F.lit(1).alias("change")), F.struct(F.col("until").alias("time"), F.lit(-1).alias("change")))
    key = ["policy", "asset_code", "stake_address_id"]
    changes = (held.select(hex_lower("a.policy").alias("policy"), hex_lower("a.name").alias("asset_code"), "stake_address_id",
                           F.explode(ends).alias("e")).where("e.time is not null")
               .groupBy(*key, F.col("e.time").alias("time")).agg(F.sum("e.change").alias("change")).where("change != 0"))
    counted = running_total(changes, key, ["time"], "change", "held", parts)
    edges = counted.where("held = 0 or held = change").withColumn("opens", F.when(F.col("held") > 0, 1).otherwise(0))
    return (running_total(edges, key, ["time"], "opens", "period", parts).groupBy(*key, "period")
            .agg(F.min("time").alias("held_from"), F.max(F.when(F.col("held") == 0, F.col("time"))).alias("held_until")).drop("period"))


def supply_age(ledger: Ledger) -> DataFrame:
    """Unspent money at the end of each epoch by the epoch in which it last moved.

    Outputs are first added up by the epochs of their creation and first spend;
    what is carried from epoch to epoch after that is one row for each two epochs.
    """
    created = tx_block(ledger, block_cols=("epoch_no",)).select("tx_id", F.col("epoch_no").alias("created_epoch"))
    spending = (ledger.tx_in.select(F.col("tx_in_id").alias("tx_id"), "tx_out_id", "tx_out_index")
                .join(created.withColumnRenamed("created_epoch", "epoch"), "tx_id")
                .groupBy(F.col("tx_out_id").alias("tx_id"), F.col("tx_out_index").alias("index")).agg(F.min("epoch").alias("spent_epoch")))
    outputs = ledger.tx_out.select("tx_id", "index", "value").join(created, "tx_id").join(spending, ["tx_id", "index"], "left")
    sums = (outputs.groupBy("created_epoch", "spent_epoch").agg(F.count(F.lit(1)).alias("n"), F.sum("value").cast(SUM).alias("v")))
    came = sums.select("created_epoch", F.col("created_epoch").alias("epoch_no"), "n", "v")
    went = (sums.where("spent_epoch is not null")
            .select("created_epoch", F.greatest("created_epoch", "spent_epoch").alias("epoch_no"), (-F.col("n")).alias("n"), (-F.col("v")).alias("v")))
    # A row for every epoch from the creation on, so that money lying still shows up in each.
    epochs = ledger.block.select("epoch_no").where("epoch_no is not null").distinct()
    last = epochs.agg(F.max("epoch_no")).scalar()
    still = (sums.select("created_epoch").distinct().select("created_epoch", F.explode(F.sequence("created_epoch", last)).alias("epoch_no"))
             .join(epochs, "epoch_no").select("created_epoch", "epoch_no", F.lit(0).cast("bigint").alias("n"), F.lit(0).cast(SUM).alias("v")))
    changes = came.union(went).union(still).groupBy("created_epoch", "epoch_no").agg(F.sum("n").alias("n"), F.sum("v").alias("v"))
    so_far = Window.partitionBy("created_epoch").orderBy("epoch_no")
    rows = changes.select("epoch_no", "created_epoch", F.sum("n").over(so_far).alias("outputs"), F.sum("v").over(so_far).cast(SUM).alias("value"))
    whole = F.sum("value").over(Window.partitionBy("epoch_no"))
    share = F.when(whole == 0, F.lit(0.0)).otherwise(F.col("value").cast("double") / whole.cast("double"))
    return rows.where("outputs > 0").withColumn("share", share)


def dollar_quotes(ledger: Ledger, registry: DataFrame | None = None, pair: str = "ADAUSD", source: str = "coinGecko") -> DataFrame:
    """Usable prices of one pair and source with their place in time; from ``registry`` publishers only, if given."""
    quotes = quotes_of(ledger.tx_metadata).where((F.col("pair") == pair) & (F.col("source") == source)
                                                 & F.col("value").rlike(r"^[0-9]+(\.[0-9]+)?$")).withColumn("price", F.col("value").cast("double"))
    if registry is not None:
        publishing = publisher_spends(ledger, registry).select("tx_id").distinct()
        quotes = quotes.join(broadcast_within(publishing), "tx_id", "left_semi")
    return (quotes.where("price > 0").join(tx_block(ledger, block_cols=("time",)).drop("block_id"), "tx_id")
            .select("time", F.struct("time", "tx_id", "metadata_id", "position", "price").alias("quote")))


def reward_income(ledger: Ledger, instant_reward: DataFrame, registry: DataFrame) -> DataFrame:
    """Each account's rewards per payday, valued at the newest published price of that moment.

    All accounts are paid at the start of an epoch, so only one price per epoch
    is needed. Every quote counts towards the next payday after it, the newest
    of each stretch is kept, and a look back over the paydays, one row per
    epoch, fills those without a quote of their own.
    """
    paydays = ledger.block.where("epoch_no is not null").groupBy(F.col("epoch_no").alias("spendable_epoch")).agg(F.min("time").alias("paid_at"))
    moments = paydays.agg(F.array_sort(F.collect_set("paid_at"))).scalar()
    next_payday = F.array_min(F.filter("moments", lambda moment: moment >= F.col("time")))
    newest = (dollar_quotes(ledger, registry).withColumn("moments", moments).select(next_payday.alias("paid_at"), "quote").where("paid_at is not null")
              .groupBy("paid_at").agg(F.max("quote").alias("quote")))
    looking_back = Window.orderBy("paid_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    prices = (paydays.join(newest, "paid_at", "left")
              .select("spendable_epoch", "paid_at", F.max("quote").over(looking_back)["price"].alias("price")))
    paid = ledger.reward.select("addr_id", "spendable_epoch", "amount").union(instant_reward.select("addr_id", "spendable_epoch", "amount"))
    return (paid.groupBy("addr_id", "spendable_epoch").agg(F.sum("amount").cast(SUM).alias("lovelace"))
            .join(broadcast_within(prices), "spendable_epoch", "left")
            .select("addr_id", "spendable_epoch", "lovelace", "paid_at", "price",
                    (F.col("lovelace").cast("double") / F.lit(1e6) * F.col("price")).alias("value")))


MOVES_SQL = """
dated as (select t.id as tx_id, t.block_index, b.time, b.epoch_no from tx t join block b on b.id = t.block_id),
outs as (select o.id, o.tx_id, o.index, o.stake_address_id, o.value, o.assets, d.time, d.epoch_no, d.block_index
         from tx_out o join dated d using (tx_id)),
spends as (select i.tx_out_id, i.tx_out_index, d.tx_id, d.time, d.epoch_no, d.block_index,
                  row_number() over (partition by i.tx_out_id, i.tx_out_index order by d.time, d.block_index, d.tx_id) as n
           from tx_in i join dated d on d.tx_id = i.tx_in_id)
"""

ACCOUNT_STATEMENT_SQL = f"""
with {MOVES_SQL},
moves as (select stake_address_id, tx_id, time, epoch_no, block_index, value as r, 0 as s from outs where stake_address_id is not null
          union all
          select o.stake_address_id, s.tx_id, s.time, s.epoch_no, s.block_index, 0, o.value
          from outs o join spends s on s.tx_out_id = o.tx_id and s.tx_out_index = o.index and s.n = 1 where stake_address_id is not null),
sums as (select stake_address_id, tx_id, time, epoch_no, block_index, sum(r) as r, sum(s) as s from moves group by all)
select stake_address_id, tx_id, time, epoch_no, cast(r as decimal(38,0)) as received, cast(s as decimal(38,0)) as spent,
       cast(r - s as decimal(38,0)) as net,
       cast(sum(r - s) over (partition by stake_address_id order by time, block_index, tx_id) as decimal(38,0)) as balance
from sums
"""

ACTIVITY_SESSIONS_SQL = f"""
with statement as ({ACCOUNT_STATEMENT_SQL}),
opened as (select *, case when time - lag(time) over w < interval 1 day then 0 else 1 end as opens from statement
           window w as (partition by stake_address_id order by time, tx_id)),
numbered as (select *, sum(opens) over (partition by stake_address_id order by time, tx_id) as session from opened)
select stake_address_id, min(time) as started_at, max(time) as ended_at, count(*) as transactions,
       cast(sum(received) as decimal(38,0)) as received, cast(sum(spent) as decimal(38,0)) as spent
from numbered group by stake_address_id, session
"""

TOKEN_HOLDING_PERIODS_SQL = f"""
with {MOVES_SQL},
held as (select lower(hex(a.policy)) as policy, lower(hex(a.name)) as asset_code, stake_address_id, o.time as t0, s.time as t1
         from (select *, unnest(assets) as a from outs where stake_address_id is not null) o
         left join spends s on s.tx_out_id = o.tx_id and s.tx_out_index = o.index and s.n = 1
         where a.quantity > 0 and a.policy is not null and a.name is not null and (s.time is null or s.time > o.time)),
opened as (select *, case when t0 <= max(coalesce(t1, timestamp '9999-01-01')) over
                                    (partition by policy, asset_code, stake_address_id order by t0, t1 rows between unbounded preceding and 1 preceding)
                          then 0 else 1 end as opens, row_number() over (partition by policy, asset_code, stake_address_id order by t0, t1) as i
           from held),
numbered as (select *, sum(opens) over (partition by policy, asset_code, stake_address_id order by i) as period from opened)
select policy, asset_code, stake_address_id, min(t0) as held_from, case when count(*) = count(t1) then max(t1) end as held_until
from numbered group by policy, asset_code, stake_address_id, period
"""

SUPPLY_AGE_SQL = """
with dated as (select t.id as tx_id, b.epoch_no from tx t join block b on b.id = t.block_id),
gone as (select i.tx_out_id, i.tx_out_index, min(d.epoch_no) as spent from tx_in i join dated d on d.tx_id = i.tx_in_id group by all),
outs as (select d.epoch_no as created_epoch, g.spent, o.value from tx_out o join dated d using (tx_id)
         left join gone g on g.tx_out_id = o.tx_id and g.tx_out_index = o.index),
ages as (select e.epoch_no, o.created_epoch, count(*) as outputs, sum(o.value) as value
         from (select distinct epoch_no from block) e join outs o on o.created_epoch <= e.epoch_no and (o.spent is null or o.spent > e.epoch_no)
         group by all)
select epoch_no, created_epoch, outputs, cast(value as decimal(38,0)) as value,
       case when sum(value) over (partition by epoch_no) = 0 then 0.0::double
            else value::double / (sum(value) over (partition by epoch_no))::double end as share
from ages
"""

REWARD_INCOME_SQL = """
with paid as (select addr_id, spendable_epoch, sum(amount) as lovelace
              from (select addr_id, spendable_epoch, amount from reward union all select addr_id, spendable_epoch, amount from instant_reward)
              group by all),
days as (select epoch_no as spendable_epoch, min(time) as paid_at from block group by all),
quotes as (select b.time, q.tx_id, q.metadata_id, q.position, cast(q.value as double) as price
           from ({quotes}) q join tx t on t.id = q.tx_id join block b on b.id = t.block_id
           where q.pair = 'ADAUSD' and q.source = 'coinGecko' and regexp_full_match(q.value, '[0-9]+([.][0-9]+)?') and cast(q.value as double) > 0
             and q.tx_id in (select i.tx_in_id from tx_in i join tx_out o on o.tx_id = i.tx_out_id and o.index = i.tx_out_index
                             where o.address in (select address from {registry}))),
priced as (select d.spendable_epoch, d.paid_at,
                  (select q.price from quotes q where q.time <= d.paid_at order by q.time desc, q.tx_id desc, q.metadata_id desc, q.position desc limit 1)
                  as price from days d)
select addr_id, spendable_epoch, cast(lovelace as decimal(38,0)) as lovelace, paid_at, price, lovelace::double / 1e6 * price as value
from paid left join priced using (spendable_epoch)
"""
