"""Gains and losses of staking accounts, matched first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.operators.running import apart_from_busy_keys, filled_from_neighbours, running_total
from stakeflow.operators.storage import materialize
from stakeflow.plans.accounts import MOVES_SQL, STATEMENT_ORDER, SUM, account_changes, account_moves, dollar_quotes
from stakeflow.session import new_table_path
from stakeflow.sources.ledger import Ledger


def prices_at(moments: DataFrame, quotes: DataFrame, parts: int | None = None) -> DataFrame:
    """Each distinct ``time`` of ``moments`` with ``price``, that of the newest quote at or before it (NULL if there is none).

    Moments and quotes form one sequence in time, cut into ranges, so neither
    side has to fit into one task.
    """
    newest = quotes.groupBy("time").agg(F.max("quote")["price"].alias("price"))
    asked = moments.select("time").distinct().withColumn("asked", F.lit(True)).join(newest, "time", "full")
    return filled_from_neighbours(asked, [], ["time"], ["price"], parts=parts).where("asked").select("time", "price")


def _matched(moves: DataFrame, parts: int | None, whole: bool) -> DataFrame:
    """Received and given stretches of each account that have money in common; see :func:`realized_gains`."""
    directed = moves.where("net != 0 and time is not null").withColumns({"given": F.col("net") < 0, "amount": F.abs("net")})
    ends = running_total(directed, ["stake_address_id", "given"], STATEMENT_ORDER, "amount", "end", parts, whole)
    stretch = F.struct((F.col("end") - F.col("amount")).cast(SUM).alias("start"), "end", "tx_id", "time", "price")
    # The line is read from its far end, in the order in which the cuts are put together.
    cuts = (ends.groupBy("stake_address_id", (-F.col("end")).alias("cut"))
            .agg(F.max(F.when(~F.col("given"), stretch)).alias("r"), F.max(F.when(F.col("given"), stretch)).alias("g")))
    return filled_from_neighbours(cuts, ["stake_address_id"], ["cut"], ["r", "g"], parts=parts, whole=whole).where("r is not null and g is not null")


def realized_gains(ledger: Ledger, registry: DataFrame | None = None, parts: int | None = None) -> DataFrame:
    """Gain or loss in dollars on all money that staking accounts gave away.

    The k-th lovelace that an account gives away is the k-th that it received.
    Laid end to end, what the account received and what it gave away are two
    rows of stretches over the same line. Every end of a stretch is a cut, and
    the piece before a cut lies in the next stretch to end on either side. So a
    look ahead along the line finds both, without comparing stretches in pairs.
    A task does all this for whole accounts; only the line of a busy account is
    cut into ranges (``parts``).

    One row per account, giving and receiving transaction with money in common.
    Prices are the newest quotes at or before each block's time, from the
    publishers of ``registry`` only, if given. Without a price, ``cost`` or
    ``proceeds`` and with them ``gain`` are NULL. There are far fewer blocks
    than moves of money, so the blocks are priced and hand their price on.
    """
    prices = materialize(prices_at(ledger.block, dollar_quotes(ledger, registry), parts), new_table_path(ledger.tx.sparkSession, "prices"))
    priced = ledger.replace(block=ledger.block.join(prices, "time", "left"))
    pieces = apart_from_busy_keys(account_changes(priced, ("price",)), ["stake_address_id"],
                                  lambda changes, whole: _matched(account_moves(changes), parts, whole))
    lovelace = (F.least("r.end", "g.end") - F.greatest("r.start", "g.start")).cast(SUM)
    ada = F.col("lovelace").cast("double") / F.lit(1e6)
    return (pieces.select("stake_address_id", F.col("g.tx_id").alias("given_tx_id"), F.col("r.tx_id").alias("received_tx_id"),
                          F.col("r.time").alias("received_at"), F.col("g.time").alias("given_at"), lovelace.alias("lovelace"),
                          F.col("r.price").alias("bought"), F.col("g.price").alias("sold"))
            .withColumns({"cost": ada * F.col("bought"), "proceeds": ada * F.col("sold")})
            .withColumn("gain", F.col("proceeds") - F.col("cost")).drop("bought", "sold"))


REALIZED_GAINS_SQL = f"""
with {MOVES_SQL},
moves as (select stake_address_id, time, block_index, tx_id, value as v from outs where stake_address_id is not null
          union all
          select o.stake_address_id, s.time, s.block_index, s.tx_id, -o.value
          from outs o join spends s on s.tx_out_id = o.tx_id and s.tx_out_index = o.index and s.n = 1 where stake_address_id is not null),
nets as (select stake_address_id, time, block_index, tx_id, sum(v) as net from moves group by all having sum(v) != 0),
quotes as (select b.time, q.tx_id, q.metadata_id, q.position, cast(q.value as double) as price
           from ({{quotes}}) q join tx t on t.id = q.tx_id join block b on b.id = t.block_id
           where q.pair = 'ADAUSD' and q.source = 'coinGecko' and regexp_full_match(q.value, '[0-9]+([.][0-9]+)?') and cast(q.value as double) > 0),
newest as (select time, arg_max(price, (tx_id, metadata_id, position)) as price from quotes group by time),
priced as (select n.*, q.price from nets n asof left join newest q on n.time >= q.time),
ends as (select *, abs(net) as amount, sum(abs(net)) over (partition by stake_address_id, net < 0 order by time, block_index, tx_id) as e from priced)
select g.stake_address_id, g.tx_id as given_tx_id, r.tx_id as received_tx_id, r.time as received_at, g.time as given_at,
       cast(least(r.e, g.e) - greatest(r.e - r.amount, g.e - g.amount) as decimal(38,0)) as lovelace,
       lovelace::double / 1e6 * r.price as cost, lovelace::double / 1e6 * g.price as proceeds, proceeds - cost as gain
from ends g join ends r on r.stake_address_id = g.stake_address_id and r.net > 0 and g.net < 0
                       and r.e > g.e - g.amount and g.e > r.e - r.amount
"""
