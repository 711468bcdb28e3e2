"""Shares of a sum for the holders of tokens, and what a pool owes its delegators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.functions.columns import hex_lower
from stakeflow.operators.context import broadcast_within
from stakeflow.operators.running import running_total
from stakeflow.operators.storage import materialize
from stakeflow.plans import pools
from stakeflow.plans.assets import HELD_SQL, held_tokens
from stakeflow.plans.rewards import ACCOUNT_ROLES_SQL, SUM, unique_stakes
from stakeflow.session import new_table_path
from stakeflow.sources.ledger import Ledger

# Digits of the amount that one step of the division takes in.
STEP_DIGITS = 6


def _share_and_rest(amount: int, part: str, whole: str) -> tuple[F.Column, F.Column]:
    """``amount * part / whole`` rounded down, and the remainder, exact where the product would pass 38 digits.

    Long division in steps of six digits: no step holds more than ``whole`` times a million.
    """
    digits = str(amount)
    digits = digits.zfill(-(-len(digits) // STEP_DIGITS) * STEP_DIGITS)
    base = F.lit(10 ** STEP_DIGITS).cast("decimal(7,0)")
    share = rest = F.lit(0).cast(SUM)
    for at in range(0, len(digits), STEP_DIGITS):
        step = (rest * base + F.col(part) * F.lit(int(digits[at:at + STEP_DIGITS])).cast("decimal(7,0)")).cast(SUM)
        rest = (step % F.col(whole)).cast(SUM)
        share = (share * base + F.call_function("div", step, F.col(whole))).cast(SUM)
    return share, rest


def holder_payouts(ledger: Ledger, as_of: dt.datetime, amount: int = 10 ** 12, policy: str | None = None, parts: int | None = None) -> DataFrame:
    """Share out ``amount`` lovelace among the staking accounts that hold tokens of a policy at ``as_of``, by how many they hold.

    Without ``policy``, every policy shares out the amount on its own. Shares
    are rounded down, and what is left goes, one lovelace each, to those who
    lost the largest fraction, ties to the smaller account; so they add up to
    the amount exactly. The holders of a popular policy are put in order in
    ranges (``parts``), not in one task. Holders whose share is 0 stay listed.
    """
    if not isinstance(amount, int) or amount < 0:
        raise ValueError(f"amount must be a whole number of lovelace, got {amount!r}")
    held = held_tokens(ledger, as_of, policy).where("stake_address_id is not null and a.policy is not null and a.quantity > 0")
    spark = ledger.tx.sparkSession
    tokens = materialize(held.groupBy(hex_lower("a.policy").alias("policy"), "stake_address_id").agg(F.sum("a.quantity").cast(SUM).alias("tokens")),
                         new_table_path(spark, "policy-holders"))
    wholes = tokens.groupBy("policy").agg(F.sum("tokens").cast(SUM).alias("whole"))
    share, rest = _share_and_rest(amount, "tokens", "whole")
    shares = materialize(tokens.join(broadcast_within(wholes), "policy").select("policy", "stake_address_id", "tokens", share.alias("share"), (-rest).alias("kept")),
                         new_table_path(spark, "rounded-shares"))
    left = shares.groupBy("policy").agg((F.lit(amount).cast(SUM) - F.sum("share")).cast(SUM).alias("left"))
    placed = running_total(shares.withColumn("one", F.lit(1)), ["policy"], ["kept", "stake_address_id"], "one", "place", parts)
    extra = F.when(F.col("place") <= F.col("left"), 1).otherwise(0)
    return placed.join(broadcast_within(left), "policy").select("policy", "stake_address_id", "tokens", (F.col("share") + extra).cast(SUM).alias("lovelace"))


def reward_audit(ledger: Ledger) -> DataFrame:
    """What each delegator should have been paid out of its pool's rewards, beside what was paid.

    A pool's pot is all it earned in an epoch for members and leader. The fixed
    cost and the margin in force come off, and the rest is shared by stake,
    owners included. Owners themselves aren't listed, nor are pools without a
    pot or without a certificate in force. Stakes and rewards are added up per
    account before they meet; only tables of one row per pool and epoch are
    broadcast.
    """
    key = ["epoch_no", "pool_id"]
    earned = ledger.reward.withColumnRenamed("earned_epoch", "epoch_no")
    pots = earned.where("type in ('member', 'leader')").groupBy(*key).agg(F.sum("amount").cast(SUM).alias("pot"))
    terms = (pools.pool_params_by_epoch(ledger, with_owners=True).where("active_update_id is not null")
             .select("epoch_no", F.col("pool_hash_id").alias("pool_id"), "active_fixed_cost", "active_margin", "registered_owners"))
    stakes = materialize(unique_stakes(ledger).groupBy(*key, "addr_id").agg(F.sum("amount").cast(SUM).alias("stake")),
                         new_table_path(ledger.tx.sparkSession, "account-stakes"))
    wholes = stakes.groupBy(*key).agg(F.sum("stake").cast(SUM).alias("whole"))
    due = materialize(pots.join(terms, key).join(wholes, key), new_table_path(ledger.tx.sparkSession, "pots-and-terms"))
    paid = earned.where("type = 'member'").groupBy(*key, "addr_id").agg(F.sum("amount").cast(SUM).alias("paid"))
    to_share = (F.col("pot") - F.col("active_fixed_cost")).cast("double") * (1 - F.col("active_margin"))
    expected = (F.when((F.col("pot") <= F.col("active_fixed_cost")) | (F.col("whole") == 0), 0.0)
                .otherwise(to_share * F.col("stake").cast("double") / F.when(F.col("whole") != 0, F.col("whole").cast("double"))))
    return (stakes.join(broadcast_within(due), key).where(~F.coalesce(F.array_contains("registered_owners", F.col("addr_id")), F.lit(False)))
            .join(paid, [*key, "addr_id"], "left")
            .select(*key, "addr_id", "stake", F.coalesce("paid", F.lit(0)).cast(SUM).alias("paid"), expected.alias("expected"))
            .withColumn("ratio", F.when(F.col("expected") != 0, F.col("paid").cast("double") / F.col("expected"))))


# Takes ``as_of`` and ``amount`` as SQL expressions.
HOLDER_PAYOUTS_TEMPLATE = "with " + HELD_SQL + """,
sums as (select lower(hex(a.policy)) as policy, stake_address_id, sum(a.quantity)::hugeint as n
         from tokens where stake_address_id is not null and a.policy is not null and a.quantity > 0 group by all),
shares as (select *, {amount}::hugeint * n as due, sum(n) over (partition by policy)::hugeint as whole from sums),
placed as (select *, due // whole as share, row_number() over (partition by policy order by due % whole desc, stake_address_id) as place from shares)
select policy, stake_address_id, cast(n as decimal(38,0)) as tokens,
       cast(share + case when place <= {amount}::hugeint - sum(share) over (partition by policy) then 1 else 0 end as decimal(38,0)) as lovelace
from placed
"""

REWARD_AUDIT_SQL = f"""
with roles as ({ACCOUNT_ROLES_SQL}),
terms as ({pools.POOL_PARAMS_BY_EPOCH_SQL}),
pots as (select earned_epoch as epoch_no, pool_id, sum(amount) as pot from reward where type in ('member', 'leader') group by all),
paid as (select earned_epoch as epoch_no, pool_id, addr_id, sum(amount) as paid from reward where type = 'member' group by all),
stakes as (select epoch_no, pool_id, addr_id, sum(amount) as stake, max(is_owner_addr) as owner
           from (select distinct * from epoch_stake) join roles using (id, epoch_no, pool_id, addr_id) group by all),
whole as (select *, sum(stake) over (partition by epoch_no, pool_id) as whole from stakes)
select w.epoch_no, w.pool_id, w.addr_id, cast(stake as decimal(38,0)) as stake, cast(coalesce(paid, 0) as decimal(38,0)) as paid,
       case when pot <= active_fixed_cost or whole = 0 then 0.0::double
            else (pot - active_fixed_cost)::double * (1 - active_margin) * stake::double / whole::double end as expected,
       case when expected != 0 then coalesce(paid, 0)::double / expected end as ratio
from whole w join pots p on p.epoch_no = w.epoch_no and p.pool_id = w.pool_id
join terms t on t.epoch_no = w.epoch_no and t.pool_hash_id = w.pool_id and t.active_update_id is not null
left join paid d on d.epoch_no = w.epoch_no and d.pool_id = w.pool_id and d.addr_id = w.addr_id
where owner = 0
"""
