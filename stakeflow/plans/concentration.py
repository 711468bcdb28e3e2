"""How few operators control the delegated stake."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.operators.graph import membership_components
from stakeflow.plans import pools
from stakeflow.plans.rewards import SUM, unique_stakes
from stakeflow.sources.ledger import Ledger


def operator_concentration(ledger: Ledger) -> DataFrame:
    """Stake per epoch and operator, largest first, with the share that the operators up to each hold together.

    Pools with an owner or an active reward account in common belong to one
    operator, also if linked only through further pools, even ones without
    stake. Each epoch stands alone: pools and accounts are linked as members of
    an epoch, so all epochs are settled in the same few rounds. An operator is
    named by its smallest pool with stake rows in the epoch.
    """
    terms = pools.pool_params_by_epoch(ledger, with_owners=True)
    accounts = F.concat(F.coalesce("registered_owners", F.array().cast("array<bigint>")), F.array("active_reward_addr"))
    pool = F.struct("epoch_no", F.col("pool_hash_id").alias("pool_id"))
    links = (terms.select(pool.alias("pool"), F.explode(accounts).alias("account")).where("account is not null")
             .select("pool", F.struct("pool.epoch_no", "account").alias("held_by")))
    groups = membership_components(links, "pool", "held_by").select("pool.*", F.col("label.pool_id").alias("label"))
    stakes = unique_stakes(ledger).groupBy("epoch_no", "pool_id").agg(F.sum("amount").cast(SUM).alias("stake"))
    # An unlinked pool is its own operator; no linked group carries its number as label.
    operators = (stakes.join(groups, ["epoch_no", "pool_id"], "left").groupBy("epoch_no", F.coalesce("label", "pool_id").alias("label"))
                 .agg(F.min("pool_id").alias("operator"), F.count(F.lit(1)).alias("pools"), F.sum("stake").cast(SUM).alias("stake")))
    epoch = Window.partitionBy("epoch_no")
    largest_first = epoch.orderBy(F.col("stake").desc(), F.col("operator").asc())
    whole = F.sum("stake").over(epoch).cast("double")
    share = F.when(whole == 0, 0.0).otherwise(F.col("stake").cast("double") / F.when(whole != 0, whole))
    return (operators.withColumn("share", share)
            .select("epoch_no", "operator", "pools", "stake", "share", F.row_number().over(largest_first).alias("rank"),
                    F.sum("share").over(largest_first.rowsBetween(Window.unboundedPreceding, 0)).alias("share_so_far")))


OPERATOR_CONCENTRATION_SQL = f"""
with recursive terms as ({pools.POOL_PARAMS_BY_EPOCH_SQL}),
held as (select t.epoch_no, t.pool_hash_id as pool_id, t.active_reward_addr as account from terms t where t.active_reward_addr is not null
         union
         select t.epoch_no, t.pool_hash_id, unnest(u.owner_addr_ids) from terms t join pool_update u on u.id = t.registered_update_id),
pairs as (select distinct a.epoch_no, a.pool_id as p, b.pool_id as q from held a join held b on a.epoch_no = b.epoch_no and a.account = b.account),
reached as (select epoch_no, p, q from pairs union select r.epoch_no, r.p, s.q from reached r join pairs s on s.epoch_no = r.epoch_no and s.p = r.q),
labels as (select epoch_no, p as pool_id, min(q) as label from reached group by all),
stakes as (select epoch_no, pool_id, sum(amount) as stake from (select distinct * from epoch_stake) group by all),
operators as (select s.epoch_no, min(s.pool_id) as operator, count(*) as pools, cast(sum(stake) as decimal(38,0)) as stake
              from stakes s left join labels l on l.epoch_no = s.epoch_no and l.pool_id = s.pool_id group by s.epoch_no, coalesce(l.label, s.pool_id)),
shares as (select *, case when sum(stake) over (partition by epoch_no) = 0 then 0.0::double
                          else stake::double / (sum(stake) over (partition by epoch_no))::double end as share from operators)
select *, row_number() over w as rank, sum(share) over w as share_so_far
from shares window w as (partition by epoch_no order by stake desc, operator)
"""
