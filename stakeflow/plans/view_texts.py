"""The published relations as Spark SQL over the stored tables.

Spark analyses the text of a view anew on every read, so a view always sees
the files that are there by then and chooses its joins by their present size.
Table names stand in braces and are filled in by ``views.view_text``.
"""

from __future__ import annotations

from stakeflow.functions.json import QUOTE_COLUMNS

PUBLISHERS_VIEW = "price_feed_publishers"


def rounded_ratio(numerator: str, denominator: str, places: int) -> str:
    """A quotient of non-negative whole numbers rounded half up, from its whole part and the digits of the rest."""
    n, d = f"cast({numerator} as decimal(38,0))", f"cast({denominator} as decimal(38,0))"
    rest = f"cast({n} - ({n} div {d}) * {d} as decimal(38,0))"
    digits = f"(cast({rest} * {2 * 10 ** places}BD + {d} as decimal(38,0)) div cast(2 * {d} as decimal(38,0)))"
    unit = "0." + "0" * (places - 1) + "1BD"
    return f"cast(cast({n} div {d} as decimal(22,0)) + cast({digits} as decimal(20,0)) * {unit} as decimal(38,{places}))"


BLOCK_PRODUCERS = """
with producers as (
  select leader.id as slot_leader_id, pool.view as pool_hash, pool.id as pool_hash_id
  from {slot_leader} leader left join {pool_hash} pool on leader.pool_hash_id = pool.id)
select {block_columns}, pool_hash, pool_hash_id from {block} join producers using (slot_leader_id)
"""

# Certificates and notices of known pools. Their place orders them, the newest last.
CERTIFICATES = """
certificates as (
  select named.view as pool_id, cert.*, dated.epoch_no, dated.slot_no, dated.epoch_slot_no, dated.time,
         struct(dated.time, cert.registered_tx_id, cert.cert_index, cert.id) as place
  from {pool_update} cert join {pool_hash} named on named.id = cert.hash_id
  join {tx} carrier on carrier.id = cert.registered_tx_id join {block} dated on dated.id = carrier.block_id),
final_certificates as (
  select * from (select *, max(place) over (partition by hash_id, epoch_no) as last_place from certificates) where place = last_place)
"""

NOTICES = """
notices as (
  select named.view as pool_id, lower(hex(named.hash_raw)) as hash, notice.hash_id as pool_hash_id, dated.epoch_no, dated.slot_no,
         dated.epoch_slot_no, dated.time, notice.retiring_epoch, notice.announced_tx_id, notice.cert_index,
         cast(row_number() over (partition by notice.hash_id, dated.epoch_no order by
              struct(dated.time, notice.announced_tx_id, notice.cert_index, notice.id) desc) as bigint) as rownum
  from {pool_retire} notice join {pool_hash} named on named.id = notice.hash_id
  join {tx} carrier on carrier.id = notice.announced_tx_id join {block} dated on dated.id = carrier.block_id)
"""

POOL_UPDATES = f"""
with {CERTIFICATES}
select pool_id, hash_id as pool_hash_id, id as pool_update_id, epoch_no, slot_no, epoch_slot_no, time, pledge, active_epoch_no, meta_id,
       margin, fixed_cost, account.reward_addr_id, account.reward_addr_hash, cert_index, vrf_key_hash, registered_tx_id,
       int(place = max(place) over (partition by hash_id, epoch_no)) as is_epoch_final,
       int(place = max(place) over (partition by hash_id)) as is_current
from certificates
left join (select id as reward_addr_id, view as reward_addr_hash from {{stake_address}}) account using (reward_addr_id)
"""

POOL_RETIREMENTS = f"with {NOTICES} select * from notices"

# A run starts where a certificate comes in and takes its values from the first of its rows that no retirement has removed.
HISTORY = f"""
{CERTIFICATES}, {NOTICES},
pool_epochs as (
  select pool_hash_id, epoch_no
  from (select hash_id as pool_hash_id, explode(sequence(min(epoch_no), (select max(epoch_no) from {{block}}))) as epoch_no
        from certificates group by hash_id)
  left semi join {{block}} using (epoch_no)),
attached as (
  select pool_hash_id, epoch_no, registered, activated, retiring_epoch, announcing_pool is not null as announced,
         count(registered.margin) over so_far as registered_run, count(activated.margin) over so_far as activated_run
  from pool_epochs
  left join (select hash_id as pool_hash_id, epoch_no, struct(*) as registered from final_certificates) using (pool_hash_id, epoch_no)
  left join (select hash_id as pool_hash_id, active_epoch_no as epoch_no, struct(*) as activated from final_certificates)
    using (pool_hash_id, epoch_no)
  left join (select pool_hash_id as announcing_pool, epoch_no as announced_epoch, retiring_epoch from notices where rownum = 1)
    on announcing_pool = pool_hash_id and announced_epoch <= epoch_no
  window so_far as (partition by pool_hash_id order by epoch_no range between unbounded preceding and current row)),
filled as (
  select pool_hash_id, epoch_no, registered.margin is not null as is_new, announced, retiring_epoch,
         first(registered) over (partition by pool_hash_id, registered_run order by epoch_no, registered.id desc nulls last) as r,
         first(activated) over (partition by pool_hash_id, activated_run order by epoch_no, activated.id desc nulls last) as a
  from attached where coalesce(retiring_epoch > epoch_no, true)),
history as (
  select epoch_no, pool_hash_id, int(is_new) as is_registered_epoch, int(announced) as has_announced_retirement, retiring_epoch,
         r.id as pool_update_id, r.pool_id, r.margin as registered_margin, r.pledge as registered_pledge,
         r.fixed_cost as registered_fixed_cost, r.cert_index as registered_cert_index, r.vrf_key_hash as registered_vrf_key_hash,
         r.reward_addr_id as registered_reward_addr, a.margin as active_margin, a.pledge as active_pledge,
         a.fixed_cost as active_fixed_cost, a.cert_index as active_cert_index, a.vrf_key_hash as active_vrf_key_hash,
         a.reward_addr_id as active_reward_addr, a.registered_tx_id
  from filled)
"""

POOL_HISTORY = f"with {HISTORY} select * from history"

OWNERS = """
owners as (
  select epoch_no, pool_hash_id, pool_id, pool_update_id, lower(hex(hash_raw)) as addr, view as bech32_addr, addr_id
  from history
  join (select id as pool_update_id, explode(array_distinct(owner_addr_ids)) as addr_id from {pool_update}) using (pool_update_id)
  join (select id as addr_id, hash_raw, view from {stake_address}) using (addr_id))
"""

POOL_OWNERS = f"with {HISTORY}, {OWNERS} select * from owners"

DETAILS = f"""
{HISTORY}, {OWNERS},
details as (
  select epoch_no, paid_epoch, pool, pool_hash_id, addr_id, stake, reward,
         case when stake > 0 then {rounded_ratio("reward * 73", "stake", 15)} else 0BD end as individual_roa,
         int(coalesce(active_reward_addr = addr_id, false)) as is_rewards_addr, int(is_owner is not null) as is_owner_addr
  from (select epoch_no, addr_id, pool_id as delegated, amount as stake from {{epoch_stake}})
  left join (select addr_id, earned_epoch as epoch_no, spendable_epoch as paid_epoch, amount as reward from {{reward}})
    using (addr_id, epoch_no)
  left join (select id as delegated, id as pool_hash_id, view as pool from {{pool_hash}}) using (delegated)
  left join (select epoch_no, pool_hash_id, active_reward_addr from history) using (epoch_no, pool_hash_id)
  left join (select epoch_no, pool_hash_id, addr_id, true as is_owner from owners) using (epoch_no, pool_hash_id, addr_id))
"""

REWARD_DETAILS = f"""
with {DETAILS}
select epoch_no, paid_epoch, pool, pool_hash_id, addr_id, account.addr, cast(stake / 1000000 as decimal(20,6)) as stake_ada,
       cast(reward / 1000000 as decimal(20,6)) as reward_ada, cast(individual_roa as decimal(38,15)) as individual_roa,
       is_rewards_addr, is_owner_addr
from details left join (select id as addr_id, view as addr from {{stake_address}}) account using (addr_id)
"""

REWARD_SUMMARY = f"""
with {DETAILS},
totals as (
  select epoch_no, pool, pool_hash_id, count(distinct addr_id) as delegators, sum(stake) as staked, sum(reward) as rewarded,
         sum(stake) filter (where is_owner_addr = 1) as pledged, sum(reward) filter (where is_rewards_addr = 1) as to_pool,
         sum(individual_roa) filter (where is_plain) as returns, count(individual_roa) filter (where is_plain) as returning
  from (select *, is_rewards_addr + is_owner_addr = 0 and reward > 0 as is_plain from details) group by epoch_no, pool, pool_hash_id),
rated as (
  select *, case when staked > 0 then {rounded_ratio("rewarded * 73", "staked", 6)} else 0BD end as overall,
         case when rewarded > 0 and returning > 0
              then {rounded_ratio("returns * 1000000000000000BD", "cast(returning as decimal(20,0)) * 1000000000000000BD", 6)} end as mean
  from totals),
shared as (
  select *, cast({rounded_ratio("cast(pledged as decimal(22,0)) * cast(mean * 1000000 as decimal(16,0))", "73000000000000BD", 6)}
                 as decimal(16,6)) as pledge_rewards
  from rated)
select epoch_no, pool, pool_hash_id, delegators, cast(staked * 0.000001BD as decimal(16,6)) as stake,
       cast(rewarded * 0.000001BD as decimal(16,6)) as rewards, cast(pledged * 0.000001BD as decimal(16,6)) as pledged_ada,
       cast(overall as decimal(20,6)) as overall_roa, cast(mean as decimal(20,6)) as delegator_roa,
       cast(to_pool * 0.000001BD as decimal(16,6)) as total_pool_rewards, pledge_rewards,
       cast(to_pool * 0.000001BD - pledge_rewards as decimal(17,6)) as operator_rewards
from shared
"""

# Transactions whose block is known, with the columns that inputs and outputs share.
CARRIERS = """
carriers as (
  select t.id as tx_id, t.hash as tx_hash, lower(hex(t.hash)) as tx_hash_hex, t.fee as tx_fee, t.deposit as tx_deposit, t.size as tx_size,
         block_id, epoch_no, block_no, slot_no, epoch_slot_no, slot_leader_id
  from {tx} t join (select id as block_id, epoch_no, block_no, slot_no, epoch_slot_no, slot_leader_id from {block}) using (block_id))
"""

TX_OUTPUTS = f"""
with {CARRIERS}
select carriers.*, address as output_address, address_raw as output_address_raw, index, value, stake_address_id, payment_cred,
       cast(row_number() over (partition by tx_id order by value desc nulls first, index) as bigint) as val_rank
from carriers join {{tx_out}} using (tx_id)
"""

TX_INPUTS = f"""
with {CARRIERS},
spent as (
  select s.tx_in_id as tx_id, o.tx_id as producer, o.address as input_address, o.address_raw as input_address_raw, o.index, o.value,
         o.stake_address_id, o.payment_cred
  from {{tx_in}} s join {{tx_out}} o on (o.tx_id, o.index) = (s.tx_out_id, s.tx_out_index))
select carriers.*, input_address, input_address_raw, index, value, stake_address_id, payment_cred,
       cast(row_number() over (partition by producer order by value desc nulls first, index) as bigint) as val_rank
from carriers join spent using (tx_id)
"""

ASSET_MINTS = """
with minted as (select id as tx_id, block_id, hash, explode(mint) as token from {tx})
select lower(hex(token.policy)) as policyid, lower(hex(token.name)) as asset_code, epoch_no, time, lower(hex(hash)) as tx_hash,
       token.quantity, metadata_key, metadata
from minted join (select id as block_id, epoch_no, time from {block}) using (block_id)
left join (select tx_id, key as metadata_key, json as metadata from {tx_metadata}) using (tx_id)
"""


def _quote(pair: str, source: str) -> str:
    """The value of the first quote of a pair from one source; a lone object counts as a list of one."""
    node = f"try_variant_get(doc, '$.{pair}', 'variant')"
    quotes = f"coalesce(try_variant_get({node}, '$', 'array<variant>'), if({node} is null, null, array({node})))"
    first = f"get(filter({quotes}, q -> try_variant_get(q, '$.source', 'string') = '{source}'), 0)"
    return f"try_variant_get({first}, '$.value', 'string') as {pair.lower()}_{source.lower()}"


PRICE_FEEDS = f"""
with reports as (
  select spender.epoch_no, spender.block_no, spender.time, ticker as oracle_ticker, m.json, try_parse_json(m.json) as doc,
         struct(spender.time, m.tx_id, m.key, s.tx_out_id, s.tx_out_index) as place
  from {{tx_out}} o join {PUBLISHERS_VIEW} using (address)
  join {{tx_in}} s on (s.tx_out_id, s.tx_out_index) = (o.tx_id, o.index)
  join (select t.id, b.epoch_no, b.block_no, b.time from {{tx}} t join {{block}} b on b.id = t.block_id) spender on spender.id = s.tx_in_id
  join {{tx_metadata}} m on m.tx_id = spender.id)
select epoch_no, block_no, time, oracle_ticker, json, {", ".join(_quote(*pair) for pair in QUOTE_COLUMNS)},
       try_variant_get(doc, '$.DRAND.round', 'string') as drand_round,
       try_variant_get(doc, '$.DRAND.randomness', 'string') as drand_randomness,
       cast(row_number() over (partition by oracle_ticker, epoch_no order by place) as bigint) as epoch_index,
       cast(row_number() over (partition by oracle_ticker, epoch_no order by place desc) as bigint) as epoch_index_rev
from reports
"""

VIEW_TEXTS = {
    "block_producers": BLOCK_PRODUCERS, "pool_updates": POOL_UPDATES, "pool_retirements": POOL_RETIREMENTS, "pool_history": POOL_HISTORY,
    "pool_owners": POOL_OWNERS, "reward_details": REWARD_DETAILS, "reward_summary": REWARD_SUMMARY, "tx_inputs": TX_INPUTS,
    "tx_outputs": TX_OUTPUTS, "asset_mints": ASSET_MINTS, "price_feeds": PRICE_FEEDS,
}
