"""Runnable jobs: each takes a session and the folder holding the ledger tables.

A job reads the tables, binds the operator's parameters and returns the
result DataFrame. Parameters default to values that make sense on any
ledger: ``as_of`` is the chain tip (the latest block time), ``policy`` the
policy held in the most output rows, the publisher registry the mainnet one.
Jobs that write tables put them in a new folder under the session's
``spark.checkpoint.dir`` unless given a path.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.functions.columns import hex_lower
from stakeflow.operators.context import broadcast_within
from stakeflow.operators.storage import ProgressLog, materialize, read_back, replace_partitions
from stakeflow.plans import accounts, assets, chain, concentration, feeds, gains, payouts, pools, rewards, views
from stakeflow.session import new_table_path
from stakeflow.sources.ingest import ingest_ledger
from stakeflow.sources.ledger import Ledger, read_ledger
from stakeflow.sources.rollback import LedgerVersions, roll_back

# Epochs that the upsert recomputes in one pass over the snapshots.
EPOCHS_AT_A_TIME = 16


def chain_tip(ledger: Ledger) -> dt.datetime:
    """Time of the latest block (one aggregate row); the first day of all if there is none."""
    return ledger.block.agg(F.max("time")).first()[0] or dt.datetime.min


def busiest_policy(ledger: Ledger) -> str:
    """Hex id of the policy held in the most output rows, ties by smallest id; zeros if no output holds a token."""
    row = (ledger.tx_out.select(F.explode("assets").alias("a"))
           .groupBy(hex_lower("a.policy").alias("p")).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("p").asc()).first())
    return row.p if row else "0" * 56


def _ledger(spark: SparkSession, location: str) -> Ledger:
    return read_ledger(spark, location)


def _store(spark: SparkSession, kind: str, rows: DataFrame) -> DataFrame:
    """``rows`` written once under the checkpoint folder and read back."""
    return materialize(rows, new_table_path(spark, kind))


def _dated_ledger(spark: SparkSession, location: str) -> Ledger:
    """The ledger with its pool certificates and notices dated once, so that ``tx`` and ``block`` aren't read for each use."""
    return pools.with_dated_events(_ledger(spark, location), partial(_store, spark, "dated-pool-events"))


# --- chain -----------------------------------------------------------------------------------

def block_producers(spark, location):
    return chain.block_producers(_ledger(spark, location))


def tx_outputs(spark, location):
    return chain.tx_outputs(_ledger(spark, location))


def tx_inputs(spark, location):
    return chain.tx_inputs(_ledger(spark, location))


def spend_links(spark, location):
    return chain.spend_links(_ledger(spark, location))


def epoch_chain_stats(spark, location):
    return chain.epoch_chain_stats(_ledger(spark, location))


def ledger_epochs(spark, location):
    return chain.ledger_epochs(_ledger(spark, location))


def daily_activity(spark, location):
    return chain.daily_activity(_ledger(spark, location))


def fee_by_size_bucket(spark, location):
    return chain.fee_by_size_bucket(_ledger(spark, location))


def tx_balance_check(spark, location):
    return chain.tx_balance_check(_ledger(spark, location))


def address_lifetimes(spark, location):
    return chain.address_lifetimes(_ledger(spark, location))


# --- pools -----------------------------------------------------------------------------------

def pool_updates(spark, location):
    return pools.pool_updates(_ledger(spark, location))


def pool_retirements(spark, location):
    return pools.pool_retirements(_ledger(spark, location))


def pool_epoch_spine(spark, location):
    return pools.pool_epoch_spine(_ledger(spark, location))


def pool_first_epoch(spark, location):
    return pools.pool_first_epoch(_ledger(spark, location))


def pool_params_by_epoch(spark, location):
    return pools.pool_params_by_epoch(_dated_ledger(spark, location))


def pool_notices_so_far(spark, location):
    return pools.pool_notices_so_far(_ledger(spark, location))


def pool_history(spark, location):
    return pools.pool_history(_dated_ledger(spark, location))


def pool_owners(spark, location):
    return pools.pool_owners(_dated_ledger(spark, location))


def pool_owner_changes(spark, location):
    return pools.pool_owner_changes(_ledger(spark, location))


def current_pool_params(spark, location):
    return pools.current_pool_params(_dated_ledger(spark, location))


def retired_pool_stake(spark, location):
    return pools.retired_pool_stake(_dated_ledger(spark, location))


# --- rewards ---------------------------------------------------------------------------------

def stored_pool_history(spark: SparkSession, ledger: Ledger) -> DataFrame:
    """The pool history written once under the checkpoint folder and read back.

    The reward queries use it twice (roles and owners); storing it computes it
    once, cuts its lineage, and lets the small table be counted and broadcast.
    """
    return _store(spark, "pool_history", pools.pool_history(ledger))


def reward_details(spark, location):
    ledger = _dated_ledger(spark, location)
    return rewards.reward_details(ledger, stored_pool_history(spark, ledger))


def reward_summary(spark, location):
    ledger = _dated_ledger(spark, location)
    return rewards.reward_summary(ledger, stored_pool_history(spark, ledger))


def annualized_account_returns(spark, location):
    return rewards.annualized_account_returns(_ledger(spark, location))


def account_roles(spark, location):
    return rewards.account_roles(_dated_ledger(spark, location))


def pool_reward_split(spark, location):
    return rewards.pool_reward_split(_dated_ledger(spark, location))


def pool_stake_share(spark, location):
    return rewards.pool_stake_share(_ledger(spark, location))


def pool_block_production(spark, location):
    return rewards.pool_block_production(_ledger(spark, location))


def epoch_reward_totals(spark, location):
    return rewards.epoch_reward_totals(_ledger(spark, location))


def reward_reconciliation(spark, location):
    return rewards.reward_reconciliation(_ledger(spark, location))


def delegation_moves(spark, location):
    return rewards.delegation_moves(_ledger(spark, location))


def stake_age(spark, location):
    return rewards.stake_age(_ledger(spark, location))


def pool_epoch_rewards(spark: SparkSession, location: str, table: str | None = None) -> DataFrame:
    """Per pool and epoch rewards, written partitioned by epoch and read back.

    A rerun into the same ``table`` replaces the epochs it computes and
    leaves other epochs as they were.
    """
    table = table or new_table_path(spark, "pool_epoch_rewards")
    result = rewards.pool_epoch_rewards(_ledger(spark, location))
    replace_partitions(result, table, "epoch_no")
    return read_back(spark, table, result.schema)


def pool_epoch_rewards_upsert(spark: SparkSession, location: str, table: str | None = None) -> DataFrame:
    """Merge per-pool epoch rewards of new and changed epochs into a stored table (see
    :func:`upsert_pool_epoch_rewards`) and return the stored table."""
    table, ledger = table or new_table_path(spark, "pool_epoch_rewards_upsert"), _dated_ledger(spark, location)
    upsert_pool_epoch_rewards(ledger, table)
    return stored_pool_epoch_rewards(ledger, table)


def stored_pool_epoch_rewards(ledger: Ledger, table: str) -> DataFrame:
    """The stored table with the pools' names as they are known now, which may have come after the epoch was stored."""
    stored = read_back(ledger.block.sparkSession, table, rewards.POOL_EPOCH_REWARDS)
    names = ledger.pool_hash.select(F.col("id").alias("pool_id"), F.col("view").alias("pool"))
    return stored.drop("pool").join(broadcast_within(names), "pool_id", "left").select(stored.columns)


def _epoch_marks(rows: DataFrame, epoch: str) -> dict[int, str]:
    """A fingerprint of the rows of each epoch, whatever their order."""
    marks = rows.groupBy(F.col(epoch).alias("epoch")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("hash"))
    return {r.epoch: f"{r.n}:{r.hash}" for r in marks.collect() if r.epoch is not None}


def upsert_pool_epoch_rewards(ledger: Ledger, table: str) -> list[int]:
    """Bring ``table`` up to date with every snapshot epoch of ``ledger``; returns the epochs it redid.

    Rewards become spendable two epochs after their snapshot, and rows may
    arrive late, so a progress log under ``{table}_progress`` keeps a
    fingerprint of each epoch's snapshots, rewards and certificates so far.
    Epochs whose input is new or has changed are recomputed in ascending order,
    a few at a time, and replace their partitions wholly; the others aren't
    touched. Each group of epochs is recorded once it is stored, so a run that
    stops midway loses one group at most.
    """
    log = ProgressLog(ledger.epoch_stake.sparkSession, f"{table}_progress")
    stakes, earned = _epoch_marks(ledger.epoch_stake, "epoch_no"), _epoch_marks(ledger.reward, "earned_epoch")
    certificates = _epoch_marks(pools.dated_certificates(ledger), "epoch_no")
    marks = {}
    for epoch, mark in stakes.items():
        known = sorted((e, m) for e, m in certificates.items() if e <= epoch)
        marks[epoch] = hashlib.sha256(repr((mark, earned.get(epoch), known)).encode()).hexdigest()
    done = log.done()
    changed = sorted(epoch for epoch, mark in marks.items() if done.get(epoch) != mark)
    for first in range(0, len(changed), EPOCHS_AT_A_TIME):
        group = changed[first:first + EPOCHS_AT_A_TIME]
        merge_epochs(ledger, table, group)
        log.record({epoch: marks[epoch] for epoch in group})
    return changed


def merge_epochs(ledger: Ledger, table: str, epochs: list[int]) -> None:
    """Recompute some epochs of per-pool rewards and replace them in ``table``."""
    batch = ledger.replace(epoch_stake=ledger.epoch_stake.where(F.col("epoch_no").isin(epochs)),
                           reward=ledger.reward.where(F.col("earned_epoch").isin(epochs)))
    replace_partitions(rewards.pool_epoch_rewards(batch), table, "epoch_no")


def reward_lag(spark: SparkSession, location: str, expected_gap: int = 2) -> DataFrame:
    payments = [spark.read.parquet(f"{location}/{name}.parquet") for name in ("reward", "instant_reward")]
    return rewards.reward_lag(*payments, expected_gap)


def pool_saturation(spark: SparkSession, location: str) -> DataFrame:
    return rewards.pool_saturation(_ledger(spark, location), spark.read.parquet(f"{location}/epoch_param.parquet"))


def pool_live_epochs(spark, location):
    return pools.pool_live_epochs(_dated_ledger(spark, location))


# --- assets ----------------------------------------------------------------------------------

def asset_mints(spark, location, policy: str | None = None):
    return assets.asset_mints(_ledger(spark, location), policy)


def unspent_outputs_as_of(spark, location, as_of: dt.datetime | None = None):
    ledger = _ledger(spark, location)
    return assets.unspent_outputs_as_of(ledger, as_of or chain_tip(ledger))


def holdings_snapshot(spark: SparkSession, location: str, policy: str | None = None,
                      as_of: dt.datetime | None = None, table: str | None = None) -> DataFrame:
    """Holdings of one policy at ``as_of``, validated, written as a table and read back."""
    ledger = _ledger(spark, location)
    policy = policy or busiest_policy(ledger)
    snapshot = assets.asset_holdings(ledger, policy, as_of or chain_tip(ledger))
    return materialize(snapshot, table or new_table_path(spark, "holdings_snapshot"))


def circulating_supply(spark, location, as_of: dt.datetime | None = None, policy: str | None = None):
    ledger = _ledger(spark, location)
    return assets.circulating_supply(ledger, as_of or chain_tip(ledger), policy)


def token_holders_as_of(spark, location, as_of: dt.datetime | None = None, policy: str | None = None):
    ledger = _ledger(spark, location)
    return assets.token_holders_as_of(ledger, as_of or chain_tip(ledger), policy or busiest_policy(ledger))


def account_balances_as_of(spark, location, as_of: dt.datetime | None = None):
    ledger = _ledger(spark, location)
    return assets.account_balances_as_of(ledger, as_of or chain_tip(ledger))


def top_holders(spark, location, as_of: dt.datetime | None = None, k: int = 10):
    ledger = _ledger(spark, location)
    return assets.top_holders(ledger, as_of or chain_tip(ledger), k)


def net_minted_supply(spark, location):
    return assets.net_minted_supply(_ledger(spark, location))


def token_name_decode(spark, location):
    return assets.token_name_decode(_ledger(spark, location))


def nft_metadata_names(spark, location):
    return assets.nft_metadata_names(_ledger(spark, location))


# --- accounts --------------------------------------------------------------------------------

def account_statement(spark, location):
    return accounts.account_statement(_ledger(spark, location))


def activity_sessions(spark, location, gap: dt.timedelta = dt.timedelta(days=1)):
    return accounts.account_statement(_ledger(spark, location), then=lambda rows, whole: accounts.activity_sessions(rows, gap, whole))


def token_holding_periods(spark, location, policy: str | None = None):
    return accounts.token_holding_periods(_ledger(spark, location), policy)


def supply_age(spark, location):
    return accounts.supply_age(_ledger(spark, location))


def reward_income(spark, location, registry: DataFrame | None = None):
    instant = spark.read.parquet(f"{location}/instant_reward.parquet")
    return accounts.reward_income(_ledger(spark, location), instant, registry or feeds.mainnet_registry(spark))


def realized_gains(spark, location, registry: DataFrame | None = None):
    return gains.realized_gains(_ledger(spark, location), registry)


def reward_audit(spark, location):
    return payouts.reward_audit(_dated_ledger(spark, location))


def operator_concentration(spark, location):
    return concentration.operator_concentration(_dated_ledger(spark, location))


def holder_payouts(spark: SparkSession, location: str, amount: int = 10 ** 12, policy: str | None = None,
                   as_of: dt.datetime | None = None, table: str | None = None) -> DataFrame:
    """The payout list of one policy's holders, or of every policy's, written as a table and read back."""
    ledger = _ledger(spark, location)
    shares = payouts.holder_payouts(ledger, as_of or chain_tip(ledger), amount, policy)
    return materialize(shares, table or new_table_path(spark, "holder-payouts"))


# --- feeds and metadata ----------------------------------------------------------------------

def publisher_spends(spark, location, registry: DataFrame | None = None):
    return feeds.publisher_spends(_ledger(spark, location), registry or feeds.mainnet_registry(spark),
                                  partial(_store, spark, "publisher-spends"))


def price_feed_history(spark, location, registry: DataFrame | None = None):
    return feeds.price_feed_history(_ledger(spark, location), registry or feeds.mainnet_registry(spark),
                                    partial(_store, spark, "publisher-spends"))


def feed_quotes_long(spark, location):
    return feeds.feed_quotes_long(_ledger(spark, location))


def drand_beacons(spark, location):
    return feeds.drand_beacons(_ledger(spark, location))


def metadata_key_stats(spark, location):
    return feeds.metadata_key_stats(_ledger(spark, location))


# --- catalog and ingest ----------------------------------------------------------------------

def ledger_views(spark, location, registry: DataFrame | None = None):
    return views.publish_views(spark, location, registry)


def ledger_ingest(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    return ingest_ledger(spark, location, output or new_table_path(spark, "ledger_ingest"))


def ledger_rollback(spark: SparkSession, location: str, keep_until: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """Store the ledger without the blocks after ``keep_until`` as the version in force under ``root``."""
    return roll_back(spark, location, LedgerVersions(spark, root or new_table_path(spark, "ledger_rollback")), keep_until)


# --- flows and approximate statistics --------------------------------------------------------

def address_clusters(spark, location):
    from stakeflow.plans import flows
    return flows.address_clusters(_ledger(spark, location))


def address_flow_rank(spark, location):
    from stakeflow.plans import flows
    return flows.address_flow_rank(_ledger(spark, location))


def spend_trace(spark: SparkSession, location: str, tx_id: int | None = None) -> DataFrame:
    """Where the money of a transaction went; by default of the first one that anything was spent from."""
    from stakeflow.plans import flows
    ledger = _ledger(spark, location)
    start = flows.first_spent_transaction(ledger) if tx_id is None else tx_id
    return flows.spend_trace(ledger, -1 if start is None else start)


def peel_chains(spark, location):
    from stakeflow.plans import flows
    return flows.peel_chains(_ledger(spark, location))


def approx_distinct_addresses(spark, location):
    from stakeflow.plans import approx
    return approx.approx_distinct_addresses(_ledger(spark, location))


def approx_value_quantiles(spark, location):
    from stakeflow.plans import approx
    return approx.approx_value_quantiles(_ledger(spark, location))


def approx_top_receivers(spark, location, k: int = 100):
    from stakeflow.plans import approx
    return approx.approx_top_receivers(_ledger(spark, location), k)


# --- streaming -------------------------------------------------------------------------------

def stream_epoch_stats(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Stream blocks and transactions of ``location`` to the end and return per-epoch totals."""
    from stakeflow.streaming import jobs as sj
    from stakeflow.streaming.sources import ledger_stream, run_to_end
    out = out or new_table_path(spark, "stream_epoch_stats")
    for q in sj.epoch_stats_stream(ledger_stream(spark, location, "block"), ledger_stream(spark, location, "tx"), out):
        run_to_end(q)
    return sj.epoch_stats_table(spark, out)


def stream_utxo_state(spark: SparkSession, location: str, out: str | None = None, fold_every: int = 16) -> DataFrame:
    """Stream outputs and spends of ``location`` into the unspent set and return it."""
    from stakeflow.streaming import jobs as sj
    from stakeflow.streaming.sources import ledger_stream, run_to_end
    table = sj.UtxoTable(spark, out or new_table_path(spark, "stream_utxo_state"), fold_every)
    run_to_end(sj.utxo_stream(ledger_stream(spark, location, "tx_out"), ledger_stream(spark, location, "tx_in"), table))
    return table.current()


def stream_latest_prices(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Stream metadata of ``location`` and return the latest quote per pair and source."""
    from stakeflow.streaming import jobs as sj
    from stakeflow.streaming.sources import ledger_stream, run_to_end
    out = out or new_table_path(spark, "stream_latest_prices")
    read = partial(_ledger, spark, location)
    run_to_end(sj.latest_prices_stream(ledger_stream(spark, location, "tx_metadata"), read, out))
    return sj.latest_prices(spark, read, out)


def stream_hot_address_alert(spark: SparkSession, location: str, threshold: int = 2,
                             out: str | None = None) -> DataFrame:
    """Stream outputs of ``location`` and return (hour, address) pairs over ``threshold`` outputs."""
    from stakeflow.streaming import jobs as sj
    from stakeflow.streaming.sources import ledger_stream, run_to_end
    out = out or new_table_path(spark, "stream_hot_address_alert")
    read = partial(_ledger, spark, location)
    run_to_end(sj.hot_address_stream(ledger_stream(spark, location, "tx_out"), read, out))
    return sj.hot_addresses(spark, read, out, threshold)


def stream_delegator_alerts(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Stream certificates and retirement notices of ``location`` and return whom they concern."""
    from stakeflow.streaming import jobs as sj
    from stakeflow.streaming.sources import ledger_stream, run_to_end
    out = out or new_table_path(spark, "stream_delegator_alerts")
    run_to_end(sj.delegator_alert_stream(ledger_stream(spark, location, "pool_update"), ledger_stream(spark, location, "pool_retire"), out))
    return sj.delegator_alerts(spark, _ledger(spark, location), out)


# --- learned models --------------------------------------------------------------------------

def pool_reward_forecast(spark, location):
    from stakeflow.plans import learned
    return learned.pool_reward_forecast(_ledger(spark, location))


def fee_anomaly_model(spark, location):
    from stakeflow.plans import learned
    return learned.fee_anomaly_model(_ledger(spark, location))
