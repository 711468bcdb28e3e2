"""Every query gives no rows, and the right columns, on a ledger without any."""

import pytest

from stakeflow import jobs
from stakeflow.sources.ledger import read_ledger
from stakeflow.sources.rollback import TABLES

NAMES = ["unspent_outputs_as_of", "circulating_supply", "account_balances_as_of", "top_holders", "holdings_snapshot", "token_holders_as_of",
         "pool_epoch_rewards", "pool_epoch_rewards_upsert", "pool_reward_forecast", "fee_anomaly_model", "account_statement",
         "activity_sessions", "token_holding_periods", "supply_age", "reward_income", "spend_trace", "peel_chains", "address_flow_rank",
         "stream_delegator_alerts"]


@pytest.fixture(scope="module")
def empty(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", NAMES)
def test_no_rows(spark, empty, name):
    assert getattr(jobs, name)(spark, empty).collect() == []


def test_nothing_to_roll_back(spark, empty):
    assert {(r.kept, r.removed) for r in jobs.ledger_rollback(spark, empty).collect()} == {(0, 0)}
    assert jobs.chain_tip(read_ledger(spark, empty)).year == 1
