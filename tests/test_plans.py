"""Plan shapes that keep the large chain tables from being shuffled or paired needlessly.

Automatic broadcast is switched off so every join takes the form it would
have once the tables are too large for Spark's file-size estimate; only the
library's own row-checked broadcasts remain.
"""

import datetime as dt
import re
import tempfile

import pytest

from stakeflow import jobs
from stakeflow.plans import chain, feeds
from stakeflow.sources.ledger import read_ledger

AS_OF = dt.datetime(2024, 7, 15, 12, 0, 0)
# Publisher addresses that appear in the test tables.
REGISTRY = [
    ("PUB_A", "addr1v5967v0jpq74j3f3kc7u6r6ur6w554l766wl5q3rd3l4pyqy8nf44c"),
    ("PUB_B", "addr1v6wclxmffj3hrv3292qthllvlu6tmardv8q0wpvh0xq2c83k6r6mtv"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan: str) -> list[str]:
    """Shuffle exchanges of a plan (broadcast exchanges excluded)."""
    return re.findall(r"(?<!Broadcast)Exchange (?:hash|range|Single|Round)", plan)


@pytest.fixture()
def ledger(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield read_ledger(spark, sf0001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_blocks_meet_their_producers_without_a_shuffle(ledger):
    assert not _shuffles(_plan(chain.block_producers(ledger)))


def test_publisher_spends_and_feed_history_use_no_shuffle_join(spark, ledger):
    registry = spark.createDataFrame(REGISTRY, "ticker string, address string")
    assert not _shuffles(_plan(feeds.publisher_spends(ledger, registry)))
    assert "SortMergeJoin" not in _plan(feeds.price_feed_history(ledger, registry))


def test_jobs_read_stored_events_instead_of_the_chain_tables(spark, sf0001):
    registry = spark.createDataFrame(REGISTRY, "ticker string, address string")
    for df, tables in ((jobs.pool_history(spark, sf0001), ("tx", "pool_update", "stake_address")),
                       (jobs.pool_reward_split(spark, sf0001), ("tx",)),
                       (jobs.price_feed_history(spark, sf0001, registry), ("tx_out", "tx_in"))):
        read = {path.rsplit("/", 1)[1] for path in df.inputFiles()}
        assert read and not read & {f"{name}.parquet" for name in tables}


PLANS = {
    "block_producers": chain.block_producers, "tx_outputs": chain.tx_outputs, "tx_inputs": chain.tx_inputs,
    "spend_links": chain.spend_links, "epoch_chain_stats": chain.epoch_chain_stats,
    "daily_activity": chain.daily_activity, "tx_balance_check": chain.tx_balance_check,
    "address_lifetimes": chain.address_lifetimes,
    
    
    
    
    
    
    
    
    
    
    
    "drand_beacons": feeds.drand_beacons,
    "metadata_key_stats": feeds.metadata_key_stats,
}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_plan_pairs_rows_without_a_key(ledger, name):
    plan = _plan(PLANS[name](ledger))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_ranking_spent_outputs_needs_no_shuffle_of_its_own(ledger):
    """Transactions, blocks, spends, dated spends and outputs are dealt out once each, dated transactions once more."""
    assert len(_shuffles(_plan(chain.tx_inputs(ledger)))) == 6
