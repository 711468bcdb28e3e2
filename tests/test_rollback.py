"""Rolling back a stored ledger: counts, the second run, and a stop midway."""

import datetime as dt
import os

import pytest

from stakeflow import jobs
from stakeflow.sources import rollback
from stakeflow.sources.rollback import LEDGER_ROLLBACK_SQL, TABLES, LedgerVersions, end_of_last_full_epoch, roll_back
from tests.oracle import assert_same


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_counts_equal_their_statement_and_a_second_run_removes_nothing(spark, tables, tmp_path):
    location = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    first = jobs.ledger_rollback(spark, location, root=str(tmp_path))
    assert_same(first, location, LEDGER_ROLLBACK_SQL)
    assert first.where("removed > 0").count() >= 5
    versions = LedgerVersions(spark, str(tmp_path))
    keep_until = end_of_last_full_epoch(spark.read.parquet(f"{location}/block.parquet"))
    second = roll_back(spark, versions.current(), versions, keep_until)
    assert {r.table_name: (r.kept, r.removed) for r in second.collect()} == {r.table_name: (r.kept, 0) for r in first.collect()}


def test_a_stop_midway_leaves_the_old_version(spark, sf0001, tmp_path, monkeypatch):
    versions = LedgerVersions(spark, str(tmp_path))
    assert versions.current() is None
    whole = versions.commit({name: spark.read.parquet(f"{sf0001}/{name}.parquet") for name in TABLES})

    def broken(location, name):
        if name == "reward" and "version-" in location and location != whole:
            raise KeyboardInterrupt
        return f"{location}/{name}.parquet"

    monkeypatch.setattr(rollback, "table_path", broken)
    with pytest.raises(KeyboardInterrupt):
        roll_back(spark, whole, versions)
    assert LedgerVersions(spark, str(tmp_path)).current() == whole
    monkeypatch.undo()
    roll_back(spark, whole, versions)
    assert versions.current() != whole


def test_without_any_kept_block_nothing_of_any_epoch_stays(spark, sf0001, tmp_path):
    got = {r.table_name: r for r in jobs.ledger_rollback(spark, sf0001, dt.datetime(2000, 1, 1), str(tmp_path)).collect()}
    assert all(got[t].kept == 0 for t in ("block", "tx", "epoch_stake", "epoch_param", "reward", "instant_reward"))
    assert got["pool_hash"].removed == 0
