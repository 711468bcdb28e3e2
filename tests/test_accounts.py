"""Account histories against their statements and against cases worked out by hand."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from stakeflow import jobs
from stakeflow.operators import running
from stakeflow.operators.running import apart_from_busy_keys, range_parts, running_total
from stakeflow.plans import accounts
from stakeflow.plans.feeds import FEED_QUOTES_LONG_SQL, registry_values_sql
from stakeflow.sources.ledger import read_ledger
from tests.oracle import assert_same

STATEMENTS = {"account_statement": accounts.ACCOUNT_STATEMENT_SQL, "activity_sessions": accounts.ACTIVITY_SESSIONS_SQL,
              "token_holding_periods": accounts.TOKEN_HOLDING_PERIODS_SQL, "supply_age": accounts.SUPPLY_AGE_SQL}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_equals_its_statement(spark, name, tables):
    location = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert_same(getattr(jobs, name)(spark, location), location, STATEMENTS[name])


def test_reward_income_equals_its_statement(spark, sf0001):
    ledger = read_ledger(spark, sf0001)
    quoting = accounts.dollar_quotes(ledger).select("quote.tx_id")
    addresses = jobs.tx_inputs(spark, sf0001).join(quoting, "tx_id").select("input_address").distinct().limit(3).collect()
    registry = [("P", r.input_address) for r in addresses]
    assert registry
    sql = accounts.REWARD_INCOME_SQL.format(quotes=FEED_QUOTES_LONG_SQL, registry=registry_values_sql(registry))
    got = jobs.reward_income(spark, sf0001, spark.createDataFrame(registry, "ticker string, address string"))
    assert_same(got, sf0001, sql)
    assert got.where("value > 0").count() > 0


def test_running_total_splits_a_busy_key(spark):
    rows = spark.range(20_000).selectExpr("if(id % 3 = 0, id % 50, -1) as key", "id as at", "id % 7 - 3 as v").repartition(8)
    parts = range_parts(rows, ["key", "at"], 10)
    assert parts.where("key = -1").select("part").distinct().count() >= 5
    sums, expected = {}, {}
    for r in sorted(rows.collect(), key=lambda r: r["at"]):
        sums[r.key] = expected[r["at"]] = sums.get(r.key, 0) + r.v
    got = running_total(rows, ["key"], ["at"], "v", "total", 10)
    assert {r["at"]: int(r.total) for r in got.collect()} == expected


def test_every_row_is_worked_on_once_whether_its_key_is_busy_or_not(spark, monkeypatch):
    monkeypatch.setattr(running, "TASK_ROWS", 100)
    rows = [(key, i, 1) for key, n in ((None, 30), (1, 30), (2, 5), (3, 1)) for i in range(n)]
    seen = []

    def work(part, whole):
        seen.append((whole, {r.key for r in part.select("key").distinct().collect()}))
        return running_total(part, ["key"], ["at"], "v", "total", whole=whole)

    table = spark.createDataFrame(rows, "key int, at int, v int")
    got = apart_from_busy_keys(table, ["key"], work).collect()
    assert sorted((r.key or 0, r["at"], int(r.total)) for r in got) == sorted((key or 0, i, i + 1) for key, i, _ in rows)
    assert seen == [(True, {None, 2, 3}), (False, {1})]
    assert apart_from_busy_keys(table.where("at < 0"), ["key"], work).collect() == []


def test_outputs_and_spends_are_read_once(spark, sf0001):
    plan = accounts.account_changes(read_ledger(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert [plan.count(f"{table}.parquet") for table in ("tx_out", "tx_in")] == [1, 1]


def statement(spark, *rows):
    moment = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(account, i, moment + dt.timedelta(hours=hours), 1, 0) for i, (account, hours) in enumerate(rows)],
                                 "stake_address_id bigint, tx_id bigint, time timestamp_ntz, received int, spent int")


@pytest.mark.parametrize("whole", [False, True])
def test_a_pause_of_exactly_the_gap_opens_a_session(spark, whole):
    rows = statement(spark, (1, 0), (1, 23.9), (1, 47.8), (1, 71.8), (2, 5), (2, 5))
    got = accounts.activity_sessions(rows, whole=whole).orderBy("stake_address_id", "started_at").collect()
    assert [(r.stake_address_id, r.transactions, (r.ended_at - r.started_at).total_seconds() / 3600) for r in got] == [(1, 3, 47.8), (1, 1, 0), (2, 2, 0)]
    for gap in (dt.timedelta(0), 5, None):
        with pytest.raises(ValueError):
            accounts.activity_sessions(rows, gap)


@pytest.mark.parametrize("whole", [False, True])
def test_rows_without_a_time_are_one_session(spark, whole):
    rows = statement(spark, (1, 0), (1, 1), (1, 2), (1, 50)).withColumn("time", F.when(F.col("tx_id") > 1, F.col("time")))
    got = accounts.activity_sessions(rows, whole=whole).collect()
    assert sorted((r.started_at is not None, r.transactions) for r in got) == [(False, 2), (True, 1), (True, 1)]


def test_sessions_need_a_single_shuffle_of_the_statement(spark, sf0001):
    plan = jobs.activity_sessions(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"(?<!Broadcast)Exchange ", plan)) == 1


def test_sessions_of_busy_accounts_equal_their_sql(spark, sf0001, monkeypatch):
    sizes = [r["count"] for r in jobs.account_statement(spark, sf0001).groupBy("stake_address_id").count().collect()]
    monkeypatch.setattr(running, "TASK_ROWS", 10 * (min(sizes) + max(sizes)) // 2)
    assert_same(jobs.activity_sessions(spark, sf0001), sf0001, STATEMENTS["activity_sessions"])


def test_balances_end_at_the_account_balances(spark, sf0001):
    rows = jobs.account_statement(spark, sf0001).collect()
    tx = {r.id: r.block_index for r in read_ledger(spark, sf0001).tx.select("id", "block_index").collect()}
    final = {}
    for r in sorted(rows, key=lambda r: (r.time, tx[r.tx_id], r.tx_id)):
        final[r.stake_address_id] = int(r.balance)
    balances = {r[0]: int(r[1]) for r in jobs.account_balances_as_of(spark, sf0001).select("stake_address_id", "lovelace").collect() if r[0] is not None}
    assert {a: b for a, b in final.items() if b} == {a: b for a, b in balances.items() if b}


def test_statement_of_busy_accounts_equals_its_sql(spark, sf0001, monkeypatch):
    sizes = [r["count"] for r in jobs.account_statement(spark, sf0001).groupBy("stake_address_id").count().collect()]
    monkeypatch.setattr(running, "TASK_ROWS", 10 * (min(sizes) + max(sizes)) // 2)
    assert_same(jobs.account_statement(spark, sf0001), sf0001, STATEMENTS["account_statement"])


def test_accounts_that_fit_a_task_are_not_cut_into_ranges(spark, sf0001, monkeypatch):
    cuts = []
    monkeypatch.setattr(running, "range_parts", lambda *given: cuts.append(given) or range_parts(*given))
    jobs.account_statement(spark, sf0001)
    assert cuts == []


def test_other_policies_are_rejected(spark, sf0001):
    with pytest.raises(ValueError):
        jobs.token_holding_periods(spark, sf0001, "abc")
    policy = jobs.busiest_policy(read_ledger(spark, sf0001))
    whole = jobs.token_holding_periods(spark, sf0001).where(f"policy = '{policy}'").count()
    assert jobs.token_holding_periods(spark, sf0001, policy.upper()).count() == whole > 0
