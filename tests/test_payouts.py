"""Gains, payouts, audits and operators against their statements and cases worked out by hand."""

import os
import re
from decimal import Decimal

import pytest

from stakeflow import jobs
from stakeflow.operators.running import filled_from_neighbours
from stakeflow.plans import concentration, gains, payouts
from stakeflow.plans.feeds import FEED_QUOTES_LONG_SQL
from tests.worked import Builder


@pytest.mark.parametrize("later", [False, True])
def test_values_are_filled_across_ranges(spark, later):
    rows = [(k, i, i if i % 97 == 5 else None) for k in (1, 2) for i in range(2000 if k == 1 else 3)]
    table = spark.createDataFrame(rows, "k int, at int, v int")
    got = {(r.k, r["at"]): r.v for r in filled_from_neighbours(table, ["k"], ["at"], ["v"], later, parts=7).collect()}
    known = [i for i in range(2000) if i % 97 == 5]
    near = {i: (min((j for j in known if j >= i), default=None) if later else max((j for j in known if j <= i), default=None)) for i in range(2000)}
    assert got == {(1, i): near[i] for i in range(2000)} | {(2, i): None for i in range(3)}


@pytest.mark.parametrize("later", [False, True])
def test_no_row_reads_the_rest_of_its_range(spark, later):
    """Spark adds up a frame that runs to the end anew for each row, which takes a busy key quadratic time."""
    table = spark.createDataFrame([(1, 2, 3)], "k int, at int, v int")
    plan = filled_from_neighbours(table, ["k"], ["at"], ["v"], later)._jdf.queryExecution().executedPlan().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_gains_add_up_to_what_was_given(spark, sf0001):
    given = {(r.stake_address_id, r.tx_id): -r.net for r in jobs.account_statement(spark, sf0001).where("net < 0").collect()}
    matched = jobs.realized_gains(spark, sf0001).groupBy("stake_address_id", "given_tx_id").sum("lovelace").collect()
    assert {(r[0], r[1]): r[2] for r in matched} == given and given


def test_whole_accounts_are_matched_after_a_single_shuffle(spark, sf0001):
    plan = jobs.realized_gains(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"(?<!Broadcast)Exchange ", plan)) == 1 and len(re.findall(r"[-:] Window ", plan)) == 2


def test_gains_leave_out_what_came_at_an_unknown_time(spark):
    """A block without a time brings nothing that could be matched, but its outputs can be given away; an output named twice is given once."""
    build = Builder(spark)
    undated, dated, giving = (build.tx(1) for _ in range(3))
    build.rows["block"][0]["time"] = None
    for i, (tx, account, value) in enumerate(((undated, 1, 5), (dated, 1, 10), (dated, None, 7))):
        build.rows["tx_out"].append({"id": i, "tx_id": tx, "index": i, "stake_address_id": account, "value": Decimal(value), "address": "a"})
        build.rows["tx_in"] += [{"id": 2 * i + n, "tx_in_id": giving, "tx_out_id": tx, "tx_out_index": i} for n in range(2)]
    rows = gains.realized_gains(build.ledger()).collect()
    assert [(r.stake_address_id, r.given_tx_id, r.received_tx_id, int(r.lovelace), r.gain) for r in rows] == [(1, giving, dated, 10, None)]


@pytest.mark.parametrize("amount", [0, 7, 45_000_000_000_000_007])
def test_payouts_add_up_to_the_amount(spark, sf0001, amount):
    rows = jobs.holder_payouts(spark, sf0001, amount)
    assert {int(r[1]) for r in rows.groupBy("policy").sum("lovelace").collect()} == {amount}


def test_payouts_of_very_many_tokens(spark):
    # Made-up amounts whose product with the sum has more than 38 digits.
    held = spark.createDataFrame([(Decimal(3 * 10 ** 29 + 1), Decimal(7 * 10 ** 29))], "part decimal(38,0), whole decimal(38,0)")
    amount = 45 * 10 ** 15 + 3
    share, rest = held.select(*payouts._share_and_rest(amount, "part", "whole")).first()
    assert (int(share), int(rest)) == divmod(amount * (3 * 10 ** 29 + 1), 7 * 10 ** 29)


def test_payouts_reject_bad_input(spark, sf0001):
    for bad in ({"policy": "abc"}, {"amount": -1}, {"amount": 1.5}):
        with pytest.raises(ValueError):
            jobs.holder_payouts(spark, sf0001, **bad)


def test_operators_are_linked_through_a_pool_without_stake(spark):
    build = Builder(spark)
    for pool, owners, reward_addr in ((1, [1], 1), (2, [1, 2], 3), (3, [2], 4), (4, [5], 5)):
        build.certificate(pool, 1, 1, 0.1, owners, reward_addr)
        build.rows["pool_update"][-1]["hash_id"] = pool
    build.epochs(2, 2)
    for i, (pool, amount) in enumerate(((1, 30), (3, 20), (4, 50))):
        build.rows["epoch_stake"].append({"id": i, "addr_id": i, "pool_id": pool, "amount": Decimal(amount), "epoch_no": 2})
    rows = concentration.operator_concentration(build.ledger()).orderBy("rank").collect()
    assert [(r.operator, r.pools, int(r.stake), r.share_so_far) for r in rows] == [(1, 2, 50, 0.5), (4, 1, 50, 1.0)]
