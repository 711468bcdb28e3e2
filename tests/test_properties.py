"""Invariants that hold on any ledger, checked on the generated and the dirty tables."""

import datetime as dt
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stakeflow.functions.columns import ratio_half_up
from stakeflow.plans import feeds
from stakeflow.sources.ledger import read_ledger
from tests.test_assets_feeds import REGISTRY

DIRS = ["sf001", "odd_dir"]


@pytest.mark.parametrize("which", DIRS)
def test_feed_positions_cover_both_ends(spark, request, which):
    reg = spark.createDataFrame(REGISTRY, "ticker string, address string")
    df = feeds.price_feed_history(read_ledger(spark, request.getfixturevalue(which)), reg)
    sizes = df.groupBy("oracle_ticker", "epoch_no").agg(F.count(F.lit(1)).alias("n"))
    bad = df.join(sizes, ["oracle_ticker", "epoch_no"]).where("epoch_index + epoch_index_rev != n + 1")
    assert df.count() > 0 and bad.count() == 0


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10 ** 20), st.integers(1, 10 ** 20)), min_size=1, max_size=40),
       st.sampled_from([0, 6, 15]))
@example(pairs=[(170_000_000_000_001, 17)], scale=15)
def test_ratio_is_exact(spark, pairs, scale):
    df = spark.createDataFrame([(Decimal(n), Decimal(d)) for n, d in pairs], "n decimal(38,0), d decimal(38,0)")
    got = [r.r for r in df.select(ratio_half_up("n", "d", scale).alias("r")).collect()]
    for (n, d), r in zip(pairs, got):
        q = Fraction(n, d) * 10 ** scale
        whole = q.numerator // q.denominator
        want = whole + (1 if q - whole >= Fraction(1, 2) else 0)
        # Built from text, so the expected value is exact at any digit count (scaleb would round
        # to the 28 digits of the default decimal context).
        assert r == Decimal(f"{want}E-{scale}")
