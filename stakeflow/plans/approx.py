"""Approximate statistics with stated error bounds, for when exact answers need a full shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.operators.context import tx_block
from stakeflow.sources.ledger import Ledger

# HLL sketch size: 2^14 registers give about 0.8% relative standard error,
# and small sets are kept as exact coupon lists.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most 1 / 10000.
QUANTILE_ACCURACY = 10_000
# Addresses the frequent-items sketch keeps at once; one with a larger share of the rows than about 3 in 10,000 is always among them.
TRACKED_ADDRESSES = 10_000


def _epoch_outputs(ledger: Ledger) -> DataFrame:
    epochs = tx_block(ledger, block_cols=("epoch_no",)).select("tx_id", "epoch_no")
    return ledger.tx_out.select("tx_id", "address", "value").join(epochs, "tx_id")


def approx_distinct_addresses(ledger: Ledger) -> DataFrame:
    """Estimated distinct receiving addresses per epoch (HLL sketches merged per epoch).

    Partial sketches are built on the map side, so only one sketch per epoch
    and partition crosses the shuffle.
    """
    return (_epoch_outputs(ledger).groupBy("epoch_no")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("address", HLL_LG_K)).alias("approx_addresses")))


def approx_value_quantiles(ledger: Ledger) -> DataFrame:
    """Median, 90th and 99th percentile of output value per epoch; each is an observed value."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (_epoch_outputs(ledger).groupBy("epoch_no").agg(q.alias("q"))
            .select("epoch_no", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_top_receivers(ledger: Ledger, k: int = 100) -> DataFrame:
    """At most ``k`` addresses receiving the most outputs, with estimated counts, from Spark's frequent-items sketch."""
    if k <= 0:
        raise ValueError("k must be positive")
    top = ledger.tx_out.where("address is not null").agg(
        F.expr(f"approx_top_k(address, {k}, {max(k, TRACKED_ADDRESSES)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("address"), F.col("t.count").alias("approx_outputs"))
