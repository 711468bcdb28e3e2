"""Learned models trained with Spark MLlib on features built by DataFrame windows.

Training is distributed (MLlib aggregates the normal equations across the
cluster); the models are small and score rows in place, so no data passes
through the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.operators.temporal import latest_so_far
from stakeflow.sources.ledger import Ledger

FORECAST_FEATURES = ["pool_mean", "recent"]


def pool_rate_history(ledger: Ledger) -> DataFrame:
    """Per pool and epoch: stake, delegators, member reward rate and the margin in force.

    The member rate is member rewards credited for the pool over its stake.
    The margin is that of the certificate with the latest active epoch at or
    before the epoch.
    """
    stakes = (ledger.epoch_stake.distinct().groupBy("pool_id", "epoch_no")
              .agg(F.sum("amount").alias("stake"), F.countDistinct("addr_id").alias("delegators")))
    members = (ledger.reward.where(F.col("type") == "member")
               .groupBy("pool_id", F.col("earned_epoch").alias("epoch_no")).agg(F.sum("amount").alias("paid")))
    certs = ledger.pool_update.select(F.col("hash_id").alias("pool_id"), F.col("active_epoch_no").alias("epoch_no"),
                                      F.struct("active_epoch_no", "id", "margin").alias("rec"))
    margins = latest_so_far(stakes.select("pool_id", "epoch_no"), {"cert": certs}, "pool_id")
    rows = (stakes.where(F.col("stake") > 0).join(members, ["pool_id", "epoch_no"], "left")
            .join(margins.select("pool_id", "epoch_no", F.col("cert.margin").alias("margin")), ["pool_id", "epoch_no"],
                  "left"))
    return rows.select("pool_id", "epoch_no", F.col("stake").cast("double").alias("stake"), "delegators",
                       (F.coalesce(F.col("paid"), F.lit(0)).cast("double") / F.col("stake").cast("double"))
                       .alias("rate"), F.coalesce("margin", F.lit(0.0)).alias("margin"))


def _fitted(regression: LinearRegression, rows: DataFrame, known: DataFrame) -> DataFrame:
    """``rows`` with predictions learned from ``known``, NULL ones if nothing is known yet."""
    if known.isEmpty():
        return rows.withColumn(regression.getPredictionCol(), F.lit(None).cast("double"))
    return regression.fit(known).transform(rows)


def pool_reward_forecast(ledger: Ledger, holdout: float = 0.2) -> DataFrame:
    """Predict each pool's member reward rate in the epoch after its last paid one.

    Rewards are paid some epochs after their snapshot, so epochs later than the
    last rewarded one tell nothing yet and are left out. From a pool's mean
    rate so far and over its last five epochs, a linear regression predicts the
    next rate. It is trained on the earliest epochs; the last ``holdout`` share
    of the known ones is marked ``test``, and rows marked ``forecast`` predict
    the first unpaid epoch, whose ``actual_next_rate`` is still NULL.
    """
    w = Window.partitionBy("pool_id").orderBy("epoch_no")
    last_paid = ledger.reward.where(F.col("type") == "member").agg(F.max("earned_epoch")).scalar()
    hist = pool_rate_history(ledger).where(F.col("epoch_no") <= last_paid)
    feats = hist.select(
        "pool_id", "epoch_no", "rate",
        F.avg("rate").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("pool_mean"),
        F.avg("rate").over(w.rowsBetween(-4, Window.currentRow)).alias("recent"),
        F.lead("rate", 1).over(w).alias("next_rate"), F.lead("epoch_no", 1).over(w).alias("next_epoch"))
    known = F.col("next_epoch") == F.col("epoch_no") + 1
    cut = feats.where(known).agg(F.percentile_approx("epoch_no", 1.0 - holdout)).scalar()
    rows = feats.where(known | (F.col("epoch_no") == last_paid)).withColumn(
        "split", F.when(F.col("epoch_no") == last_paid, "forecast").when(F.col("epoch_no") < cut, "train").otherwise("test"))
    data = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features").transform(rows)
    regression = LinearRegression(featuresCol="features", labelCol="next_rate", predictionCol="predicted_next_rate")
    return (_fitted(regression, data, data.where(F.col("split") == "train"))
            .select("pool_id", "epoch_no", F.col("rate").alias("member_rate"), "predicted_next_rate",
                    F.col("next_rate").alias("actual_next_rate"), "split"))


def tx_shape(ledger: Ledger) -> DataFrame:
    """Per transaction: fee, size, input and output counts, output value."""
    ins = ledger.tx_in.groupBy(F.col("tx_in_id").alias("tx_id")).agg(F.count(F.lit(1)).alias("inputs"))
    outs = ledger.tx_out.groupBy("tx_id").agg(F.count(F.lit(1)).alias("outputs"))
    return (ledger.tx.select(F.col("id").alias("tx_id"), "fee", "size", "valid_contract")
            .join(ins, "tx_id", "left").join(outs, "tx_id", "left")
            .select("tx_id", F.col("fee").cast("double").alias("fee"), F.col("size").cast("double").alias("size"),
                    F.coalesce("inputs", F.lit(0)).cast("double").alias("inputs"),
                    F.coalesce("outputs", F.lit(0)).cast("double").alias("outputs"),
                    F.col("valid_contract").cast("double").alias("valid")))


def fee_anomaly_model(ledger: Ledger, threshold: float = 6.0) -> DataFrame:
    """Flag transactions whose fee is far from what their size and shape predict.

    Fees follow a linear rule in size with extra costs for scripts, so a
    linear model of fee on size, input and output counts and validity is
    fitted with a Huber loss (robust to the anomalies themselves). A
    transaction is flagged when its residual is more than ``threshold``
    robust standard deviations (1.4826 x median absolute deviation) from the
    median residual.
    """
    shape = tx_shape(ledger)
    data = VectorAssembler(inputCols=["size", "inputs", "outputs", "valid"], outputCol="features").transform(shape)
    regression = LinearRegression(featuresCol="features", labelCol="fee", loss="huber", maxIter=200, predictionCol="expected_fee")
    scored = _fitted(regression, data, data).withColumn("residual", F.col("fee") - F.col("expected_fee"))
    # Median and median absolute deviation are one-row aggregates, read as scalar subqueries.
    med = scored.agg(F.percentile_approx("residual", 0.5, 10000)).scalar()
    mad = (scored.select(F.abs(F.col("residual") - med).alias("deviation"))
           .agg(F.percentile_approx("deviation", 0.5, 10000)).scalar())
    scale = F.greatest(mad * F.lit(1.4826), F.lit(1.0))
    return (scored
            .select("tx_id", F.col("fee").cast("decimal(20,0)").alias("fee"), F.col("size").cast("int").alias("size"),
                    F.col("inputs").cast("long").alias("inputs"), F.col("outputs").cast("long").alias("outputs"),
                    F.round("expected_fee", 0).alias("expected_fee"),
                    ((F.col("residual") - med) / scale).alias("score"))
            .withColumn("is_anomaly", F.abs(F.col("score")) > F.lit(threshold)))
