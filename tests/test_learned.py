import random

from pyspark.sql import functions as F

from stakeflow.plans import learned
from stakeflow.sources.ledger import read_ledger
from tests.worked import Builder, ada


def test_forecast_learns_each_pools_rate(spark):
    # A made-up ledger in which every pool keeps its own rate; the last two epochs aren't paid yet.
    rng, build = random.Random(3), Builder(spark)
    rates = {pool: 0.0005 * pool for pool in range(1, 7)}
    for pool, rate in rates.items():
        for epoch in range(20):
            build.rows["epoch_stake"].append({"id": 100 * pool + epoch, "addr_id": pool, "pool_id": pool, "amount": ada(1000), "epoch_no": epoch})
            if epoch < 18:
                build.rows["reward"].append({"id": 100 * pool + epoch, "addr_id": pool, "type": "member", "pool_id": pool, "earned_epoch": epoch,
                                             "amount": ada(round(1000 * rate * rng.uniform(0.9, 1.1), 6)), "spendable_epoch": epoch + 2})
    rows = learned.pool_reward_forecast(build.ledger()).collect()
    ahead = [r for r in rows if r.split == "forecast"]
    assert sorted((r.pool_id, r.epoch_no, r.actual_next_rate) for r in ahead) == [(pool, 17, None) for pool in rates]
    assert all(abs(r.predicted_next_rate - rates[r.pool_id]) < 0.1 * rates[r.pool_id] + 0.0001 for r in ahead)
    mean = sum(rates.values()) / len(rates)
    held = [r for r in rows if r.split == "test"]
    error, plain = (sum((guess(r) - r.actual_next_rate) ** 2 for r in held) for guess in (lambda r: r.predicted_next_rate, lambda r: mean))
    assert held and error < 0.1 * plain


def test_fee_anomalies_are_found(spark, sf0001):
    # Made-up transactions for the test: fee = 155381 + 44 * size, a few with 20x fees,
    # and odd rows with no inputs or outputs.
    ledger = read_ledger(spark, sf0001)
    rng = random.Random(7)
    txs, ins, outs, bad = [], [], [], set()
    for i in range(1, 401):
        size = rng.randint(200, 16000)
        fee = 155381 + 44 * size + rng.randint(0, 300)
        if i % 97 == 0:
            fee *= 20
            bad.add(i)
        txs.append((i, size, fee))
        for k in range(rng.randint(0, 3)):
            ins.append((i * 10 + k, i, 9999, k))
        for k in range(rng.randint(0, 3)):
            outs.append((i * 10 + k, i, k))
    tx = spark.createDataFrame(txs, "id long, size int, fee long").select(
        "id", F.lit(None).cast("binary").alias("hash"), F.lit(1).cast("long").alias("block_id"),
        F.lit(0).alias("block_index"), F.col("fee").cast("decimal(20,0)").alias("fee"),
        F.lit(0).cast("decimal(20,0)").alias("deposit"), "size", F.lit(True).alias("valid_contract"),
        F.lit(None).alias("mint"))
    tx_in = spark.createDataFrame(ins, "id long, tx_in_id long, tx_out_id long, tx_out_index short")
    tx_out = spark.createDataFrame(outs, "id long, tx_id long, index short")
    flagged = learned.fee_anomaly_model(ledger.replace(tx=tx, tx_in=tx_in, tx_out=tx_out))
    got = {r.tx_id for r in flagged.where("is_anomaly").collect()}
    assert got == bad
