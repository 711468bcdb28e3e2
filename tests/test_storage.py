"""Folded per-batch tables give the same rows under replays, interrupted folds and restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from stakeflow.operators.storage import FoldedBatches

SCHEMA = "key string, n long"


def _sum(df):
    return df.groupBy("key").agg(F.sum("n").cast("long").alias("n"))


def _batch(spark, i):
    # Made-up rows: a hot key in every batch, a key per batch, and a NULL key.
    return spark.createDataFrame([("hot", 10), (f"k{i}", i), (None, 1)], SCHEMA)


def _totals(log):
    return {r.key: r.n for r in _sum(log.read()).collect()}


def _want(batches):
    want = {"hot": 10 * len(batches), None: len(batches)}
    want.update({f"k{i}": i for i in batches})
    return want


def test_fold_replay_and_restart(spark):
    root = tempfile.mkdtemp(prefix="folded-")
    log = FoldedBatches(spark, root, SCHEMA, _sum, fold_every=2)
    for i in range(5):
        log.write(_batch(spark, i), i)
    assert _totals(log) == _want(range(5))
    bases = sorted(n for n in os.listdir(root) if n.startswith("base-"))
    assert bases == ["base-3"]  # folds after batches 1 and 3; the older base was removed
    assert sorted(n for n in os.listdir(root) if n.startswith("batch-")) == ["batch-4"]

    # A replay of an already folded batch is ignored; a replay of a pending one overwrites it.
    log.write(_batch(spark, 3), 3)
    log.write(_batch(spark, 4), 4)
    assert _totals(log) == _want(range(5))

    # A fold that stopped before finishing left a folder without its success marker.
    os.makedirs(os.path.join(root, "base-9"))
    assert _totals(log) == _want(range(5))

    # A new run on the same folder reads the same table and keeps the earlier run's folders.
    earlier = set(os.listdir(root))
    again = FoldedBatches(spark, root, SCHEMA, _sum, fold_every=2)
    again.write(_batch(spark, 5), 5)
    again.write(_batch(spark, 6), 6)
    assert _totals(again) == _want(range(7))
    assert earlier <= set(os.listdir(root))
    assert "base-5" in os.listdir(root)  # the batch that the earlier run left counts too


def test_empty_log_reads_empty(spark):
    log = FoldedBatches(spark, tempfile.mkdtemp(prefix="folded-"), SCHEMA, _sum)
    assert log.read().count() == 0
    log.fold()
    assert log.read().count() == 0
