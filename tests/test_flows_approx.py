import numpy as np
import pytest
from pyspark.sql import functions as F

from stakeflow.plans import approx
from stakeflow.sources.ledger import read_ledger


def _resolved(ledger):
    ins = ledger.tx_in.select("tx_in_id", "tx_out_id", "tx_out_index").collect()
    outs = {(r.tx_id, r["index"]): r.address for r in ledger.tx_out.select("tx_id", "index", "address").collect()}
    return [(r.tx_in_id, outs[(r.tx_out_id, r.tx_out_index)]) for r in ins if (r.tx_out_id, r.tx_out_index) in outs]


@pytest.mark.parametrize("few_sources", [16, 1, 0])
def test_rank_settles_where_an_address_pays_itself_most(spark, monkeypatch, few_sources):
    from stakeflow.operators import graph
    from stakeflow.operators.graph import weighted_pagerank_by_group

    monkeypatch.setattr(graph, "FEW_SOURCES", few_sources)  # at 16 all groups become edges, at 0 none
    huge = 10 ** 15
    sources = [(1, "a"), (1, "b"), (2, "b"), (3, "c"), (4, "a")]
    targets = [(1, "a", huge), (1, "c", 10 ** 6), (2, "a", 5), (2, "b", huge), (3, "a", 3), (3, "b", 4), (4, "a", huge)]
    edges = {}
    for group, u in sources:
        for other, v, w in targets:
            if group == other and u != v:
                edges[u, v] = edges.get((u, v), 0) + w
    rank = dict.fromkeys("abc", 1 / 3)
    for _ in range(200):
        rank = {v: 0.05 + 0.85 * sum(rank[u] * w / sum(x for (s, _), x in edges.items() if s == u) for (u, t), w in edges.items() if t == v)
                for v in rank}
    got = weighted_pagerank_by_group(spark.createDataFrame(sources, "group int, node string"),
                                     spark.createDataFrame(targets, "group int, node string, weight bigint"))
    assert {r.node: r.rank for r in got.collect()} == pytest.approx(rank, abs=1e-9)


def test_long_chain_of_addresses_settles_in_few_rounds(spark, monkeypatch):
    import random

    from stakeflow.operators import graph

    names = [f"a{i:05d}" for i in range(2000)]
    random.Random(7).shuffle(names)
    chain = [(name, i) for i, pair in enumerate(zip(names, names[1:])) for name in pair]
    written = []
    cut = graph.RoundTables.cut
    monkeypatch.setattr(graph.RoundTables, "cut", lambda self, df, pinned=False: written.append(1) or cut(self, df, pinned))
    labels = graph.membership_components(spark.createDataFrame(chain, "node string, grp int"), "node", "grp").collect()
    assert len(labels) == 2000 and {r.label for r in labels} == {"a00000"}
    assert len(written) < 30


def test_distinct_addresses_within_bounds(spark, sf001):
    ledger = read_ledger(spark, sf001)
    got = {r.epoch_no: r.approx_addresses for r in approx.approx_distinct_addresses(ledger).collect()}
    exact = {r.epoch_no: r.n for r in approx._epoch_outputs(ledger).groupBy("epoch_no")
             .agg(F.countDistinct("address").alias("n")).collect()}
    assert set(got) == set(exact)
    for e, n in exact.items():
        if n < 100:
            assert got[e] == n
        elif n >= 1000:
            assert abs(got[e] - n) <= 0.05 * n


def test_value_quantiles_rank_error(spark, sf001):
    ledger = read_ledger(spark, sf001)
    values = {}
    for r in approx._epoch_outputs(ledger).select("epoch_no", "value").collect():
        values.setdefault(r.epoch_no, []).append(r.value)
    for r in approx.approx_value_quantiles(ledger).collect():
        vs = sorted(values[r.epoch_no])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            # The ranks that equal values take up must come within one row or 1% of the wanted rank.
            slack = max(0.01, 1 / len(vs))
            assert sum(x < v for x in vs) / len(vs) <= q + slack and sum(x <= v for x in vs) / len(vs) >= q - slack


def test_top_receivers_bounds(spark, sf001):
    ledger = read_ledger(spark, sf001)
    counts = {}
    for r in ledger.tx_out.select("address").collect():
        counts[r.address] = counts.get(r.address, 0) + 1
    total = sum(counts.values())
    got = {r.address: r.approx_outputs for r in approx.approx_top_receivers(ledger, 100).collect()}
    assert len(got) <= 100
    for a, n in counts.items():
        if n > 0.01 * total:
            assert a in got
    for a, est in got.items():
        assert abs(est - counts[a]) <= 0.001 * total
