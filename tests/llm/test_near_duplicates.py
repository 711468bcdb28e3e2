import random
import re

import pytest
import xxhash

from stakeflow.llm import near_duplicates
from stakeflow.llm.near_duplicates import near_duplicate_groups, similar_fingerprints, without_near_duplicates
from stakeflow.operators import context
from stakeflow.operators.graph import membership_components
from stakeflow.operators.storage import RoundTables


def simhash(text, shingle):
    words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    shingles = [" ".join(words[i:i + shingle]) for i in range(len(words) - shingle + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, distance):
    groups = {v: v for v in values}

    def root(v):
        while groups[v] != v:
            v = groups[v]
        return v
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= distance:
                groups[root(a)] = root(b)
    return {frozenset(v for v in values if root(v) == r) for r in map(root, values)}


@pytest.mark.parametrize("cell_limit", [2000, 3])
def test_links_match_brute_force(spark, monkeypatch, cell_limit):
    monkeypatch.setattr(near_duplicates, "CELL_LIMIT", cell_limit)  # a small limit sends cells down the crowded path
    rnd = random.Random(4)
    values = {0, (1 << 64) - 1}
    for _ in range(25):
        value = rnd.getrandbits(64)
        for _ in range(4):
            values.add(value)
            for bit in rnd.sample(range(64), rnd.choice([1, 3, 4, 5])):
                value ^= 1 << bit
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    links = similar_fingerprints(spark.createDataFrame([(v,) for v in signed.values()], "fingerprint bigint"), 4)
    labels = {r.node: r.label for r in membership_components(links, "node", "hub").collect()}
    found = {}
    for value, number in signed.items():
        found.setdefault(labels.get(number, number), set()).add(value)
    assert set(map(frozenset, found.values())) == components(values, 4)


def test_cells_are_never_broadcast(spark, tmp_path):
    """Every fingerprint lies in 35 cells, so a small file of fingerprints makes a large table of cells."""
    stored = str(tmp_path / "fingerprints")
    spark.range(1000).selectExpr("xxhash64(id) as fingerprint").write.parquet(stored)
    plan = similar_fingerprints(spark.read.parquet(stored), 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_tables_beyond_the_limit_are_never_broadcast(spark, monkeypatch):
    """The files of these tables are small whatever their number of rows, so Spark itself would broadcast them."""
    monkeypatch.setattr(context, "FEW_ROWS", 0)
    plans, cut = [], RoundTables.cut

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df
    monkeypatch.setattr(RoundTables, "cut", lambda self, df, pinned=False: cut(self, noted(df), pinned))
    rnd = random.Random(6)
    texts = [" ".join(rnd.choices([f"w{i}" for i in range(300)], k=900)) for _ in range(3)]
    docs = [(10 * i + n, text + " more" * n) for i, text in enumerate(texts) for n in range(10)]
    assert len({simhash(t, 4) for _, t in docs}) > len(texts)
    got = noted(near_duplicate_groups(spark.createDataFrame(docs, "doc_id int, text string"))).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(d, d // 10 * 10) for d, _ in docs]
    assert len(plans) > 4 and not any("Broadcast" in p for p in plans)


def test_groups_and_survivors(spark):
    rnd = random.Random(5)
    text = " ".join(rnd.choices([f"w{i}" for i in range(300)], k=900))
    rows = [(5, text, 1), (4, text.upper(), 2), (9, text + " more", 3), (9, text + " more", 3), (2, "other words altogether", 4),
            (7, None, 5), (6, "", 6), (None, " \n", 7), (None, "two words", 8)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, fingerprint int")
    got = near_duplicate_groups(docs).collect()
    assert sorted((r.component_id or -1, r.doc_id or -1) for r in got) == [(-1, -1), (2, 2), (4, 4), (4, 5), (4, 9), (4, 9), (6, -1), (6, 6), (6, 7)]
    assert {r.fingerprint % (1 << 64) for r in got} == {simhash(t, 4) for _, t, _ in rows}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.fingerprint for r in kept.collect()) == [2, 4, 6, 8]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
