import hashlib
import random

import pytest

from stakeflow.llm.prefix_trie import digests_of_ends, ordered_turns, prefix_trie


def by_hand(conversations):
    """Every beginning in a dictionary with its members."""
    members = {}
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append((conv_id, len(turns)))
    rows = set()
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(map(str, sorted(c for c, n in own if n == len(path))))
        rows.add((min(own)[0], len(path), min(members[path[:-1]])[0] if path else None, len(own),
                  sum(len(p) == len(path) + 1 for p in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shards", [None, 1, 7])
def test_equals_a_trie_built_by_hand(spark, shards):
    # Invented turns.
    rng = random.Random(4)
    turns = [(role, text) for role in ("user", "assistant", "") for text in ("hi", "", "été")]
    conversations = [(i, [rng.choice(turns[:4]) for _ in range(rng.randrange(6))]) for i in range(300)]
    conversations += [(i, [turns[0]] * 40) for i in range(1000, 1100)] + [(i, [turns[0]] * 3 + [turns[8]]) for i in range(2000, 2010)]
    df = spark.createDataFrame(conversations, "conv_id bigint, turns array<struct<role: string, text: string>>").repartition(5)
    trie = prefix_trie(df, shards)
    digests = {(r.conv_id, r.depth): r.sha256 for r in digests_of_ends(trie.ends).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    got = [(*r, digests.get((r.conv_id, r.depth), nothing)) for r in trie.nodes.collect()]
    assert len(got) == len(set(got))
    assert set(got) == by_hand(conversations)


def test_many_copies_end_at_one_node_over_several_rows(spark):
    df = spark.range(25_000).selectExpr("id as conv_id", "array(named_struct('role', 'user', 'text', 'hello')) as turns")
    trie = prefix_trie(df)
    assert sorted(map(tuple, trie.nodes.collect())) == [(0, 0, None, 25_000, 1, 1, 24_999 * 5), (0, 1, 0, 25_000, 0, 1, 24_999 * 5)]
    assert max(len(r.ends) for r in trie.ends.collect()) <= 10_000
    ids = ",".join(map(str, range(25_000)))
    assert [r.sha256 for r in digests_of_ends(trie.ends).collect()] == [hashlib.sha256(ids.encode()).hexdigest()]


def test_turns_in_order_with_gaps_and_repeats(spark):
    rows = [(1, 1, "user", "b"), (1, None, None, None), (1, 0, "user", "a"), (1, 1, "user", "b"), (None, 0, "user", "lost"), (2, 5, "x", None)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").selectExpr("*", "1 as turns", "2 as `a.b`")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in ordered_turns(df).collect()}
    assert got == {1: [("", ""), ("user", "a"), ("user", "b"), ("user", "b")], 2: [("x", "")]}


def test_empty_table_has_no_nodes(spark):
    trie = prefix_trie(spark.createDataFrame([], "conv_id bigint, turns array<struct<role: string, text: string>>"))
    assert trie.nodes.collect() == [] and digests_of_ends(trie.ends).collect() == []
