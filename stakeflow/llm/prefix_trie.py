"""The trie of all beginnings that conversations share, with totals for every subtree."""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.columns import column
from stakeflow.operators.storage import materialize
from stakeflow.session import new_table_path

TURN_BYTES = 16
SAMPLES_PER_SHARD = 16
ENDS_PER_ROW = 10_000
NODE = ("node bigint, parent bigint, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
        "n_leaves bigint, saved_tokens bigint, size bigint, ends array<bigint>")
NODE_SCHEMA = pa.schema([(f.split()[0], pa.list_(pa.int64()) if "array" in f else pa.int64()) for f in NODE.split(", ")])


class Trie(NamedTuple):
    """``nodes``: a row per node. ``ends``: which conversations end at it, in rows of ascending ids."""

    nodes: DataFrame
    ends: DataFrame


def ordered_turns(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, its roles and texts in order.

    A NULL turn comes first, turns with the same number are ordered by role and
    text, and NULL roles and texts are empty. Rows without a conversation id are left out.
    """
    empty = F.lit("")
    said = F.struct(column(turn).alias("turn"), F.coalesce(column(role), empty).alias("role"), F.coalesce(column(text), empty).alias("text"))
    return (rows.where(column(conv_id).isNotNull()).groupBy(column(conv_id).cast("bigint").alias("conv_id"))
            .agg(F.array_sort(F.collect_list(said), lambda a, b: F.when(a < b, -1).when(a > b, 1).otherwise(0)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")))


def _paths(conversations: DataFrame) -> DataFrame:
    """Each conversation as a string of bytes, 16 for each turn, that sorts like a walk through the trie."""
    def step(turn):
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text).cast("binary"), 256), 1, 2 * TURN_BYTES)
    turns = F.coalesce("turns", F.array().cast("array<struct<role: string, text: string>>"))
    return conversations.where("conv_id is not null").select(
        "conv_id", F.unhex(F.array_join(F.transform(turns, step), "")).alias("path"),
        F.transform(turns, lambda t: F.coalesce(F.octet_length(t["text"]), F.lit(0)).cast("bigint")).alias("sizes"))


class Skeleton:
    """The trie of the paths at which the sorted conversations are split into shards.

    Only its nodes can have members in several shards.
    """

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters = splitters
        self.children: dict[tuple[int, bytes], int] = {}
        self.parents = [-1]
        for path, _ in splitters:
            node = 0
            for at in range(0, len(path), TURN_BYTES):
                step = (node, path[at:at + TURN_BYTES])
                if step not in self.children:
                    self.children[step] = len(self.parents)
                    self.parents.append(node)
                node = self.children[step]


class _Open:
    """A node whose members are still coming in."""

    __slots__ = ("node", "size", "conv_id", "convs", "children", "leaves", "saved", "ends", "held")

    def __init__(self, node: int, size: int):
        self.node, self.size = node, size  # node: its number in the skeleton, or -1
        self.conv_id, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends: list[int] = []
        self.held: list[list] = []  # finished children, until this node's smallest member is known

    def add(self, conv_id: int, convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.convs += convs


class _Shard:
    """Builds the part of the trie above a run of sorted conversations."""

    def __init__(self, skeleton: Skeleton):
        self.skeleton = skeleton
        self.path, self.open, self.rows = b"", [_Open(0, 0)], []

    def add(self, path: bytes, conv_id: int, sizes: list[int]) -> None:
        same = 0
        while same < min(len(path), len(self.path)) and path[same:same + TURN_BYTES] == self.path[same:same + TURN_BYTES]:
            same += TURN_BYTES
        self._close(same // TURN_BYTES)
        for depth in range(same // TURN_BYTES, len(sizes)):
            above = self.open[-1].node
            step = (above, path[depth * TURN_BYTES:(depth + 1) * TURN_BYTES])
            self.open.append(_Open(self.skeleton.children.get(step, -1) if above >= 0 else -1, sizes[depth]))
        last = self.open[-1]
        last.add(conv_id, 1)
        last.ends.append(conv_id)
        if len(last.ends) == ENDS_PER_ROW and last.node >= 0:
            self.rows.append([last.node, None, None, len(self.open) - 1, *6 * [None], last.ends])
            last.ends = []
        self.path = path

    def _close(self, depth: int) -> None:
        """Finish all open nodes below ``depth``."""
        while len(self.open) > depth + 1:
            own, above = self.open.pop(), self.open[-1]
            above.add(own.conv_id, own.convs)
            if own.node < 0:
                own.leaves = own.leaves or 1
                own.saved += (own.convs - 1) * own.size
                above.children, above.leaves, above.saved = above.children + 1, above.leaves + own.leaves, above.saved + own.saved
                row = self._row(own, len(self.open), above.node if above.node >= 0 else None)
                (self.rows if above.node >= 0 else above.held).append(row)
            else:
                self.rows.append(self._row(own, len(self.open), above.node))

    def _row(self, own: _Open, depth: int, parent: int | None) -> list:
        for child in own.held:
            child[4] = own.conv_id
        self.rows += own.held
        return [own.node if own.node >= 0 else None, parent, own.conv_id, depth, None, own.convs, own.children, own.leaves, own.saved,
                own.size, own.ends]

    def finish(self) -> list[list]:
        self._close(0)
        if self.open[0].convs:
            self.rows.append(self._row(self.open[0], 0, None))
        self.path, self.open = b"", [_Open(0, 0)]
        return self.take()

    def take(self) -> list[list]:
        rows, self.rows = self.rows, []
        return rows


def _splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """Places that split the sorted conversations into about equal shards, from a sample of fixed size per shard."""
    sample = paths.select("path", "conv_id").orderBy(F.xxhash64("path", "conv_id")).limit(SAMPLES_PER_SHARD * shards).collect()
    return sorted((bytes(r.path), r.conv_id) for r in sample)[SAMPLES_PER_SHARD::SAMPLES_PER_SHARD]


def prefix_trie(conversations: DataFrame, shards: int | None = None) -> Trie:
    """All distinct beginnings of conversations as a trie.

    ``conversations`` holds ``conv_id`` and ``turns`` (role and text; see
    :func:`ordered_turns`). A node of depth d is a distinct sequence of the
    first d turns of one or more conversations, its members; the root has depth
    0. Each node has ``conv_id``, its smallest member, which with ``depth``
    names it; ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves`` in its
    subtree; and ``saved_tokens``, the bytes of text that need not be processed
    again in its subtree if each beginning is processed once.

    The conversations are sorted and split into shards. The paths at the splits
    form the skeleton, which every task knows. A shard finishes all other nodes by
    itself and sends partial totals for those of the skeleton. Both the
    skeleton and the largest shard grow with the square root of the table, so
    the last step, adding up the skeleton, is small. Copies of one conversation
    may be split too. NULL turns, roles and texts are empty, repeated ids are
    members of their own, and conversations without an id are left out. An empty
    table has no nodes; other columns play no part.
    """
    spark = conversations.sparkSession
    paths = materialize(_paths(conversations), new_table_path(spark, "conversation-paths"))
    shards = shards or math.isqrt(paths.count()) // 4 + 1
    skeleton = Skeleton(_splitters(paths, shards))
    shared = spark.sparkContext.broadcast(skeleton)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column(1).to_pylist(), batch.column(0).to_pylist())
            shard = pa.array([bisect_right(shared.value.splitters, key) for key in keys], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, shard], [*batch.schema.names, "shard"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, current = _Shard(shared.value), None
        for batch in batches:
            for conv_id, path, sizes, number in zip(*(c.to_pylist() for c in batch.columns)):
                if number != current:
                    yield _batch(shard.finish())
                    current = number
                shard.add(path, conv_id, sizes)
            yield _batch(shard.take())
        yield _batch(shard.finish())

    dealt = paths.mapInArrow(deal, "conv_id bigint, path binary, sizes array<bigint>, shard bigint")
    built = dealt.repartition("shard").sortWithinPartitions("shard", "path", "conv_id").mapInArrow(build, NODE)
    built = materialize(built, new_table_path(spark, "trie-parts"))
    top = spark.createDataFrame(_finished_skeleton(built, skeleton), "node bigint, conv_id bigint, depth bigint, parent_conv_id bigint, "
                                "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint")
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    parents = top.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    nodes = built.where("node is null").join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    ends = (built.where(F.size("ends") > 0).select("node", "conv_id", "depth", "ends")
            .join(top.select("node", F.col("conv_id").alias("own")), "node", "left"))
    return Trie(nodes.select(names).union(top.select(names)), ends.select(F.coalesce("own", "conv_id").alias("conv_id"), "depth", "ends"))


def _batch(rows: list[list]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in NODE_SCHEMA]
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, NODE_SCHEMA)], schema=NODE_SCHEMA)


def _finished_skeleton(built: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """The skeleton's nodes from their partial totals, children before parents."""
    parts = (built.where("node is not null and n_convs is not null").groupBy("node")
             .agg(F.min("conv_id"), F.max("depth"), *[F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("size")))
    found = {row[0]: list(row[1:]) for row in parts.collect()}
    for node in sorted(found, reverse=True):  # numbers grow from parent to child
        _, _, convs, children, leaves, _, size = own = found[node]
        own[4] = leaves if children else 1
        own[5] += (convs - 1) * size
        if node:
            above = found[skeleton.parents[node]]
            above[3], above[4], above[5] = above[3] + 1, above[4] + own[4], above[5] + own[5]
    return [(node, own[0], own[1], found[skeleton.parents[node]][0] if node else None, *own[2:6]) for node, own in found.items()]


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, in order and with commas between, taken in as a stream."""
    rows = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", F.col("ends")[0])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv_id, depth, ids in zip(*(c.to_pylist() for c in batch.columns)):
                text = ",".join(map(str, ids)).encode()
                if (conv_id, depth) == current:
                    running.update(b"," + text)
                else:
                    done += [(*current, running.hexdigest())] if current else []
                    current, running = (conv_id, depth), hashlib.sha256(text)
            yield _digests(done)
        yield _digests([(*current, running.hexdigest())] if current else [])

    return rows.mapInArrow(digest, "conv_id bigint, depth bigint, sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.int64(), pa.int64(), pa.string()])],
                                      ["conv_id", "depth", "sha256"])
