"""Allow and block lists for URLs, judged by exact filter cascades instead of joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.columns import column
from stakeflow.operators.storage import materialize
from stakeflow.session import new_table_path

BITS_PER_KEY, HASHES = 10, 7
KEYS_PER_CASCADE = 20_000_000


def _places(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bits of each key (two 64-bit hashes) in the filter of one level."""
    mixed = (first.astype(np.uint64) + np.uint64(level + 1) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    step = (second.astype(np.uint64) ^ (mixed >> np.uint64(31))) | np.uint64(1)
    return (((mixed ^ (mixed >> np.uint64(29)))[:, None] + np.arange(HASHES, dtype=np.uint64) * step[:, None]) >> np.uint64(8)) % np.uint64(size)


class Cascade:
    """Filters that in turn hold listed keys and the other keys that the filter before let through."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def passes(self, first: np.ndarray, second: np.ndarray, level: int) -> np.ndarray:
        bits = self.levels[level]
        places = _places(first, second, level, 64 * len(bits))
        return (bits[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).all(axis=1)

    def listed(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Exact for every key of the lists and of the collection that the cascade was built for."""
        result, open_ = np.zeros(len(first), dtype=bool), np.arange(len(first))
        for level in range(len(self.levels)):
            passed = self.passes(first[open_], second[open_], level)
            result[open_[~passed]] = level % 2 == 1
            open_ = open_[passed]
        result[open_] = len(self.levels) % 2 == 1
        return result


def _hashed(keys: DataFrame) -> DataFrame:
    return keys.select("key", F.xxhash64("key").alias("first"), F.xxhash64("key", F.lit(1)).alias("second"))


def _filter_bits(keys: DataFrame, count: int, level: int) -> np.ndarray:
    """One level's filter: words of 64 bits set by tasks and joined by Spark."""
    words = count * BITS_PER_KEY // 64 + 1

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.unique(_places(batch.column(0).to_numpy(), batch.column(1).to_numpy(), level, 64 * words))
            starts = np.flatnonzero(np.diff(places >> np.uint64(6), prepend=np.uint64(1 << 63)))
            bits = np.bitwise_or.reduceat(np.uint64(1) << (places & np.uint64(63)), starts) if len(places) else places
            yield pa.RecordBatch.from_arrays([pa.array((places[starts] >> np.uint64(6)).astype(np.int64)), pa.array(bits.view(np.int64))],
                                             ["word", "bits"])

    result = np.zeros(words, dtype=np.uint64)
    parts = keys.select("first", "second").mapInArrow(set_bits, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    for row in parts.collect():
        result[row.word] = np.uint64(row.bits & 0xFFFFFFFFFFFFFFFF)
    return result


def _passing(keys: DataFrame, cascade: Cascade, level: int) -> DataFrame:
    shared = keys.sparkSession.sparkContext.broadcast(cascade)

    @F.pandas_udf("boolean")
    def passes(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(shared.value.passes(first.to_numpy(), second.to_numpy(), level))
    return keys.where(passes("first", "second"))


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade for the distinct ``key`` values of ``listed``, exact over all keys of ``universe``.

    Only keys that slip through a filter are kept and counted for the next, so
    the universe itself is read once and never shuffled whole.
    """
    spark, cascade = listed.sparkSession, Cascade()

    def kept(keys: DataFrame) -> DataFrame:
        return materialize(keys, new_table_path(spark, "filter-keys"))
    inside = kept(_hashed(listed.dropna().distinct()))
    holding, other, level = inside, None, 0
    while count := holding.count():
        cascade.levels.append(_filter_bits(holding, count, level))
        if other is None:
            other = _passing(_hashed(universe.dropna()), cascade, 0).distinct().join(inside.select("key"), "key", "left_anti")
        else:
            other = _passing(other, cascade, level)
        holding, other = kept(other), holding
        level += 1
    return cascade


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A to Z lower-cased; empty where there is none."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A
    rule fits its host and all subdomains where the path starts with the
    rule's. The longest decides (host and path together, then the host; a
    block wins over an equal allow); where none fits the URL isn't listed and
    is allowed. Every part of a URL that could be a rule is looked up in one
    filter cascade per verdict, built for just the parts that occur in
    ``pages``, so the answers are exact. Very long lists are split over several
    cascades by a hash of the key. NULL and malformed URLs have an empty host
    and path and are allowed; existing columns with the new names are replaced.
    """
    rules = rules.select("verdict", "host", "path").dropna().distinct()
    shape = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("labels"), F.collect_set(F.length("path")).alias("lengths"),
                      F.count(F.lit(1)).alias("n")).first()
    labels, lengths = shape.labels or 1, sorted(shape.lengths)
    parts = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))), lambda n: F.array_join(F.slice(parts, -n, n), "."))
    paths = F.filter(F.array(*[F.when(F.length("path") >= n, F.left("path", F.lit(n))) for n in lengths]), lambda p: p.isNotNull())
    # The sort key puts the longest rule first, and of equal ones that with the longer host.
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.struct(
        (-F.length(h) - F.length(p)).alias("order"), (-F.length(h)).alias("host_order"), F.concat(h, p).alias("key")))))
    source = pages.withColumns({"host": url_host(column(url)), "path": url_path(column(url))})
    if not lengths:
        return source.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    judged = source.withColumn("_keys", F.array_sort(keys)).withColumns({
        "_first": F.transform("_keys", lambda k: F.xxhash64(k["key"])), "_second": F.transform("_keys", lambda k: F.xxhash64(k["key"], F.lit(1)))})
    universe = judged.select(F.explode("_keys.key").alias("key"))
    shards = shape.n // KEYS_PER_CASCADE + 1
    found = {}
    for verdict in ("block", "allow"):
        listed = rules.where(F.col("verdict") == verdict).select(F.concat("host", "path").alias("key"))
        lists = []
        for shard in range(shards):
            own = F.pmod(F.xxhash64("key"), F.lit(shards)) == shard
            lists.append(_membership(build_cascade(listed.where(own), universe.where(own)), pages, shard, shards))
        found[verdict] = F.array_position(lists[0], True)
        for more in lists[1:]:
            at = F.array_position(more, True)
            found[verdict] = F.when(at == 0, found[verdict]).when(found[verdict] == 0, at).otherwise(F.least(found[verdict], at))
    judged = judged.withColumns({"_block": found["block"], "_allow": found["allow"]})
    blocked = (F.col("_block") > 0) & ((F.col("_allow") == 0) | (F.col("_block") <= F.col("_allow")))
    at = F.when(blocked, F.col("_block")).when(F.col("_allow") > 0, F.col("_allow"))
    return judged.withColumns({"rule": F.when(at.isNotNull(), F.element_at("_keys", at.cast("int"))["key"]),
                               "verdict": F.when(blocked, "block").otherwise("allow")}).drop("_keys", "_first", "_second", "_block", "_allow")


def _membership(cascade: Cascade, pages: DataFrame, shard: int, shards: int) -> Column:
    """For each key of a row, whether the cascade lists it."""
    shared = pages.sparkSession.sparkContext.broadcast(cascade)

    @F.pandas_udf("array<boolean>")
    def listed(first: pd.Series, second: pd.Series) -> pd.Series:
        sizes = first.map(len).to_numpy(dtype=np.int64)
        if not sizes.sum():
            return pd.Series([[]] * len(first))
        one, two = np.concatenate(first.to_list()), np.concatenate(second.to_list())
        answers = shared.value.listed(one, two) & (one % shards == shard)
        return pd.Series(np.split(answers, np.cumsum(sizes)[:-1]))
    return listed("_first", "_second")
