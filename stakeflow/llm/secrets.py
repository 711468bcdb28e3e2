"""Credentials in texts: candidates by pattern, false alarms sorted out by a random forest."""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.llm.columns import column, other_columns
from stakeflow.operators.context import broadcast_within
from stakeflow.operators.storage import materialize
from stakeflow.session import new_table_path

CANDIDATE = r"[A-Za-z0-9+/=_\-]{16,}"
CONTEXT = 60
NEW_COLUMNS = ("ordinal", "candidate", "before", "after", "score", "is_secret")
SAMPLE_ROWS = 20_000
# Names that stand before a credential, and words before digests that are none.
SECRET_NAMES = r"(?i)(secret|token|password|passwd|pwd|api[_-]?key|access[_-]?key|private[_-]?key|credential|bearer|auth)"
DIGEST_NAMES = r"(?i)(commit|sha-?\d*|md5|checksum|digest|revision|uuid|etag|integrity)"
PATH_SIGNS = r"(?i)(https?://|www\.|/|\\)\S*$"
NEW_VALUE = r"^[^=]*=(?=[^=])"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
# Frequent words of the corpus that make up the dictionary, and the shortest and longest of them.
DICTIONARY_WORDS = 2_000
WORD_LETTERS = (4, 20)
# Findings made up for training where none have been reviewed.
PLANTED_ROWS = 6_000


class Language(NamedTuple):
    """What the corpus's own words look like: frequent ones, and the log probability of each letter after each other."""
    words: list[str]
    transitions: list[float]


def learn_language(docs: DataFrame, text: str = "text") -> Language:
    """Frequent words and letter transitions, counted over all words of all texts.

    Only the word counts are shuffled. The driver receives at most
    ``DICTIONARY_WORDS`` words and 676 letter pairs.
    """
    word = F.explode(F.split(F.lower(column(text)), "[^a-z]+")).alias("word")
    counts = docs.select(word).where("length(word) > 1").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts, new_table_path(docs.sparkSession, "corpus-words"))
    frequent = counts.where(F.length("word").between(*WORD_LETTERS)).orderBy(F.col("n").desc(), "word").limit(DICTIONARY_WORDS)
    pairs = [F.explode(F.regexp_extract_all("word", F.lit(pattern), F.lit(0))).alias("pair") for pattern in ("..", "(?<=.)..")]
    seen = reduce(DataFrame.union, [counts.select(pair, "n") for pair in pairs]).groupBy("pair").agg(F.sum("n").alias("n"))
    return Language([r.word for r in frequent.collect()], _log_transitions({r.pair: r.n for r in seen.collect()}))


def _log_transitions(seen: dict[str, int]) -> list[float]:
    """Log probabilities in rows of 27, by the numbers of both letters; number 0 is any other character, after which all are alike."""
    table = [-math.log(27)] * 27 * 27
    for i, a in enumerate(LETTERS, 1):
        whole = sum(seen.get(a + b, 0) for b in LETTERS)
        for j, b in enumerate(LETTERS, 1):
            table[27 * i + j] = math.log(max((seen.get(a + b, 0) + 1) / (whole + 26), 1e-4))
    return table


def any_of(words: list[str]) -> str:
    """A pattern for the longest of ``words`` that fits, with common beginnings written once, so that few are tried at each place."""
    tails: dict[str, list[str]] = {}
    for word in words:
        if word:
            tails.setdefault(word[0], []).append(word[1:])
    branches = "|".join(first + (any_of(rest) if any(rest) else "") for first, rest in sorted(tails.items()))
    return f"(?:{branches})" + ("?" if "" in words else "")


def candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text`` but with a row for each long unbroken string in it.

    Adds ``ordinal`` (its place among the text's candidates, from 0),
    ``candidate``, and up to 60 characters ``before`` and ``after``.
    """
    kept = [c for c in docs.columns if c != text]
    found = docs.select(*map(column, kept), F.regexp_extract_all(column(text), F.lit(CANDIDATE), F.lit(0)).alias("_found"),
                        column(text).alias("_text")).where(F.size("_found") > 0)
    gaps = found.withColumn("_gaps", F.split("_text", CANDIDATE, -1)).drop("_text")
    each = F.transform("_found", lambda c, i: F.struct(
        i.alias("ordinal"), c.alias("candidate"), F.right(F.get("_gaps", i), F.lit(CONTEXT)).alias("before"),
        F.left(F.get("_gaps", i + 1), F.lit(CONTEXT)).alias("after")))
    return gaps.select(*map(column, kept), F.explode(each).alias("_each")).select(*map(column, kept), "_each.*")


def _with_features(found: DataFrame, language: Language) -> DataFrame:
    """What the forest judges by: length, character transitions, dictionary coverage, path and neighbouring words."""
    candidate, size = F.col("candidate"), F.length("candidate")

    def share(pattern: str) -> Column:
        return (size - F.length(F.regexp_replace(candidate, pattern, ""))) / size

    table = F.array(*map(F.lit, language.transitions))
    letters = F.transform(F.split(F.lower(candidate), ""), lambda c: F.instr(F.lit(LETTERS), c))
    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum"))
    likely = F.aggregate(letters, start, lambda s, c: F.struct(c.alias("last"), (s["sum"] + F.get(table, s["last"] * 27 + c)).alias("sum")),
                         lambda s: s["sum"])
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(candidate, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    # In "key=value" without blanks the candidate holds the name as well.
    lead = F.concat(F.right("before", F.lit(25)), F.regexp_extract(candidate, NEW_VALUE, 0))
    flags = {"secret_name": lead.rlike(SECRET_NAMES), "digest_name": lead.rlike(DIGEST_NAMES), "assigned": lead.rlike(r"[=:]\s*[\"']?$"),
             "quoted": F.col("before").rlike("[\"']$") & F.col("after").rlike("^[\"']"), "in_path": F.col("before").rlike(PATH_SIGNS)}
    features = {"length": F.log(size.cast("double")), "likely": likely / size, "switches": F.length(kinds) / size,
                "words": share("(?i)" + any_of(language.words)) if language.words else F.lit(0.0),
                "capitals": share("[A-Z]"), "digits": share("[0-9]"), "hex": share("[0-9a-fA-F]"),
                **{name: F.coalesce(flag, F.lit(False)).cast("double") for name, flag in flags.items()}}
    assembler = VectorAssembler(inputCols=[f"_{name}" for name in features], outputCol="_features")
    return assembler.transform(found.withColumns({f"_{name}": value for name, value in features.items()}))


def planted_findings(spark: SparkSession, words: list[str], rows: int = PLANTED_ROWS) -> DataFrame:
    """Findings whose ``label`` is known because they were made: credentials (1) and look-alikes (0), half each.

    They stand in for reviewed findings until there are some. Credentials are
    random strings of several alphabets and lengths, mostly assigned to a
    credential's name. Look-alikes are digests, long numbers, compounds and
    paths of the corpus's ``words``, and placeholders assigned to such a name.
    """
    words = words or ["word"]

    def pick(salt: str, *choices: str | Column) -> Column:
        each = F.array(*[c if isinstance(c, Column) else F.lit(c) for c in choices])
        return F.get(each, F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(choices))).cast("int"))

    def some_words(first: int, n: int, between: Column) -> Column:
        return F.concat(*[part for i in range(first, first + n) for part in (between, F.get("words", F.lit(i)))][1:])

    drawn = F.sha2(F.concat(F.lit("planted "), F.col("id").cast("string")).cast("binary"), 256)
    dense = F.translate(F.base64(F.unhex(drawn)), "+/=", "")
    prose = F.concat(some_words(0, 3, F.lit(" ")), F.lit(" "))
    assigned = F.concat(pick("name", "token", "secret", "password", "passwd", "api_key", "access_key", "private-key", "credential", "auth"),
                        pick("sign", " = ", ": ", "=", " := "))
    quote = pick("quote", '"', "'", "")
    digest = F.left(drawn, pick("size", F.lit(32), F.lit(40), F.lit(64)))
    random = pick("alphabet", digest, F.left(dense, F.lit(20)), F.left(dense, F.lit(32)), dense, F.translate(dense, "0123456789", "qXvKzJwPgB"))
    number = F.left(F.translate(drawn, "abcdef", "274951"), pick("digits", F.lit(16), F.lit(20)))
    compound = some_words(3, 4, pick("joint", "", "-", "_"))
    placeholder = F.concat(compound, pick("end", "", "-2024", "_123", "1"))
    site = F.concat(pick("site", "https://example.org/", "/usr/share/", "www.example.com/"), some_words(7, 4, F.lit("/")))
    secret = F.struct(F.concat(pick("lead", assigned, assigned, assigned, F.lit("Bearer ")), quote).alias("lead"), random.alias("value"))
    others = [(F.concat(pick("digest", "commit", "sha256", "md5", "checksum", "revision", "etag"), pick("colon", " ", ": ", "=")), digest),
              (F.lit(""), number), (F.lit(""), compound), (F.lit(""), site), (F.concat(assigned, quote), placeholder)]
    look_alike = pick("kind", *[F.struct(lead.alias("lead"), value.alias("value")) for lead, value in others])
    chosen = F.transform(F.sequence(F.lit(1), F.lit(13)), lambda i: F.get(F.lit(words), F.pmod(F.xxhash64("id", i), F.lit(len(words))).cast("int")))
    drawn_words = materialize(spark.range(rows).withColumn("words", chosen), new_table_path(spark, "drawn-words"))
    made = (drawn_words.withColumn("label", (F.col("id") % 2).cast("double"))
            .withColumn("made", F.when(F.col("label") == 1, secret).otherwise(look_alike))
            .select("label", F.concat(prose, "made.lead", "made.value", F.when(F.contains("made.lead", F.lit('"')), '"').otherwise(""), F.lit(" "),
                                      some_words(11, 2, F.lit(" "))).alias("text"), F.right("made.value", F.lit(12)).alias("end")))
    return candidates(made).where(F.contains("candidate", F.col("end"))).select("candidate", "before", "after", "label")


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """All candidates of ``docs`` with ``score``, the forest's vote that they are secrets, and ``is_secret``.

    ``labelled`` holds reviewed findings: ``candidate``, ``before``, ``after``
    and ``label`` (1 secret, 0 false alarm); without it the forest learns from
    :func:`planted_findings`. Up to half of ``sample_rows`` distinct findings of
    each label train it, chosen by hash. Dictionary and letter transitions come
    from all words of ``docs``. With one label only, all
    candidates get it; without any, none is a secret. NULL and empty texts have
    no candidates. All columns of ``docs`` but the text are
    kept, save those with the name of a new one.
    """
    kept = other_columns(docs, text, *NEW_COLUMNS)
    named = docs.select(*[column(c).alias(f"kept{i}") for i, c in enumerate(kept)], column(text).alias("text"))
    found = materialize(candidates(named), new_table_path(docs.sparkSession, "secret-candidates"))
    found = _judged(found, learn_language(named), labelled, sample_rows)
    return found.select(*[F.col(f"kept{i}").alias(c) for i, c in enumerate(kept)], *NEW_COLUMNS)


def _judged(found: DataFrame, language: Language, labelled: DataFrame | None, sample_rows: int) -> DataFrame:
    """The candidates with the forest's verdicts."""
    findings = planted_findings(found.sparkSession, language.words) if labelled is None else labelled
    findings = findings.select("candidate", "before", "after", F.col("label").cast("double").alias("label")).dropna()
    order = F.xxhash64("candidate", "before", "after")
    samples = [findings.where(F.col("label") == label).distinct().orderBy(order).limit(sample_rows // 2) for label in (0.0, 1.0)]
    sample = materialize(_with_features(reduce(DataFrame.union, samples), language), new_table_path(found.sparkSession, "labelled-findings"))
    labels = sorted(r.label for r in sample.select("label").distinct().collect())
    if len(labels) < 2:
        score = F.lit(labels[0] if labels else 0.0)
        return found.withColumns({"score": score, "is_secret": score >= 0.5})
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", numTrees=30, maxDepth=6, seed=7, rawPredictionCol="_raw",
                                    probabilityCol="_probability", predictionCol="_prediction")
    scored = forest.fit(sample).transform(_with_features(found, language))
    score = vector_to_array("_probability")[1]
    return scored.withColumns({"score": score, "is_secret": score >= 0.5}).select(*map(column, found.columns), "score", "is_secret")


def redact_secrets(docs: DataFrame, labelled: DataFrame | None = None, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all else stays as it is, NULL texts too.

    Findings are gathered by a digest of the text, so that copies are judged
    once; texts without any secret are passed on untouched.
    """
    columns = docs.columns
    named = docs.select(*[column(c).alias(f"_{i}") for i, c in enumerate(columns)])
    body = F.col(f"_{columns.index(text)}")
    found = find_secrets(named.select(F.sha2(body.cast("binary"), 256).alias("digest"), body.alias("body")), labelled, "body")
    each = found.groupBy("digest", "ordinal").agg(F.max("is_secret").alias("is_secret"))
    marks = each.groupBy("digest").agg(F.array_sort(F.collect_list(F.struct("ordinal", "is_secret"))).alias("marks"),
                                       F.max("is_secret").alias("any")).where("any").select("digest", "marks")
    marks = materialize(marks, new_table_path(docs.sparkSession, "secret-marks"))
    joined = named.withColumn("digest", F.sha2(body.cast("binary"), 256)).join(broadcast_within(marks), "digest", "left")
    kept = F.zip_with(F.regexp_extract_all(body, F.lit(CANDIDATE), F.lit(0)), "marks", lambda c, m: F.when(m["is_secret"], mark).otherwise(c))
    clean = F.array_join(F.zip_with(F.split(body, CANDIDATE, -1), kept, lambda gap, c: F.concat(gap, F.coalesce(c, F.lit("")))), "")
    return joined.select(*[(F.when(F.col("marks").isNotNull(), clean).otherwise(body) if c == text else F.col(f"_{i}")).alias(c)
                           for i, c in enumerate(columns)])
