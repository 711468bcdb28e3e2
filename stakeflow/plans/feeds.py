"""Price feeds and other JSON metadata.

A transaction belongs to a price publisher when it *spends from* one of the
publisher's addresses. The registry of publishers is a small DataFrame of
``(ticker, address)``; it is broadcast only after its size is checked.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.functions.json import QUOTE_COLUMNS, as_list, first_quote, json_type, parse, text_at
from stakeflow.operators.context import broadcast_within, date_by_block, fits_broadcast
from stakeflow.operators.ranking import row_number_over
from stakeflow.sources.ledger import Ledger

# Broadcast the registry only up to this many rows; a larger one is joined by shuffle.
REGISTRY_BROADCAST_LIMIT = 100_000
# Up to this many addresses are also pushed into the output scan as an IN filter,
# so Parquet row groups without a publisher address are skipped.
REGISTRY_PUSHDOWN_LIMIT = 1_000

# The four mainnet publishers: ticker and address.
MAINNET_PUBLISHERS = (
    ("NUTS", "addr1q85yx2w7ragn5sx6umgmtjpc3865s9sg59sz4rrh6f90kgwfwlzu3w8ttacqg89mkdgwshwnplj5c5n9f8dhp0h55q2q7qm63t"),
    ("STKHO", "addr1v8w6wfzljnzdrwq6patkas35pgjzc3xlggpz70kaldsetcsrw3ep4"),
    ("CRFA", "addr1v8yczm692pktwlvjfgwucrullt6af0lme7rh97fhfw2fgjc4chr79"),
    ("CANUK", "addr1qygvjldfxxhp7q96w729c6gvq7hy6pfc937jqlvpms2833rah0c4wey5zfgnuar9eyf6q7pzjzv56c542q7zctpkz9wqay69js"),
)


def mainnet_registry(spark: SparkSession) -> DataFrame:
    """The mainnet publisher registry as ``(ticker, address)``."""
    return spark.createDataFrame(list(MAINNET_PUBLISHERS), "ticker string, address string")


def _registry(registry: DataFrame) -> tuple[DataFrame, list[str] | None]:
    """The registry to join with, and its addresses when few enough to push into the scan."""
    reg = registry.select("ticker", "address")
    size = reg.count()
    if size > REGISTRY_BROADCAST_LIMIT:
        return reg, None
    pushed = None
    if size <= REGISTRY_PUSHDOWN_LIMIT:
        pushed = sorted({r.address for r in reg.select("address").distinct().collect() if r.address is not None})
    return F.broadcast(reg), pushed


def _spends_with_block(ledger: Ledger, registry: DataFrame, store: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, bool]:
    """Spends of publisher outputs, dated, and whether they are few enough to broadcast.

    Publisher outputs are matched to the spends with a row-checked
    broadcast, so ``tx_in`` is scanned without a shuffle; the spends are
    counted (a map-only pass) and, within the bound, broadcast into the joins
    with ``tx``, ``block`` and the metadata. When ``store`` writes the matched
    outputs and spends, ``tx_out`` and ``tx_in`` are read once, not once more
    for each count.
    """
    reg, addresses = _registry(registry)
    outs = ledger.tx_out
    if addresses is not None:
        outs = outs.where(F.col("address").isin(addresses))
    outs = store(outs.select(F.col("tx_id").alias("tx_out_id"), F.col("index").alias("tx_out_index"), "address")
                 .join(reg, "address"))
    spends = store(ledger.tx_in.select(F.col("tx_in_id").alias("tx_id"), "tx_out_id", "tx_out_index")
                   .join(broadcast_within(outs), ["tx_out_id", "tx_out_index"]))
    small = fits_broadcast(spends)
    dated = date_by_block(spends, "tx_id", ledger, ("epoch_no", "block_no", "time"), small)
    return dated.select("ticker", "tx_id", "epoch_no", "time", "tx_out_id", "tx_out_index", "block_no"), small


def _unstored(rows: DataFrame) -> DataFrame:
    return rows


def publisher_spends(ledger: Ledger, registry: DataFrame, store: Callable[[DataFrame], DataFrame] = _unstored) -> DataFrame:
    """Resolved inputs that spend an output at a registered publisher address.

    The registry join runs first, on the outputs, so only publisher outputs
    reach the join with the spends. ``store`` may write them and read them back.
    """
    return _spends_with_block(ledger, registry, store)[0].drop("block_no")


def price_feed_history(ledger: Ledger, registry: DataFrame, store: Callable[[DataFrame], DataFrame] = _unstored) -> DataFrame:
    """One row per publisher spend and metadata row of the spending transaction,
    with 18 quoted prices, the beacon round and each row's position in its epoch.

    The JSON is parsed once per row into a VARIANT and every field is read from
    it. Positions count by time within ticker and epoch, ties broken by
    spending transaction, metadata key, producing transaction and index.
    ``store`` may write the publishers' spends and read them back.
    """
    spends, small = _spends_with_block(ledger, registry, store)
    meta = ledger.tx_metadata.select("tx_id", F.col("key").alias("m_key"), "json")
    rows = (F.broadcast(spends) if small else spends).join(meta, "tx_id").withColumn("doc", parse("json"))
    order = ["time", "tx_id", "m_key", "tx_out_id", "tx_out_index"]
    part = ["oracle_ticker", "epoch_no"]
    quotes = [first_quote(F.col("doc"), pair, source).alias(f"{pair}_{source}".lower())
              for pair, source in QUOTE_COLUMNS]
    return rows.withColumnRenamed("ticker", "oracle_ticker").select(
        "epoch_no", "block_no", "time", "oracle_ticker", "json", *quotes,
        text_at(F.col("doc"), "$.DRAND.round").alias("drand_round"),
        text_at(F.col("doc"), "$.DRAND.randomness").alias("drand_randomness"),
        row_number_over(part, [F.col(c).asc() for c in order]).alias("epoch_index"),
        row_number_over(part, [F.col(c).desc() for c in order]).alias("epoch_index_rev"))


def feed_quotes_long(ledger: Ledger) -> DataFrame:
    """Every quote object in every metadata document, one row each.

    For each top-level key holding a list (or a lone object, a list of one),
    each element that is an object with a string ``source`` and a ``value``
    gives a row with its zero-based position.
    """
    return quotes_of(ledger.tx_metadata)


def quotes_of(metadata: DataFrame) -> DataFrame:
    """Quote rows of a ``tx_metadata`` frame (batch or stream); see :func:`feed_quotes_long`."""
    docs = (metadata
            .select(F.col("id").alias("metadata_id"), "tx_id",
                    F.try_variant_get(parse("json"), "$", "map<string,variant>").alias("top"))
            .where(F.col("top").isNotNull())
            .select("metadata_id", "tx_id", F.explode("top").alias("pair", "node"))
            .where(json_type(F.col("node")).isin("ARRAY", "OBJECT"))
            .select("metadata_id", "tx_id", "pair", F.posexplode(as_list(F.col("node"))).alias("position", "e")))
    src = F.try_variant_get("e", "$.source", "variant")
    val = F.try_variant_get("e", "$.value", "variant")
    keep = ((json_type(F.col("e")) == "OBJECT") & (json_type(src) == "STRING") & val.isNotNull()
            & (json_type(val) != "NULL"))
    return docs.where(keep).select(
        "metadata_id", "tx_id", "pair", F.try_variant_get("e", "$.source", "string").alias("source"),
        F.try_variant_get("e", "$.value", "string").alias("value"), F.col("position").cast("int"))


def drand_beacons(ledger: Ledger) -> DataFrame:
    """Metadata rows carrying a DRAND object: round, randomness and block time."""
    docs = (ledger.tx_metadata.select(F.col("id").alias("metadata_id"), "tx_id", parse("json").alias("doc"))
            .where(json_type(F.try_variant_get("doc", "$.DRAND", "variant")) == "OBJECT"))
    keys = docs.select("tx_id").distinct()
    small = fits_broadcast(keys)
    times = date_by_block(keys, "tx_id", ledger, ("time",), small)
    return docs.join(F.broadcast(times) if small else times, "tx_id", "left").select(
        "metadata_id", "tx_id", "time", text_at(F.col("doc"), "$.DRAND.round").alias("round"),
        text_at(F.col("doc"), "$.DRAND.randomness").alias("randomness"))


def metadata_key_stats(ledger: Ledger) -> DataFrame:
    """Per metadata key: rows, transactions, unparseable payloads, total and largest size."""
    return (ledger.tx_metadata.groupBy("key")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("tx_id").alias("txs"),
                 F.count(F.when(F.col("json").isNull(), 1)).alias("invalid_json"),
                 F.sum(F.length("bytes")).cast("long").alias("bytes_total"),
                 F.max(F.length("bytes")).cast("int").alias("max_bytes")))


def registry_values_sql(rows: list[tuple[str, str]]) -> str:
    """A DuckDB ``VALUES`` relation of (ticker, address) for the statements below."""
    body = ", ".join(f"('{t}', '{a}')" for t, a in rows)
    return f"(select * from (values {body}) as v(ticker, address))"


PUBLISHER_SPENDS_SQL = """
select r.ticker, i.tx_in_id as tx_id, b.epoch_no, b.time, i.tx_out_id, i.tx_out_index
from tx_in i
join tx_out o on o.tx_id = i.tx_out_id and o.index = i.tx_out_index
join {registry} r on r.address = o.address
join tx t on t.id = i.tx_in_id join block b on b.id = t.block_id
"""


def _quote_sql(pair: str, source: str) -> str:
    node = f"json_extract(m.json, '$.{pair}')"
    items = (f"(case json_type({node}) when 'ARRAY' then cast({node} as json[]) "
             f"when 'NULL' then null else [{node}] end)")
    hit = f"list_filter({items}, lambda e: json_extract_string(e, '$.source') = '{source}')[1]"
    return f"json_extract_string({hit}, '$.value') as {pair.lower()}_{source.lower()}"


PRICE_FEED_HISTORY_SQL = """
select b.epoch_no, b.block_no, b.time, r.ticker as oracle_ticker, m.json,
       """ + ",\n       ".join(_quote_sql(p, s) for p, s in QUOTE_COLUMNS) + """,
       json_extract_string(m.json, '$.DRAND.round') as drand_round,
       json_extract_string(m.json, '$.DRAND.randomness') as drand_randomness,
       row_number() over (partition by r.ticker, b.epoch_no
                          order by b.time, t.id, m.key, i.tx_out_id, i.tx_out_index) as epoch_index,
       row_number() over (partition by r.ticker, b.epoch_no
                          order by b.time desc, t.id desc, m.key desc, i.tx_out_id desc, i.tx_out_index desc)
           as epoch_index_rev
from tx_in i
join tx_out o on o.tx_id = i.tx_out_id and o.index = i.tx_out_index
join {registry} r on r.address = o.address
join tx t on t.id = i.tx_in_id join block b on b.id = t.block_id
join tx_metadata m on m.tx_id = t.id
"""

FEED_QUOTES_LONG_SQL = """
with top as (select m.id as metadata_id, m.tx_id, j.key as pair, j.value as node, j.type as t
             from tx_metadata m, json_each(m.json) j
             where json_type(m.json) = 'OBJECT'),
items as (select metadata_id, tx_id, pair,
                 case t when 'ARRAY' then cast(node as json[]) else [node] end as xs
          from top where t in ('ARRAY', 'OBJECT')),
flat as (select metadata_id, tx_id, pair, unnest(xs) as e, unnest(range(len(xs))) as position from items)
select metadata_id, tx_id, pair, json_extract_string(e, '$.source') as source,
       json_extract_string(e, '$.value') as value, cast(position as integer) as position
from flat
where json_type(e) = 'OBJECT' and json_type(e, '$.source') = 'VARCHAR'
  and json_type(e, '$.value') is not null and json_type(e, '$.value') <> 'NULL'
"""

DRAND_BEACONS_SQL = """
select m.id as metadata_id, m.tx_id, b.time, json_extract_string(m.json, '$.DRAND.round') as round,
       json_extract_string(m.json, '$.DRAND.randomness') as randomness
from tx_metadata m left join tx t on t.id = m.tx_id left join block b on b.id = t.block_id
where json_type(m.json, '$.DRAND') = 'OBJECT'
"""

METADATA_KEY_STATS_SQL = """
select key, count(*) as rows, count(distinct tx_id) as txs, count(*) filter (where json is null) as invalid_json,
       cast(sum(octet_length(bytes)) as bigint) as bytes_total, cast(max(octet_length(bytes)) as integer) as max_bytes
from tx_metadata group by key
"""

STREAM_LATEST_PRICES_SQL = """
with q as (""" + FEED_QUOTES_LONG_SQL + """),
d as (select q.*, b.time from q join tx t on t.id = q.tx_id join block b on b.id = t.block_id)
select pair, source, arg_max(value, (time, tx_id, metadata_id, position)) as value,
       max(time) as time, arg_max(tx_id, (time, tx_id, metadata_id, position)) as tx_id
from d group by pair, source
"""
