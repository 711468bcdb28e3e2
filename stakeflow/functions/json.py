"""JSON metadata as VARIANT: parse once, then read quotes and fields without a per-row parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price pairs and the quote sources read for each, in output column order.
QUOTE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("ADABTC", "coinGecko"), ("ADABTC", "cryptoCompare"),
    ("ADAUSD", "coinGecko"), ("ADAUSD", "cryptoCompare"), ("ADAUSD", "ergoOracles"),
    ("ADACAD", "coinGecko"), ("ADACAD", "cryptoCompare"),
    ("ADAEUR", "coinGecko"), ("ADAEUR", "cryptoCompare"),
    ("ADAJPY", "coinGecko"), ("ADAJPY", "cryptoCompare"),
    ("AGIUSD", "coinGecko"), ("AGIUSD", "cryptoCompare"),
    ("BTCUSD", "coinGecko"), ("BTCUSD", "cryptoCompare"),
    ("ERGUSD", "coinGecko"), ("ERGUSD", "ergoOracles"),
    ("TSLA", "investorsExchange"),
)


def parse(json_text: str | Column) -> Column:
    """VARIANT of a JSON text column; NULL where the text is not valid JSON."""
    return F.try_parse_json(F.col(json_text) if isinstance(json_text, str) else json_text)


def as_list(node: Column) -> Column:
    """A JSON array as array<variant>; a lone object or value as a one-element array."""
    return F.coalesce(F.try_variant_get(node, "$", "array<variant>"),
                      F.when(node.isNotNull(), F.array(node)))


def json_type(node: Column) -> Column:
    """Upper-case type name of a VARIANT value (OBJECT, ARRAY, STRING, ...)."""
    return F.regexp_extract(F.schema_of_variant(node), r"^([A-Z]+)", 1)


def first_quote(doc: Column, pair: str, source: str) -> Column:
    """Text of ``value`` of the first element of ``doc[pair]`` whose ``source`` equals ``source``.

    The match is exact and case-sensitive; a lone object counts as a list of
    one; an element without ``value`` still ends the search (NULL).
    """
    elements = as_list(F.try_variant_get(doc, f"$.{pair}", "variant"))
    hits = F.filter(elements, lambda e: F.try_variant_get(e, "$.source", "string") == F.lit(source))
    return F.try_variant_get(F.get(hits, 0), "$.value", "string")


def text_at(doc: Column, path: str) -> Column:
    """The value at a JSON path as text (objects and arrays as JSON)."""
    return F.try_variant_get(doc, path, "string")
