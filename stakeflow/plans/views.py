"""Publish the derived relations under fixed names for SQL users."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from stakeflow.plans import feeds
from stakeflow.plans.view_texts import PUBLISHERS_VIEW, VIEW_TEXTS
from stakeflow.sources.ledger import table_path
from stakeflow.sources.schemas import SCHEMAS


def view_text(name: str, location: str) -> str:
    """The statement behind a published relation, over the tables stored at ``location``."""
    tables = {table: "parquet.`" + table_path(location, table).replace("`", "``") + "`" for table in SCHEMAS}
    return VIEW_TEXTS[name].format(**tables, block_columns=", ".join(SCHEMAS["block"].names))


def publish_views(spark: SparkSession, location: str, registry: DataFrame | None = None) -> DataFrame:
    """Register every relation as a temporary view, replacing any of the same name.

    A view holds its statement as text, so each read evaluates it over the files
    that are stored at ``location`` by then, new ones included. The price
    publishers (``registry``, the mainnet ones by default) become a view of
    their own, which ``price_feeds`` reads. Returns ``(view_name, column_count)``.
    """
    publishers = feeds.mainnet_registry(spark) if registry is None else registry
    publishers.select("ticker", "address").createOrReplaceTempView(PUBLISHERS_VIEW)
    published = []
    for name in VIEW_TEXTS:
        spark.sql(f"create or replace temporary view {name} as {view_text(name, location)}")
        published.append((name, len(spark.table(name).columns)))
    return spark.createDataFrame(published, "view_name string, column_count int")


def drop_views(spark: SparkSession, names: Iterable[str] | None = None) -> list[str]:
    """Drop the named views (all published ones by default); returns those that existed."""
    if names is None:
        spark.catalog.dropTempView(PUBLISHERS_VIEW)
    return [n for n in (VIEW_TEXTS if names is None else names) if spark.catalog.dropTempView(n)]
