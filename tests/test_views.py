"""Published views give the rows of the queries they stand for, over the files that are there when they are read."""

import os
import shutil

import pytest

from stakeflow import jobs
from stakeflow.plans.feeds import mainnet_registry
from stakeflow.plans.views import drop_views, publish_views
from stakeflow.sources.ledger import read_ledger
from stakeflow.sources.schemas import LEDGER_TABLES
from tests.oracle import normalized

QUERIES = {name: getattr(jobs, name) for name in ("block_producers", "pool_updates", "pool_retirements", "pool_history", "pool_owners",
                                                  "reward_details", "reward_summary", "tx_inputs", "tx_outputs", "asset_mints")}


@pytest.fixture(scope="module", params=["odd"])
def published(spark, request):
    location = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    # The addresses that spend most stand in for publishers.
    busiest = jobs.tx_inputs(spark, location).join(read_ledger(spark, location).tx_metadata, "tx_id").groupBy("input_address").count()
    registry = (busiest.orderBy("count", "input_address", ascending=False).limit(6)
                .selectExpr("concat('T', substr(input_address, 10, 3)) as ticker", "input_address as address"))
    registry = spark.createDataFrame(registry.collect(), registry.schema)
    publish_views(spark, location, registry)
    yield location, registry
    drop_views(spark)


@pytest.mark.parametrize("name", [*QUERIES, "price_feeds"])
def test_view_equals_its_query(spark, published, name):
    location, registry = published
    query = jobs.price_feed_history(spark, location, registry) if name == "price_feeds" else QUERIES[name](spark, location)
    view = spark.table(name)
    assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in query.schema]
    got, expected = normalized(view.collect()), normalized(query.collect())
    assert got == expected and (got or name == "price_feeds")


def test_views_replace_drop_and_see_new_files_without_a_refresh(spark, sf0001, tmp_path):
    for name in LEDGER_TABLES:
        os.mkdir(tmp_path / f"{name}.parquet")
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet" / "first.parquet")
    first = publish_views(spark, str(tmp_path)).collect()
    assert publish_views(spark, str(tmp_path), mainnet_registry(spark)).collect() == first and len(first) == 11
    before = {name: spark.table(name).count() for name in ("block_producers", "tx_outputs")}
    blocks = spark.read.parquet(f"{tmp_path}/block.parquet")
    blocks.limit(5).selectExpr("id + 1000000 as id", *blocks.columns[1:]).write.mode("append").parquet(f"{tmp_path}/block.parquet")
    assert spark.sql("select count(*) from block_producers").first()[0] == before["block_producers"] + 5
    assert spark.table("tx_outputs").count() == before["tx_outputs"]
    assert sorted(drop_views(spark)) == sorted(r.view_name for r in first)
    assert not spark.catalog.tableExists("reward_summary") and drop_views(spark, ["reward_summary"]) == []
