import datetime as dt

import pytest

from stakeflow.plans import feeds
from stakeflow.sources.ledger import read_ledger
from tests.oracle import assert_same

MID = dt.datetime(2024, 7, 15, 12, 0, 0)
MID_SQL = "timestamp '2024-07-15 12:00:00'"
# Held in many outputs of the test tables.
POLICY = "b8adbdb691343c89637f4ea1570a29f4d08afaaf10e2171ebc56f0fb"
# The publisher addresses that appear in the test tables.
REGISTRY = [
    ("PUB_A", "addr1v5967v0jpq74j3f3kc7u6r6ur6w554l766wl5q3rd3l4pyqy8nf44c"),
    ("PUB_B", "addr1v6wclxmffj3hrv3292qthllvlu6tmardv8q0wpvh0xq2c83k6r6mtv"),
    ("PUB_C", "addr1vnhy37f4j293xmpr0vle3uhnfts76kdpy25lv6d6xqct76nlv4x9m2"),
    ("PUB_D", "addr1vsgc0yl0wc02wpyclmpw2wvlst4m6je5s40rf2yatcrap82fwh6ma7"),
]
PARAMS = {"as_of": MID_SQL, "policy": f"'{POLICY}'", "k": 10}


def _registry(spark):
    return spark.createDataFrame(REGISTRY, "ticker string, address string")


CASES = [
    ("publisher_spends", lambda s, l: feeds.publisher_spends(l, _registry(s)),
     feeds.PUBLISHER_SPENDS_SQL.format(registry=feeds.registry_values_sql(REGISTRY))),
    ("price_feed_history", lambda s, l: feeds.price_feed_history(l, _registry(s)),
     feeds.PRICE_FEED_HISTORY_SQL.format(registry=feeds.registry_values_sql(REGISTRY))),
    ("feed_quotes_long", lambda s, l: feeds.feed_quotes_long(l), feeds.FEED_QUOTES_LONG_SQL),
    ("drand", lambda s, l: feeds.drand_beacons(l), feeds.DRAND_BEACONS_SQL),
    ("metadata_keys", lambda s, l: feeds.metadata_key_stats(l), feeds.METADATA_KEY_STATS_SQL),
]


@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_check_sql(spark, request, which, name, plan, sql):
    location = request.getfixturevalue(which)
    assert_same(plan(spark, read_ledger(spark, location)), location, sql)
