"""Upkeep jobs; small tables here are made up for the tests."""

from pyspark.sql import functions as F
from test_catalog import detail, feed, loc

from tripgrid.operators import history
from tripgrid.plans import catalog, upkeep
from tripgrid.session import materialize
from tripgrid.sources.tables import Tables

from conftest import data


def test_ladder_of_few_and_no_prices(spark):
    prices = spark.createDataFrame([("a", 5.0), ("b", 0.0), ("c", 2.0), ("d", 5.0)], "id string, usd_price double")
    got = {r.percentile: r.score for r in upkeep.price_percentiles(prices).collect()}
    assert got == {p: 2.0 if p <= 33 else 5.0 for p in range(1, 101)}
    assert upkeep.price_percentiles(prices.where("id = 'b'")).count() == 0


def test_purge_keeps_all_other_rows(spark, tmp_path):
    reviews = spark.createDataFrame([("r1", "a"), ("r2", "a"), ("r3", "b"), ("r4", None), ("r5", "A")], "id string, property_id string")
    images = spark.createDataFrame([("b",), ("b",)], "property_id string")
    ids = spark.createDataFrame([("a",), ("c",)], "id string")
    tables = {"reviews": (reviews, "property_id"), "images": (images, "property_id")}
    assert sorted(map(tuple, upkeep.purge(tables, ids, f"{tmp_path}/one").collect())) == [("a", 2, 0), ("c", 0, 0)]
    kept = {name: (spark.read.parquet(f"{tmp_path}/one/{name}"), "property_id") for name in tables}
    assert sorted(r.id for r in kept["reviews"][0].collect()) == ["r3", "r4", "r5"] and kept["images"][0].count() == 2
    assert {r[1:] for r in map(tuple, upkeep.purge(kept, ids, f"{tmp_path}/two").collect())} == {(0, 0)}


def test_purged_listings_of_the_catalog(spark):
    root = data("sf0.001")
    got = {r.id: r for r in upkeep.purge_deleted_listings(spark, root).collect()}
    assert set(got) == {r.id for r in Tables(spark, root).listing_catalog.where("is_deleted").collect()}
    for name, build in {"image_rows": catalog.build_images, "price_rows": catalog.build_price_history}.items():
        rows = {r.property_id: r["count"] for r in build(spark, root).groupBy("property_id").count().collect()}
        assert {i: r[name] for i, r in got.items()} == {i: rows.get(i, 0) for i in got}


def test_states_of_a_listing(spark):
    names = spark.createDataFrame([("no", "city", 1, "Oslo", 0)], "country_code string, kind string, code long, name string, source_pos long")
    countries = spark.createDataFrame([("no", "Norway", 0)], "country_code string, country string, source_pos long")
    here, there = [loc("departure")], [loc("departure", city=2)]
    rows = [detail("A", "b", 0, locations=here), detail("A", "b", 0, locations=here), detail("A", "b", 1, locations=here),
            detail("A", "c", 0, locations=there), detail("A", "d", 0, locations=here), detail("A", "a", 9, {"en-us": "Old"}, here),
            detail("B", "a", 1), detail(None, "a", 2)]
    got = history.listing_states(feed(spark, "detail_feed", rows), names, countries).orderBy("id", "state").collect()
    assert [(r.id, r.state, r.from_path, r.from_pos, r.until_path, r.until_pos, r.versions, r.city) for r in got] == [
        ("A", 1, "a", 9, "b", 0, 1, "Oslo"), ("A", 2, "b", 0, "c", 0, 2, "Oslo"), ("A", 3, "c", 0, "d", 0, 1, None),
        ("A", 4, "d", 0, None, None, 1, "Oslo"), ("B", 1, "a", 1, None, None, 1, None)]
    assert [r.changed_columns for r in got] == [[], ["property_name", "property_slug"], ["city", "location_id"], ["city", "location_id"], []]


def test_last_states_are_the_listings_of_now(spark):
    root = data("sf0.01")
    t = Tables(spark, root)
    states = materialize(history.listing_states(t.detail_feed, t.location_names, t.country_names))
    now = materialize(catalog.build_properties(spark, root))
    last = states.where("until_path IS NULL").select(*now.columns)
    assert last.exceptAll(now).count() == 0 and last.count() == now.count()
    versions = catalog.latest_detail_versions(spark, root)
    assert states.agg(F.sum("versions")).first()[0] == versions.agg(F.sum("versions")).first()[0]
