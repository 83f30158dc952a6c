"""Import operators on small hand-built feeds; listing ids and texts are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripgrid.operators import children, details, mutations, versions
from tripgrid.plans import catalog as catalog_jobs
from tripgrid.schemas import CATALOG, FEED_SCHEMAS

from conftest import data

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def loc(kind, country="NO", city=1, lat=60.0, lon=10.0, address="1 Main St"):
    return {"address": address, "city": city, "coordinates": {"latitude": lat, "longitude": lon},
            "country": country, "post_code": "0150", "type": kind}


def detail(id_, path="a", pos=0, name=None, locations=None, photos=None, ratings=None):
    return {"id": id_, "name": name if name is not None else {"en-us": f"Name {id_}"}, "long_description": None,
            "locations": locations, "urls": None, "supported_languages": ["en", "de"],
            "photos": photos, "categories": ["boat_tours"], "ratings": ratings, "badges": None,
            "source_path": path, "source_pos": pos, "arrived_at": T0}


def feed(spark, name, rows):
    schema = FEED_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.fixture
def names(spark):
    return spark.createDataFrame(
        [("no", "region", 1, "Region One", 0), ("no", "city", 1, "Oslo", 3), ("no", "city", 1, "Later", 9),
         ("se", "city", 1, "Other country", 0)],
        "country_code string, kind string, code long, name string, source_pos long")


def test_latest_version_by_position_not_arrival(spark):
    rows = [detail("A", "data/d/2026-01-02/x.json", 5), detail("A", "data/d/2026-01-10/x.json", 0),
            detail("A", "data/d/2026-01-10/x.json", 0), detail(None, "z", 1)]
    rows[0]["arrived_at"] = T0 + dt.timedelta(days=30)  # a late file from an older drop
    out = versions.latest_detail_versions(feed(spark, "detail_feed", rows)).collect()
    assert [(r.id, r.source_path, r.source_pos, r.versions) for r in out] == \
        [("A", "data/d/2026-01-10/x.json", 0, 2)]


def test_primary_location_and_country_code(spark, names):
    rows = [detail("A", locations=[loc("meeting"), loc("departure", country="SE"), loc("departure")]),
            detail("B", locations=[]), detail("C", locations=None)]
    newest = versions.newest_details(feed(spark, "detail_feed", rows))
    got = {r.id: r for r in details.resolve_listing_city(newest, names).collect()}
    assert got["A"].country_code == "se" and got["A"].city == "Other country"
    assert got["B"].country_code == "xx" and got["B"].location_id is None
    pl = {r.id: r.loc_index for r in details.primary_location(newest).collect()}
    assert pl == {"A": 1, "B": None, "C": None}


def test_city_prefers_city_kind_then_first_position(spark, names):
    got = {(r.country_code, r.code): r.name for r in details.resolve_location_names(names).collect()}
    assert got[("no", 1)] == "Oslo"


def test_display_names(spark):
    rows = [detail("A", name={"fr": "F", "en-us": "E"}), detail("B", name={"fr": "F", "de": "D"}),
            detail("C", name={}), detail("D", name={"fr": "F", "en-us": ""})]
    rows[2]["name"] = {}
    got = {r.id: r.full_name for r in details.display_names(feed(spark, "detail_feed", rows)).collect()}
    assert got == {"A": "E", "B": "F", "C": "C", "D": "D"}


def test_images_cap_count_and_rows(spark, names):
    photos = [{"url": f"u{i}"} for i in range(17)] + [{"url": ""}, {"url": None}, {"url": "u3"}]
    rows = [detail("A", photos=photos, locations=[loc("departure")])]
    d = feed(spark, "detail_feed", rows)
    countries = spark.createDataFrame([("no", "Norway", 0)], "country_code string, country string, source_pos long")
    prop = details.build_properties(versions.newest_details(d), names, countries).first()
    assert len(prop.images) == 15 and prop.uploaded_image_count == 18 and prop.country == "Norway"
    assert details.build_images(d, names).count() == 17


def test_localized_keeps_dropped_locales(spark, names):
    rows = [detail("A", "p1", 0, name={"en-us": "Old", "de": "Alt"}, locations=[loc("departure")]),
            detail("A", "p2", 0, name={"en-us": "New"}, locations=[loc("departure")])]
    got = {r.language: r.property_name for r in details.build_localized(feed(spark, "detail_feed", rows), names)
           .collect()}
    assert got == {"en-us": "New", "de": "Alt"}


def test_review_defaults_and_orphans(spark, names):
    d = feed(spark, "detail_feed", [detail("A", locations=[loc("departure")])])
    cat = spark.createDataFrame([], CATALOG)
    reviews = feed(spark, "review_feed", [
        {"attraction": "A", "id": "R1", "rating": None, "language": "en-gb", "date": "junk",
         "source_path": "r", "source_pos": 0, "arrived_at": T0},
        {"attraction": "Z", "id": "R2", "rating": 3, "source_path": "r", "source_pos": 1, "arrived_at": T0},
        {"attraction": "Z", "id": "R3", "rating": 3, "source_path": "r", "source_pos": 2, "arrived_at": T0}])
    prices = feed(spark, "price_feed", [{"id": "Y", "source_path": "p", "source_pos": 0, "arrived_at": T0},
                                         {"id": "Z", "source_path": "p", "source_pos": 1, "arrived_at": T0}])
    known = children.known_listings(cat, d, names)
    r = children.build_reviews(reviews, known).first()
    assert (r.score, r.language_code, r.review_date, r.country_code) == (0.0, "en-", None, "no")
    skips = {s.property_id: s.reason for s in children.build_skips(reviews, prices, known).collect()}
    assert skips == {"Z": children.PRICE_ORPHAN, "Y": children.PRICE_ORPHAN}
    only_reviews = feed(spark, "price_feed", [])
    skips = {s.property_id: s.reason for s in children.build_skips(reviews, only_reviews, known).collect()}
    assert skips == {"Z": "review R3 references an attraction not yet imported"}


def test_latest_price_and_dates(spark):
    def snap(pos, cur, total, url=None):
        return {"id": "A", "price": {"currency": cur, "total": total}, "urls": {"app": None, "web": {"detail": url}},
                "source_path": "p", "source_pos": pos, "arrived_at": T0}
    prices = feed(spark, "price_feed", [snap(0, "EUR", 10.0, "h?start_date=2026-01-01&end_date=2026-01-03"),
                                         snap(1, "USD", 0.0), snap(2, None, 5.0, "h?end_date=2026-02-01")])
    known = spark.createDataFrame([("A", "no")], "id string, country_code string")
    p = children.latest_prices(prices, known).first()
    assert (p.currency, p.usd_price) == ("USD", 0.0)
    d = children.latest_stay_dates(prices, known).first()
    assert (d.check_in, d.check_out) == (None, "2026-02-01")
    assert children.build_price_history(prices, known, T0).count() == 3


def test_matched_plus_orphans_is_all_children(spark):
    root = data("sf0.01")
    run = catalog_jobs.ImportRun(spark, root)
    known = run.merged.select("id")
    prices = run.t.price_feed
    matched = children.build_price_history(prices, run.merged.select("id", "country_code"), T0).count()
    orphan = children.orphan_prices(prices, known).count()
    assert matched + orphan == prices.where(F.col("id").isNotNull()).dropDuplicates(
        ["source_path", "source_pos"]).count()


def test_upsert_is_idempotent(spark):
    root = data("sf0.001")
    run = catalog_jobs.ImportRun(spark, root)
    once = run.merged
    twice = mutations.upsert_listings(once, run.props, catalog_jobs.DEFAULT_RUN_TS)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.select(*once.columns).collect()))


def test_rerun_merges_child_tables(spark):
    from tripgrid.session import work_dir
    root = data("sf0.001")
    first_dir, second_dir = work_dir(spark, "rerun-a"), work_dir(spark, "rerun-b")
    first = catalog_jobs.run_import(spark, root, first_dir)
    second = catalog_jobs.run_import(spark, root, second_dir, prior_dir=first_dir)
    for name in ("listing_catalog", "rental_property_localize", "property_image_meta", "property_reviews",
                 "skip_properties", "price_history"):
        a, b = first[name], second[name].select(*first[name].columns)
        assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect())), name


TABLE = "id string, country_code string, feed int, usd_price double, is_active boolean, city string"


def test_align_schema_pads_orders_and_defaults(spark):
    from tripgrid.operators.align import align_schema
    schema = spark.createDataFrame([], TABLE).schema
    df = spark.createDataFrame([("A", 5, "x")], "id string, feed int, not_a_column string")
    out = align_schema(df, schema)
    assert out.columns == schema.fieldNames()
    assert tuple(out.first()) == ("A", None, 5, 0.0, False, None)
    assert tuple(align_schema(df, schema, store_defaults=False).first()) == ("A", None, 5, None, None, None)


def test_create_missing_tables_leaves_existing_alone(spark):
    from tripgrid.operators.align import create_missing_tables
    from tripgrid.session import work_dir
    folder = work_dir(spark, "tables")
    tables = {name: spark.createDataFrame([], TABLE).schema for name in ("listings", "reviews")}
    spark.createDataFrame([("X1", "no", 1, 2.0, True, "Oslo")], TABLE).write.parquet(folder + "/reviews")
    assert create_missing_tables(spark, folder, tables, {"listings"}) == ["listings"]
    assert spark.read.parquet(folder + "/reviews").count() == 1
    assert spark.read.schema(tables["listings"]).parquet(folder + "/listings").count() == 0
    assert create_missing_tables(spark, folder, tables, {"listings"}) == []


def test_single_pass_price_patch_matches_separate_picks(spark):
    root = data("sf0.01")
    run = catalog_jobs.ImportRun(spark, root)
    known = run.merged.select("id")
    prices, dates = children.latest_price_and_dates(run.t.price_feed, known)
    assert sorted(map(tuple, prices.collect())) == sorted(map(tuple, children.latest_prices(run.t.price_feed, known)
                                                              .select("id", "currency", "usd_price").collect()))
    assert sorted(map(tuple, dates.collect()), key=repr) == sorted(
        map(tuple, children.latest_stay_dates(run.t.price_feed, known).collect()), key=repr)


def test_changed_columns(spark):
    schema = "id string, a string, b array<string>, n double"
    old = spark.createDataFrame([("same", None, ["x"], 1.0), ("null", None, ["x"], 1.0), ("list", "t", ["x", "y"], 1.0), ("gone", "t", None, 1.0)], schema)
    new = spark.createDataFrame([("same", None, ["x"], 1), ("null", "", [], 1), ("list", "t", ["y", "x"], 2), ("new", None, None, None)],
                                "id string, a string, b array<string>, n int")
    got = {r.id: (r.change, r.changed_columns) for r in mutations.changed_columns(old, new, "id", ["n", "b", "a"]).collect()}
    assert got == {"null": ("changed", ["a", "b"]), "list": ("changed", ["b", "n"]), "new": ("inserted", [])}


def test_merged_catalog_shows_no_changes(spark):
    root = data("sf0.01")
    changes = catalog_jobs.catalog_changes(spark, root)
    assert changes.where("change = 'inserted'").count() > 0 and changes.where("change = 'changed'").count() > 0
    merged, built = catalog_jobs.upsert_listings(spark, root), catalog_jobs.build_properties(spark, root)
    assert mutations.changed_columns(merged, built, "id", mutations.UPSERT_COLUMNS).count() == 0


def test_run_counts_scores_of_new_listings(spark):
    root = data("sf0.01")
    counts = dict(catalog_jobs.import_run_counts(spark, root).collect())
    scored = catalog_jobs.import_catalog(spark, root).where("review_scores IS NOT NULL").count()
    assert counts["score_updates"] == scored


def test_complete_listings_agree_with_the_import(spark):
    root = data("sf0.01")
    got = {r.id: r for r in catalog_jobs.complete_listings(spark, root).collect()}
    imported = {r.id: r for r in catalog_jobs.import_catalog(spark, root).collect()}
    assert set(got) == {r.id for r in catalog_jobs.build_properties(spark, root).select("id").collect()}
    for id_, r in got.items():
        assert all(r[c] == imported[id_][c] for c in ("property_name", "currency", "usd_price", "check_in", "check_out", "review_scores"))
        assert r.uploaded_image_count >= len(r.images) and r.feed_provider_url == (r.partners_url.web and r.partners_url.web[:600])
    assert any(r.partners_url.app for r in got.values())
