"""Ad feed rules; listings here are made up for the tests."""

import csv
import glob
import io
import os

from pyspark.sql import functions as F

from tripgrid.operators import feeds
from tripgrid.plans import ad_feeds
from tripgrid.schemas import CATALOG
from tripgrid.session import local_path, work_dir

from conftest import data


def catalog_rows(spark, rows):
    full = []
    for r in rows:
        base = {c: None for c in CATALOG.fieldNames()}
        base.update(r)
        full.append(tuple(base[c] for c in CATALOG.fieldNames()))
    return spark.createDataFrame(full, CATALOG)


def test_segments_and_ladder(spark):
    prices = [199.99, 200.0, 500.0, 1000.0, 5000.0, None, 0.0, 170.0, 170.69, 300.0]
    df = spark.createDataFrame([(p,) for p in prices], "p double")
    seg = [r[0] for r in df.select(feeds.price_segment_col(F.col("p"))).collect()]
    assert seg[:6] == ["segments 1", "segments 2", "segments 3", "segments 4", "segments 5", "void"]
    ladder = spark.createDataFrame([(254.05,), (100.0,), (170.0,), (None,), (100.0,)], "score double")
    score = [r[0] for r in feeds.with_ladder(df, ladder).select(feeds.price_score_col(F.col("p"))).collect()]
    assert score[6:] == [100.0, 170.0, 254.05, None]


def test_description_and_price_text(spark):
    cat = catalog_rows(spark, [
        {"id": "PR1", "booking_id": "PR1", "property_slug": "x", "city": "Oslo", "country_code": "zz",
         "activity_categories": ["boat_tours"], "usd_price": 170.5},
        {"id": "PR2", "booking_id": "PR2", "property_slug": "y", "city": None, "country_code": "no",
         "activity_categories": [" ", None], "usd_price": 171.5}])
    dims = spark.createDataFrame([("NO", "Norway", "EUR", "t1", "north")],
                                 "code string, name string, continent_code string, tier_dest string, region string")
    rows = {r.id: r for r in feeds.feed_listings(cat, dims, spark.createDataFrame([(100.0,)], "score double"), "https://s/", "p").collect()}
    assert rows["PR1"].description == "Explore this boat tours in Oslo."
    assert rows["PR1"].price == "170 USD" and rows["PR2"].price == "172 USD"
    assert rows["PR2"].description.endswith("this experience in Norway.")
    assert not rows["PR1"].eligible and rows["PR2"].eligible


def test_long_ladder(spark):
    ladder = spark.range(150_000).select((F.col("id") * 2.0).alias("score"))
    prices = spark.createDataFrame([(-5.0,), (0.5,), (123_457.0,), (299_998.0,), (299_998.5,)], "p double")
    got = [r[0] for r in feeds.with_ladder(prices, ladder).select(feeds.price_score_col(F.col("p"))).collect()]
    assert got == [0.0, 2.0, 123_458.0, 299_998.0, None]


def test_feed_files_round_trip(spark):
    root = data("sf0.01")
    cfg = ad_feeds.FeedConfig(max_rows=40)
    out = local_path(work_dir(spark, "feeds-test"))
    files = {r.file_name: r for r in ad_feeds.run_ad_feeds(spark, root, out, cfg).collect()}
    expected = ad_feeds.feed_lines(ad_feeds._rows(spark, root, cfg), cfg)
    by_file = {}
    for r in expected.collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.id))
    assert set(files) == set(by_file)
    for name, lines in by_file.items():
        with open(os.path.join(out, name), "rb") as fh:
            raw = fh.read()
        assert raw.count(b"\r\n") == len(lines) + 1 and b"\n" not in raw.replace(b"\r\n", b"")
        parsed = list(csv.reader(io.StringIO(raw.decode("utf-8"), newline="")))
        header = parsed[0]
        assert header[0] in ("Page URL", "Property ID")
        assert len(parsed) - 1 == files[name].rows == len(lines)
        if header[0] == "Property ID":
            ids = [row[0] for row in parsed[1:]]
            assert ids == [i for _, i in sorted(lines)]
        assert "_part" in name or files[name].rows <= 40
    assert os.path.exists(os.path.join(out, "feed_index.csv"))
    assert not glob.glob(os.path.join(out, "_staging*"))
