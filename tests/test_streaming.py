"""The incremental import over a landing folder; listings and drops are made up for the test."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tripgrid.schemas import FEED_SCHEMAS
from tripgrid.session import local_path, work_dir
from tripgrid.streaming import incremental

from conftest import data

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
RUN_TS = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def drop(spark, landing, name, feed, rows, mtime):
    schema = FEED_SCHEMAS[feed]
    df = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    out = os.path.join(landing, "_tmp_" + name)
    incremental.to_drop_rows(df, feed).coalesce(1).write.parquet(out)
    part = next(f for f in os.listdir(out) if f.startswith("part-"))
    target = os.path.join(landing, name + ".parquet")
    os.replace(os.path.join(out, part), target)
    os.utime(target, (mtime, mtime))


def snap(id_, path, pos, total):
    return {"id": id_, "price": {"currency": "USD", "total": total}, "urls": None,
            "source_path": path, "source_pos": pos, "arrived_at": T0}


def detail(id_, path):
    return {"id": id_, "name": {"en-us": f"Listing {id_}"}, "source_path": path, "source_pos": 0, "arrived_at": T0}


def test_incremental_import_applies_new_files_once(spark):
    root = data("sf0.001")
    base = local_path(work_dir(spark, "stream-unit"))
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    drop(spark, landing, "p1", "price_feed", [snap("NEW1", "data/search/2026-01-02/a.json", 0, 10.0),
                                              snap("NEW1", "data/search/2026-01-02/a.json", 1, 12.0)], 1_000_000)
    res = incremental.import_incremental(spark, landing, root, base + "/work", RUN_TS)
    assert res.price_history().count() == 0
    assert {r.property_id for r in res.skips().collect()} == {"NEW1"}

    drop(spark, landing, "d1", "detail_feed", [detail("NEW1", "data/attraction_details/2026-01-03/a.json")],
         2_000_000)
    # an older drop arriving late must not replace the newer price
    drop(spark, landing, "p0", "price_feed", [snap("NEW1", "data/search/2026-01-01/a.json", 0, 99.0)], 3_000_000)
    res = incremental.import_incremental(spark, landing, root, base + "/work", RUN_TS)
    hist = res.price_history()
    assert hist.count() == 3
    row = res.listings().where(F.col("id") == "NEW1").first()
    assert (row.usd_price, row.property_name) == (12.0, "Listing NEW1")
    assert res.skips().where(F.col("property_id") == "NEW1").count() == 0

    again = incremental.import_incremental(spark, landing, root, base + "/work", RUN_TS)
    assert again.price_history().count() == 3


def review(id_, listing, path):
    return {"id": id_, "attraction": listing, "text": "made up", "source_path": path, "source_pos": 0, "arrived_at": T0}


def imported(spark, most_folders, monkeypatch):
    """A run over one drop a batch: prices and reviews of listings that are known, come later or never come."""
    monkeypatch.setattr(incremental, "MOST_FOLDERS", most_folders)
    base = local_path(work_dir(spark, "stream-unit"))
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    for day in range(1, 5):
        path = f"data/search/2026-01-0{day}/a.json"
        drop(spark, landing, f"p{day}", "price_feed", [snap("LATE", path, 0, day * 1.0), snap("NEVER", path, 1, 5.0)], day * 1_000)
    drop(spark, landing, "r1", "review_feed", [review("R1", "LATE", "data/reviews/2026-01-01/a.json"),
                                               review("R2", "NEVER", "data/reviews/2026-01-01/b.json")], 5_000)
    drop(spark, landing, "d1", "detail_feed", [detail("LATE", "data/attraction_details/2026-01-05/a.json")], 6_000)
    drop(spark, landing, "p5", "price_feed", [snap("LATE", "data/search/2026-01-05/a.json", 0, 9.0)], 7_000)
    return base, incremental.import_incremental(spark, landing, data("sf0.001"), base + "/work", RUN_TS, 1)


def test_batches_write_only_what_they_bring(spark, monkeypatch):
    base, res = imported(spark, 16, monkeypatch)
    commits = res.job.state.commits()
    assert len(commits) == 7
    written = {c["version"]: set(os.listdir(f"{base}/work/state/{c['version']}")) for c in commits}
    assert written[commits[5]["version"]] == {"details", "history", "held_prices", "reviews", "held_reviews", "skips"}
    for c in commits[:4] + commits[6:]:
        assert written[c["version"]] == {"prices", "dates", "history", "held_prices", "skips"}
        paths = spark.read.parquet(f"{base}/work/state/{c['version']}/prices").select("source_path").distinct()
        assert paths.count() == 1


def test_results_do_not_depend_on_when_folders_are_merged(spark, monkeypatch):
    for most_folders in (1, 2, 16):
        _, res = imported(spark, most_folders, monkeypatch)
        history = res.price_history().select("property_id", "total").collect()
        assert sorted(map(tuple, history)) == [("LATE", total) for total in (1.0, 2.0, 3.0, 4.0, 9.0)]
        assert [(r.id, r.property_id) for r in res.reviews().collect()] == [("R1", "LATE")]
        assert {r.property_id for r in res.skips().collect()} == {"NEVER"}
        assert [r.property_id for r in res.held_review_listings().collect()] == ["NEVER"]
        assert res.listings().where("id = 'LATE'").first().usd_price == 9.0


def test_no_table_of_a_batch_waits_for_another(spark, monkeypatch):
    together, write_all = [], incremental.StreamState.write_all
    monkeypatch.setattr(incremental.StreamState, "write_all", lambda self, v, tables: (together.append({v: set(tables)}), write_all(self, v, tables)))
    base, res = imported(spark, 16, monkeypatch)
    assert together == [{c["version"]: set(os.listdir(f"{base}/work/state/{c['version']}"))} for c in res.job.state.commits()]
