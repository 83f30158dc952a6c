"""Store exports: items and bulk documents parse back and keep one item per key."""

import glob
import json

from tripgrid.plans import catalog, exports

from conftest import data


def test_key_value_items(spark):
    items = exports.load_key_value(spark, data("sf0.001")).collect()
    by_table = {}
    for r in items:
        by_table.setdefault(r.table, []).append(r)
    listing = [json.loads(r.item) for r in by_table["rental_property"]]
    built = {r.id: r for r in catalog.build_properties(spark, data("sf0.001")).collect()}
    assert len({tuple(i) for i in listing}) == 1
    for item in listing:
        if own := built.get(item["id"]["S"]):
            assert int(item["uploaded_image_count"]["N"]) == own.uploaded_image_count
            assert [x["S"] for x in item["languages"]["L"]] == own.languages
            assert item["feed_provider_url"].get("S") == own.feed_provider_url
    assert all(len(v) == 1 and next(iter(v)) in ("S", "N", "BOOL", "L", "NULL") for i in listing for v in i.values())
    for name, rows in by_table.items():
        keys = [(r.pk, r.sk) for r in rows]
        assert len(keys) == len(set(keys)), name
    numbers = [v["N"] for i in listing for v in i.values() if "N" in v]
    assert all("E" not in n and not n.endswith(".") for n in numbers)


def test_item_files_are_compressed(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(exports, "work_dir", lambda spark, job: str(tmp_path / job))
    exports.load_key_value(spark, data("sf0.001"))
    files = glob.glob(f"{tmp_path}/key_value/table=*/part-*")
    assert files and all(f.endswith(".json.gz") for f in files)


def test_search_documents(spark):
    docs = exports.load_search_index(spark, data("sf0.001")).collect()
    indexes = {r["index"] for r in docs}
    assert indexes == set(exports.SEARCH_IDS)
    for r in docs:
        action = json.loads(r.action)["index"]
        assert action["_index"] == r["index"]
        assert ("_id" in action) == (exports.SEARCH_IDS[r["index"]] is not None)
        json.loads(r.document)
