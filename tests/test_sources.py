"""Folder readers: files written from the stored tables read back to the same rows."""

import json
import os

from tripgrid.session import local_path, work_dir
from tripgrid.sources import lookups
from tripgrid.sources.tables import Tables

from conftest import data


def write_json(path, value):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(value, fh)


def test_lookup_files_round_trip(spark):
    t = Tables(spark, data("sf0.01"))
    root = local_path(work_dir(spark, "lookups-test"))
    files = {}
    for r in t.location_names.orderBy("country_code", "kind", "source_pos").collect():
        files.setdefault((r.country_code, r.kind), []).append({f"{r.kind}_code": r.code, r.kind: r.name})
    for (cc, kind), entries in files.items():
        write_json(os.path.join(root, "location_mapping", cc, f"{kind}.json"), entries)
    got = lookups.read_location_names(spark, root)
    rank = "row_number() over (partition by country_code, kind order by source_pos) - 1"
    want = t.location_names.selectExpr("country_code", "kind", "code", "name", f"{rank} as source_pos")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)

    countries = t.country_names.orderBy("source_pos").collect()
    write_json(os.path.join(root, "location_mapping", "country.json"),
               [{"country_code": r.country_code, "country": r.country} for r in countries])
    got = [(r.country_code, r.country) for r in lookups.read_country_names(spark, root).orderBy("source_pos").collect()]
    assert got == [(r.country_code, r.country) for r in countries]

    dims = t.market_dims.collect()
    write_json(os.path.join(root, "country_map.json"), [{"Code": r.code, "Name": r.name} for r in dims])
    write_json(os.path.join(root, "tier_region_continent_map.json"),
               {r.code: {"continent_code": r.continent_code, "tier_dest": r.tier_dest, "region": r.region}
                for r in dims})
    got = sorted(map(tuple, lookups.read_market_dims(spark, root).collect()), key=repr)
    assert got == sorted(map(tuple, t.market_dims.select(
        "code", "name", "continent_code", "tier_dest", "region").collect()), key=repr)

    ladder = [r.score for r in t.score_ladder.orderBy("source_pos").collect()]
    write_json(os.path.join(root, "price_score_percentiles.json"), {"percentiles": ladder})
    assert [r.score for r in lookups.read_score_ladder(spark, root).orderBy("source_pos").collect()] == ladder
    assert lookups.read_country_names(spark, os.path.join(root, "missing")).count() == 0
