"""Vector search, duplicates and sync against brute force; listings here are made up."""


import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tripgrid.operators import duplicates, vectors
from tripgrid.plans import vectors as vector_jobs
from tripgrid.schemas import CATALOG
from tripgrid.session import local_path, work_dir
from tripgrid.sources.tables import Tables

from conftest import data


def stored(spark, sf="sf0.01"):
    return Tables(spark, data(sf)).listing_vectors


def brute_pairs(rows, threshold=0.95, limit=500):
    ids = [r.property_id for r in rows]
    mat = np.array([r.vector for r in rows], dtype=np.float64)
    mat /= np.linalg.norm(mat, axis=1, keepdims=True)
    sims = mat @ mat.T
    out = {}
    for i in range(len(ids)):
        order = sorted(range(len(ids)), key=lambda j: (-sims[i, j], ids[j]))[:limit]
        for j in order:
            if j != i and sims[i, j] >= threshold:
                out[(ids[i], ids[j])] = round(float(sims[i, j]), 6)
    return out


def test_exact_pairs_match_brute_force(spark):
    vec = stored(spark)
    rows = vec.where(F.col("property_id").isNotNull()).collect()
    want = brute_pairs(rows)
    for tile in (2048, 37):
        got = {(r.property_id, r.duplicate_id): r.score
               for r in duplicates.similar_pairs(vec, tile_size=tile).collect()}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - want[k]) <= 1e-6 for k in want)
    assert want


def test_limit_counts_self(spark):
    rows = [("A", [1.0, 0.0]), ("B", [1.0, 0.01]), ("C", [1.0, 0.03])]
    df = spark.createDataFrame(rows, "property_id string, vector array<float>")
    got = duplicates.similar_pairs(df, limit=2).collect()
    assert sorted((r.property_id, r.duplicate_id) for r in got) == [("A", "B"), ("B", "A"), ("C", "B")]


def test_approximate_pairs_are_exact_and_recall(spark):
    vec = stored(spark, "sf0.1")
    exact = {(r.property_id, r.duplicate_id): r.score for r in duplicates.similar_pairs(vec).collect()}
    approx = {(r.property_id, r.duplicate_id): r.score for r in duplicates.approx_pairs(vec).collect()}
    assert set(approx) <= set(exact)
    assert all(abs(approx[k] - exact[k]) <= 1e-6 for k in approx)
    assert len(approx) >= 0.95 * len(exact)
    listings = {p for p, _ in exact}
    assert len({p for p, _ in approx}) >= 0.95 * len(listings)


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    edges = [("A", "B"), ("B", "C"), ("E", "D"), ("X", "Y"), ("Y", "Z"), ("Z", "W"), ("W", "V"), ("V", "U")]
    df = spark.createDataFrame(edges, "property_id string, duplicate_id string")
    got = {r.property_id: (r.group_id, r.group_size) for r in duplicates.duplicate_groups(df).collect()}
    want = union_find(edges)
    assert {k: v[0] for k, v in got.items()} == want
    assert got["A"] == ("A", 3) and got["U"] == ("U", 6)


def test_search_by_id_brute_force(spark):
    vec = stored(spark)
    rows = vec.where(F.col("property_id").isNotNull()).collect()
    target = min(r.property_id for r in rows)
    q = np.array(next(r.vector for r in rows if r.property_id == target), dtype=np.float64)
    scored = []
    for r in rows:
        if r.property_id != target:
            v = np.array(r.vector, dtype=np.float64)
            scored.append((-(v @ q) / (np.linalg.norm(v) * np.linalg.norm(q)), r.property_id))
    want = [pid for _, pid in sorted(scored)[:5]]
    got = [r.property_id for r in vector_jobs.search_by_id(spark, data("sf0.01")).orderBy("rank").collect()]
    assert got == want
    assert vector_jobs.search_by_id(spark, data("sf0.01"), "no-such-listing").count() == 0


def test_embedding_is_deterministic(spark):
    texts = [(f"t{i}", "Harbour boat tour. located in Oslo, no" if i % 2 else "") for i in range(40)]
    df = spark.createDataFrame(texts, "id string, text string")
    a = {r.id: r.vector for r in vectors.embed(df.repartition(5), vector_jobs.DEFAULT_ENCODER).collect()}
    b = {r.id: r.vector for r in vectors.embed(df.coalesce(1), vector_jobs.DEFAULT_ENCODER, batch_size=7).collect()}
    assert a == b and all(len(v) == 384 and np.isfinite(v).all() for v in a.values())


def test_sync_adds_removes_and_settles(spark):
    base = {c: None for c in CATALOG.fieldNames()}
    cat = spark.createDataFrame([tuple({**base, "id": i, "property_name": n}[c] for c in CATALOG.fieldNames())
                                 for i, n in [("A", "changed name"), ("B", "b")]], CATALOG)
    store = spark.createDataFrame([("A", [0.1] * 384), ("C", [0.2] * 384), (None, [0.3] * 384)],
                                  "property_id string, vector array<float>")
    out = local_path(work_dir(spark, "sync-test"))
    plan = {r.property_id: r.action for r in vector_jobs.run_sync(spark, cat, store, out + "/v1").collect()}
    assert plan == {"A": "kept", "B": "added", "C": "removed"}
    synced = spark.read.parquet(out + "/v1")
    assert synced.where(F.col("property_id") == "A").first().vector[0] == np.float32(0.1)
    assert synced.where(F.col("property_id").isNull()).count() == 1
    again = {r.action for r in vector_jobs.run_sync(spark, cat, synced, out + "/v2").collect()}
    assert again == {"kept"}


def test_zero_vectors_have_no_score(spark):
    points = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 0.0]), ("c", [1.0, 1.0])], "property_id string, vector array<float>")
    assert [r.property_id for r in vectors.top_k(points, [1.0, 0.0], 5).collect()] == ["a", "c"]
    assert vectors.top_k(points, [0.0, 0.0], 5).count() == 0


def test_import_keeps_earlier_points(spark):
    earlier = work_dir(spark, "earlier")
    spark.createDataFrame([("p0", "old", [1.0], "{}")], "point_id string, property_id string, vector array<float>, payload string").write.parquet(f"{earlier}/points")
    vector_jobs.import_vectors(spark, data("sf0.001"), collection=earlier)
    merged = spark.read.parquet(work_dir(spark, "x").rsplit("/", 1)[0] + "/vectors-*/v1/points")
    assert merged.where("property_id = 'old'").count() == 1


def test_sync_embeds_only_changed_texts(spark):
    t = Tables(spark, data("sf0.01"))
    encoder, out = vectors.WordCountEncoder(), work_dir(spark, "sync-test") + "/points"
    stored = {r.property_id: r for r in t.synced_points.collect()}
    got = {r.property_id: r for r in vector_jobs.sync_changed(t.listing_catalog, t.synced_points, out, vector_jobs.DEFAULT_RUN_TS, encoder).collect()}
    assert {r.action for r in got.values()} == {"added", "updated", "kept", "removed"}
    assert set(got) == set(stored) | {r.id for r in t.listing_catalog.select("id").collect()}
    for id_, r in got.items():
        if r.action == "removed":
            assert r.text is None and r.vector is None
        else:
            assert np.allclose(r.vector, encoder.encode([r.text])[0], atol=1e-6)
        assert r.action != "kept" or r.vector == stored[id_].vector
    points = spark.read.parquet(out)
    assert {(r.payload is None) == (got[r.property_id].action == "kept") for r in points.collect()} == {True}
    again = vector_jobs.sync_changed(t.listing_catalog, points, out + "2", vector_jobs.DEFAULT_RUN_TS, encoder)
    assert {r.action for r in again.collect()} == {"kept"} and again.count() == points.count() == t.listing_catalog.count()


def test_main_listing_of_duplicates(spark):
    groups = spark.createDataFrame([(i, g) for g, ids in (("a", "abcd"), ("e", "ef"), ("g", "gh"), ("i", "ij")) for i in ids], "property_id string, group_id string")
    listings = [("a", 1, None), ("b", 9, True), ("c", 5, False), ("d", 5, False), ("e", 1, True), ("f", 1, False), ("g", None, False), ("h", 0, None), ("i", 3, False)]
    catalog = spark.createDataFrame(listings, "id string, number_of_review int, is_deleted boolean")
    got = {tuple(r) for r in duplicates.main_listings(groups, catalog).collect()}
    assert got == {("a", "c", 3), ("c", None, 3), ("d", "c", 3), ("g", "h", 2), ("h", None, 2)}


def test_equal_vectors_give_each_tile_pair_its_best_matches_only(spark):
    """Made-up listings: many share one vector."""
    rows = [(f"PR{i:04d}", [1.0, 0.0]) for i in range(120)] + [("PR9000", [0.0, 1.0]), ("PR9001", [0.1, 1.0])]
    points = spark.createDataFrame(rows, "property_id string, vector array<float>")
    want = brute_pairs(points.collect(), limit=10)
    for tile in (2048, 25):
        tiled = duplicates.tiled_pairs(duplicates.keyed_points(points), None, 0.95, tile, 10)
        tiles = -(-len(rows) // tile)
        assert tiled.groupBy("p_key").count().agg(F.max("count")).first()[0] <= 10 * tiles
        got = {(r.property_id, r.duplicate_id): r.score for r in duplicates.similar_pairs(points, limit=10, tile_size=tile).collect()}
        assert got == want


def test_stored_duplicates_are_replaced_and_looked_up(spark, tmp_path):
    """Made-up listings."""
    def points(*near):
        rows = [("a", [1.0, 0.0, 0.0]), ("b", [0.0, 1.0, 0.0]), ("c", [0.0, 0.0, 1.0]), *((i, [0.01, 1.0, 0.0]) for i in near)]
        spark.createDataFrame(rows, "property_id string, vector array<float>").write.mode("overwrite").parquet(f"{tmp_path}/listing_vectors.parquet")

    def found(listing_id=None):
        return sorted(r.duplicate_id for r in vector_jobs.duplicates_of_listing(spark, str(tmp_path), listing_id).collect())

    points("d")
    assert found() == ["d"] and found("d") == ["b"] and found("a") == found("unknown") == []
    before = vector_jobs.detect_duplicates(spark, str(tmp_path))
    points("d", "e")
    assert found("b") == ["d"]  # the stored pairs, until they are computed anew
    vector_jobs.detect_duplicates(spark, str(tmp_path))
    assert found("b") == ["d", "e"]
    assert before.count() == 2


def shuffled_rows(df):
    """How many rows the exchanges of a query write, by the metrics of its executed plan."""
    rows = df._jdf.queryExecution()
    rows.toRdd().count()

    def below(plan):
        kind = plan.getClass().getSimpleName()
        inner = {"AdaptiveSparkPlanExec": "executedPlan", "ShuffleQueryStageExec": "plan", "BroadcastQueryStageExec": "plan"}.get(kind)
        own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
        children = [getattr(plan, inner)()] if inner else [plan.children().apply(i) for i in range(plan.children().size())]
        return own + sum(map(below, children))

    return below(rows.executedPlan())


def test_pair_search_sends_points_to_few_places(spark):
    """Made-up listings, without any duplicates."""
    rng = np.random.default_rng(1)
    rows = [(f"PR{i:04d}", [float(x) for x in rng.standard_normal(64)]) for i in range(600)]
    points = spark.createDataFrame(rows, "property_id string, vector array<float>")
    assert shuffled_rows(duplicates.similar_pairs(points, tile_size=20)) <= 2 * len(rows)
    # Two bits a table put hundreds of points into each bucket.
    assert shuffled_rows(duplicates.approx_pairs(points, tables=4, bits=2)) <= 2 * 4 * len(rows)


def test_vectors_leave_a_task_in_small_parts():
    asked = []

    class Encoder:
        def encode(self, texts):
            asked.append(texts)
            return np.full((len(texts), 2), len(asked), dtype=np.float32)

    parts = vectors.encoded(pd.Series(["a", None, "b", "c", "d"]), Encoder(), 2)
    assert len(next(parts)) == 2 and asked == [["a", ""]]
    assert [len(p) for p in parts] == [2, 1]
