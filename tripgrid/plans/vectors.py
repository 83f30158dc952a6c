"""Vector jobs: embed listings, keep the vector collection in sync with the
catalog, answer similarity searches and detect near-duplicate listings.

The collection is a Parquet table of points (point_id, property_id, vector,
payload). Upserts and deletes produce a new version of the table in a new
folder; the folder being read is never overwritten.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.functions.ids import uuid5
from tripgrid.operators import details, duplicates, mutations, publish, vectors, versions
from tripgrid.session import materialize, table_dir, work_dir
from tripgrid.sources.tables import Tables

DEFAULT_RUN_TS = datetime(2026, 5, 1, tzinfo=timezone.utc)
DEFAULT_ENCODER = vectors.HashingEncoder()
DEFAULT_QUERY_TEXT = "boat tour in the harbour at sunset"
COLLECTION_META = {"distance": "cosine", "dimensions": vectors.DIMENSIONS}


def point_ids(spark: SparkSession, root: str) -> DataFrame:
    return vectors.point_ids(Tables(spark, root).listing_catalog)


def embedding_texts(spark: SparkSession, root: str) -> DataFrame:
    return vectors.embedding_texts(Tables(spark, root).listing_catalog)


def embed_listings(spark: SparkSession, root: str, encoder=DEFAULT_ENCODER) -> DataFrame:
    return vectors.embed(vectors.embedding_texts(Tables(spark, root).listing_catalog), encoder)


def vector_payloads(spark: SparkSession, root: str) -> DataFrame:
    return vectors.vector_payloads(Tables(spark, root).listing_catalog)


def create_collection(spark: SparkSession, path: str) -> None:
    """Create an empty collection (with its distance metric) unless one exists."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        return
    spark.createDataFrame([], "point_id string, property_id string, vector array<float>, payload string") \
        .write.parquet(f"{path}/points")
    spark.createDataFrame([(COLLECTION_META["distance"], COLLECTION_META["dimensions"])],
                          "distance string, dimensions int").write.json(f"{path}/meta")


def import_vectors(spark: SparkSession, root: str, encoder=DEFAULT_ENCODER, collection: str | None = None) -> DataFrame:
    """Embed every listing's newest record and upsert one point per listing.

    ``collection`` is the folder of an earlier version; its other points are
    kept. Without one, the collection starts empty.
    """
    t = Tables(spark, root)
    newest = versions.newest_details(t.detail_feed, versions.PROPERTY_FIELDS)
    texts = vectors.record_texts(newest, t.location_names)
    embedded = vectors.embed(texts, encoder).withColumn("point_id", uuid5(F.col("property_id")))
    props = details.build_properties(newest, t.location_names, t.country_names)
    payloads = props.select(F.col("id").alias("property_id"), vectors.json_safe_payload(props).alias("payload"))
    points = embedded.join(payloads, "property_id", "left").select("point_id", "property_id", "vector", "payload")
    base = work_dir(spark, "vectors")
    if collection is None:
        collection = f"{base}/v0"
        create_collection(spark, collection)
    current = spark.read.parquet(f"{collection}/points")
    merged = mutations.upsert_rows(current, points, ["point_id"])
    merged.write.parquet(f"{base}/v1/points")
    out = spark.read.parquet(f"{base}/v1/points").join(texts, "property_id")
    return out.select("point_id", "property_id", "text", "vector")


def sync_plan(catalog: DataFrame, stored: DataFrame) -> DataFrame:
    """(property_id, point_id, action) comparing catalog ids with stored point ids."""
    cat = catalog.select(F.col("id").alias("property_id")).withColumn("_c", F.lit(True))
    pts = stored.where(F.col("property_id").isNotNull()).select("property_id").distinct() \
                .withColumn("_s", F.lit(True))
    j = cat.join(pts, "property_id", "full_outer")
    action = F.when(F.col("_c").isNotNull() & F.col("_s").isNull(), F.lit("added")) \
              .when(F.col("_c").isNotNull(), F.lit("kept")).otherwise(F.lit("removed"))
    return j.select("property_id", uuid5(F.col("property_id")).alias("point_id"), action.alias("action"))


def run_sync(spark: SparkSession, catalog: DataFrame, stored: DataFrame, out_path: str,
             encoder=DEFAULT_ENCODER) -> DataFrame:
    """Write the synced collection to ``out_path``; return the sync plan.

    New points carry the listing's payload. The numbers of points by action are
    written beside the collection, to ``out_path`` + ``_counts``.
    """
    plan = materialize(sync_plan(catalog, stored), "sync-plan")
    added = plan.where(F.col("action") == "added").select("property_id")
    new = catalog.join(added.withColumnRenamed("property_id", "id"), "id", "left_semi")
    new_points = vectors.embed(vectors.embedding_texts(new), encoder).join(vectors.vector_payloads(new), "id").select(
        "point_id", F.col("id").alias("property_id"), "vector", "payload")
    removed = plan.where(F.col("action") == "removed").select("property_id")
    point_id = F.col("point_id") if "point_id" in stored.columns else uuid5(F.col("property_id"))
    payload = F.col("payload") if "payload" in stored.columns else F.lit(None).cast("string")
    stored_pts = stored.select(point_id.alias("point_id"), "property_id", "vector", payload.alias("payload"))
    # Points without a listing id never match a removed id, so they stay untouched.
    kept = mutations.delete_keys(stored_pts, removed, ["property_id"])
    kept.unionByName(new_points).write.parquet(out_path)
    plan.groupBy("action").count().write.parquet(f"{out_path}_counts")
    return plan


def sync_vectors(spark: SparkSession, root: str, encoder=DEFAULT_ENCODER) -> DataFrame:
    t = Tables(spark, root)
    out = work_dir(spark, "vector_sync") + "/points"
    return run_sync(spark, t.listing_catalog, t.listing_vectors, out, encoder)


def sync_changed(catalog: DataFrame, points: DataFrame, out_path: str, run_ts, encoder) -> DataFrame:
    """Write the collection as the catalog now wants it to ``out_path``; return property_id, action, text and vector.

    ``points`` hold the listing fields that their vectors were made from. Only listings
    whose text is new or differs are embedded; they get the current fields and payload.
    Other points stay as they are, those of removed listings go. The numbers of points by
    action are written beside the collection, to ``out_path`` + ``_counts``.
    """
    new = vectors.embedding_texts(catalog).select(F.col("id").alias("property_id"), "text", F.lit(True).alias("listed"))
    old = vectors.embedding_texts(points.withColumnRenamed("property_id", "id")).select(
        F.col("id").alias("property_id"), F.col("text").alias("old_text"), F.lit(True).alias("stored"))
    action = F.when(F.col("listed").isNull(), "removed").when(F.col("stored").isNull(), "added") \
              .when(F.col("text") == F.col("old_text"), "kept").otherwise("updated")
    plan = materialize(new.join(old, "property_id", "full_outer").select("property_id", action.alias("action"), "text"), "sync_plan")
    changed = materialize(vectors.embed(plan.where("action IN ('added', 'updated')"), encoder), "embedded")
    kept = points.join(plan.where("action = 'kept'"), "property_id").select(*plan.columns, *(c for c in points.columns if c not in plan.columns))

    fields = catalog.withColumnRenamed("id", "property_id").join(
        vectors.vector_payloads(catalog).select(F.col("id").alias("property_id"), "payload"), "property_id")
    fresh = fields.join(changed.select("property_id", "vector"), "property_id").withColumn("synced_at", F.lit(run_ts).cast("timestamp"))
    names = [*(c for c in points.columns if c != "payload"), "payload"]
    stored = kept if "payload" in points.columns else kept.withColumn("payload", F.lit(None).cast("string"))
    stored.select(*names).unionByName(fresh.select(*names)).write.parquet(out_path)
    plan.groupBy("action").count().write.parquet(f"{out_path}_counts")
    removed = plan.where("action = 'removed'").withColumn("vector", F.lit(None).cast("array<float>"))
    return kept.select(*changed.columns).unionByName(changed).unionByName(removed)


def vector_sync_changed(spark: SparkSession, root: str, encoder=vectors.WordCountEncoder(), run_ts=DEFAULT_RUN_TS) -> DataFrame:
    t = Tables(spark, root)
    return sync_changed(t.listing_catalog, t.synced_points, work_dir(spark, "vector_sync") + "/points", run_ts, encoder)


def first_stored_id(points: DataFrame) -> str | None:
    """The smallest listing id with a stored point (the default search subject)."""
    row = points.where(F.col("property_id").isNotNull()).agg(F.min("property_id")).first()
    return row[0] if row else None


def search_by_id(spark: SparkSession, root: str, listing_id: str | None = None, k: int = 5) -> DataFrame:
    """Top-k stored listings most similar to one listing's vector.

    Without ``listing_id`` the smallest stored listing id is searched.
    """
    pts = Tables(spark, root).listing_vectors
    if listing_id is None:
        listing_id = first_stored_id(pts)
    q = vectors.stored_vector(pts, listing_id)
    if q is None:
        return spark.createDataFrame([], "rank int, property_id string, score double")
    return vectors.top_k(pts, q, k, exclude_id=listing_id)


def search_by_text(spark: SparkSession, root: str, query: str = DEFAULT_QUERY_TEXT, k: int = 5,
                   encoder=DEFAULT_ENCODER) -> DataFrame:
    pts = Tables(spark, root).listing_vectors
    q = [float(x) for x in encoder.encode([query])[0]]
    return vectors.top_k(pts, q, k)


def search_similar(spark: SparkSession, root: str, listing_id: str | None = None,
                   query: str | None = DEFAULT_QUERY_TEXT, k: int = 5, encoder=DEFAULT_ENCODER) -> DataFrame:
    """Search by listing id when one is given, else by text; neither is an error."""
    if listing_id is not None:
        return search_by_id(spark, root, listing_id, k)
    if query is None:
        raise ValueError("a similarity search needs a listing id or a query text")
    return search_by_text(spark, root, query, k, encoder)


def run_duplicate_detection(points: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Recompute the whole duplicate pair table, its groups and the numbers of both.

    Each of the three tables under ``out_dir`` (``pairs``, ``groups``, ``counts``) is
    replaced in one step; `publish.current_table` reads it.
    """
    pairs = publish.replace_table(duplicates.similar_pairs(points), f"{out_dir}/pairs")
    groups = publish.replace_table(duplicates.duplicate_groups(pairs), f"{out_dir}/groups")
    counts = pairs.agg(F.count(F.lit(1)).alias("value")).select(F.lit("pairs").alias("metric"), "value") \
        .unionByName(groups.agg(F.countDistinct("group_id").alias("value")).select(F.lit("groups").alias("metric"), "value"))
    return {"pairs": pairs, "groups": groups, "counts": publish.replace_table(counts, f"{out_dir}/counts")}


def detect_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return run_duplicate_detection(Tables(spark, root).listing_vectors, table_dir(spark, "duplicates", root))["pairs"]


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    return run_duplicate_detection(Tables(spark, root).listing_vectors, table_dir(spark, "duplicates", root))["groups"]


def link_duplicate_listings(spark: SparkSession, root: str) -> DataFrame:
    """Which listing to keep in place of each duplicate in the catalog."""
    return duplicates.main_listings(duplicate_groups(spark, root), Tables(spark, root).listing_catalog)


def approx_duplicate_pairs(spark: SparkSession, root: str) -> DataFrame:
    return duplicates.approx_pairs(Tables(spark, root).listing_vectors)


def duplicates_of_listing(spark: SparkSession, root: str, listing_id: str | None = None) -> DataFrame:
    """A listing's duplicates in the stored pair table, which is only computed where there is none yet.

    Without ``listing_id``, those of the smallest id that has any.
    """
    pairs = publish.current_table(spark, table_dir(spark, "duplicates", root) + "/pairs")
    if pairs is None:
        pairs = detect_duplicates(spark, root)
    if listing_id is None:
        listing_id = pairs.agg(F.min("property_id")).first()[0]
    return pairs.where(F.col("property_id") == F.lit(listing_id)).select("duplicate_id", "score")


# Expected-result SQL (DuckDB): brute-force cosine over every pair of stored points.
SEARCH_BY_ID_SQL = """
with pts as (select property_id, cast(vector as double[]) v from listing_vectors where property_id is not null),
q as (select v from pts where property_id = (select min(property_id) from pts) limit 1)
select cast(row_number() over (order by score desc, property_id) as integer) rank, property_id, score from (
  select p.property_id, list_cosine_similarity(p.v, q.v) score from pts p, q
  where p.property_id <> (select min(property_id) from pts)
  order by score desc, property_id limit 5)
"""

DETECT_DUPLICATES_SQL = """
with pts as (select property_id, cast(vector as double[]) v, row_number() over () k
             from listing_vectors where property_id is not null),
s as (select a.k pk, b.k qk, a.property_id, b.property_id duplicate_id, list_cosine_similarity(a.v, b.v) score
      from pts a join pts b on list_cosine_similarity(a.v, b.v) >= 0.95),
r as (select *, row_number() over (partition by pk order by score desc, duplicate_id, qk) rn from s)
select property_id, duplicate_id, round(score, 6) score from r where rn <= 500 and pk <> qk and score >= 0.95
"""
