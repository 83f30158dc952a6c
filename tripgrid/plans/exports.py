"""Export jobs: the imported tables as search-index bulk documents and as
key-value store items, written as text files under a new run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.operators import children, details, exports, mutations, versions
from tripgrid.plans.catalog import DEFAULT_RUN_TS
from tripgrid.session import materialize, work_dir
from tripgrid.sources.tables import Tables


def export_tables(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> dict[str, DataFrame]:
    """The imported tables to export: listings with refreshed prices, localized
    rows, images, both review layouts, price snapshots and skips."""
    t = Tables(spark, root)
    newest = versions.newest_details(t.detail_feed, versions.PROPERTY_FIELDS)
    props = details.build_properties(newest, t.location_names, t.country_names)
    merged = materialize(mutations.upsert_listings(t.listing_catalog, props, run_ts), "export-listings")
    known = merged.select("id", "country_code")
    listings = mutations.patch_prices(merged, *children.latest_price_and_dates(t.price_feed, known))
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    point = F.when(both, F.concat(F.lit("POINT("), F.col("longitude").cast("string"), F.lit(" "),
                                  F.col("latitude").cast("string"), F.lit(")")))
    # Details that the stored catalog has no column for; NULL for listings without a delivered record.
    built = props.select("id", "languages", "uploaded_image_count", "review_score_general", "feed_provider_url")
    listings = listings.withColumn("latlon", point).join(built, "id", "left")
    return {
        "rental_property": listings,
        "rental_property_localize": details.build_localized(t.detail_feed, t.location_names),
        "property_image_meta": details.build_images(t.detail_feed, t.location_names),
        "property_reviews": children.build_reviews(t.review_feed, known),
        "property_guest_reviews": children.build_guest_reviews(t.guest_review_feed, known),
        "price_history": children.build_price_history(t.price_feed, known, run_ts),
        "skip_properties": children.build_skips(t.review_feed, t.price_feed, known),
    }


# Document ids per index; tables without one are appended without an `_id`.
SEARCH_IDS = {
    "rental_property": ["id"], "rental_property_localize": None, "property_image_meta": None,
    "property_reviews": ["id", "country_code"], "property_guest_reviews": ["id"], "price_history": None,
    "skip_properties": ["property_id"],
}

# (partition key, sort key columns) per key-value table.
KV_KEYS = {
    "rental_property": ("id", None),
    "rental_property_localize": ("property_id", ["language", "country_code"]),
    "property_image_meta": ("property_id", ["url"]),
    "property_reviews": ("id", ["country_code"]),
    "property_guest_reviews": ("id", None),
    "price_history": ("property_id", ["created_at", "source_path", "source_pos"]),
    "skip_properties": ("property_id", None),
}


def load_search_index(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Write bulk-load files (action line, then document line) per index."""
    tables = export_tables(spark, root, run_ts)
    docs = None
    for name, df in tables.items():
        part = exports.search_documents(df, name, SEARCH_IDS[name])
        docs = part if docs is None else docs.unionByName(part)
    docs = materialize(docs, "search-docs")
    out = work_dir(spark, "search_index")
    docs.select("index", F.concat_ws("\n", "action", "document").alias("value")) \
        .write.partitionBy("index").text(out)
    return docs


def load_key_value(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Write one set of gzipped JSON-lines item files per key-value table; one item per key."""
    tables = export_tables(spark, root, run_ts)
    items = None
    for name, df in tables.items():
        pk, sk = KV_KEYS[name]
        part = exports.kv_items(df, name, pk, sk)
        items = part if items is None else items.unionByName(part)
    out = work_dir(spark, "key_value")
    items.write.partitionBy("table").json(out, compression="gzip")
    return spark.read.schema(items.schema).json(out).select(*items.columns)
