"""Table mutations expressed as joins, for stores without MERGE.

Each function returns the new table as a DataFrame; callers write it to a new
location and never over the table being read. Matching is on logical keys, so
a listing that changes country still matches across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.schemas import CATALOG_COLUMNS

# Detail columns a re-imported listing takes from its newest record.
UPSERT_COLUMNS = (
    "booking_id", "property_name", "property_slug", "property_type", "feed", "country_code", "country",
    "city", "display", "zip_code", "location_id", "latitude", "longitude", "images", "activity_categories",
    "property_attributes", "supported_languages", "review_score", "number_of_review",
)

# Values a listing that is new to the catalog starts with (beyond its detail columns).
NEW_LISTING_DEFAULTS = {
    "state": None, "currency": None, "check_in": None, "check_out": None, "usd_price": 0.0,
    "is_active": False, "published": False, "is_deleted": False,
}


def upsert_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matched rows whole and insert the rest (source rows must be unique per key)."""
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def insert_absent(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert source rows whose key is not in the target; never update."""
    new = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def append_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    return target.unionByName(source.select(*target.columns))


def delete_keys(target: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    return target.join(keys.select(*on), list(on), "left_anti")


def upsert_listings(catalog: DataFrame, props: DataFrame, run_ts) -> DataFrame:
    """Merge built listing rows into the catalog.

    Matched ids take every upsert column from the source, NULLs included, and
    `updated_at = run_ts`; new ids take the source values plus defaults;
    catalog-only ids are unchanged.
    """
    ts = F.lit(run_ts).cast("timestamp")
    c = catalog.select(*[F.col(x).alias(f"c_{x}") for x in CATALOG_COLUMNS])
    s = props.select("id", *[F.col(x).alias(f"s_{x}") for x in UPSERT_COLUMNS]).withColumn("_src", F.lit(True))
    j = c.join(s, c["c_id"] == s["id"], "full_outer")
    in_src = F.col("_src").isNotNull()
    in_cat = F.col("c_id").isNotNull()
    cols = []
    for name in CATALOG_COLUMNS:
        stored = F.col(f"c_{name}")
        if name == "id":
            value = F.coalesce(F.col("c_id"), F.col("id"))
        elif name in UPSERT_COLUMNS:
            value = F.when(in_src, F.col(f"s_{name}")).otherwise(stored)
        elif name == "updated_at":
            value = F.when(in_src, ts).otherwise(stored)
        elif name == "created_at":
            value = F.when(in_cat, stored).otherwise(ts)
        elif name in NEW_LISTING_DEFAULTS:
            value = F.when(in_cat, stored).otherwise(F.lit(NEW_LISTING_DEFAULTS[name]))
        else:
            value = stored
        cols.append(value.cast(catalog.schema[name].dataType).alias(name))
    return j.select(*cols)


def changed_columns(target: DataFrame, source: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """What an upsert of ``source`` would change: ``key``, change, changed_columns, and the ``old`` and ``new`` values.

    One row per source row that is new (`inserted`) or differs in one of the columns
    (`changed`). Two NULLs are equal, and values compare in the target's types.
    """
    new = source.select(key, F.struct(*(F.col(c).cast(target.schema[c].dataType).alias(c) for c in columns)).alias("new"))
    both = new.join(target.select(key, F.struct(*columns).alias("old")), key, "left")
    differing = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(columns))))
    inserted = F.col("old").isNull()
    return both.select(key, F.when(inserted, "inserted").otherwise("changed").alias("change"),
                       F.when(inserted, F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"),
                       "old", "new").where("change = 'inserted' OR size(changed_columns) > 0")


def patch_prices(catalog: DataFrame, prices: DataFrame, dates: DataFrame) -> DataFrame:
    """Patch currency/usd_price and the two stay dates of matched listings.

    ``prices`` is (id, currency, usd_price); ``dates`` is (id, check_in, check_out).
    Listings without a row keep stored values; unknown ids add nothing.
    """
    p = prices.select("id", F.col("currency").alias("_p_cur"), F.col("usd_price").alias("_p_usd"),
                      F.lit(True).alias("_p"))
    d = dates.select("id", F.col("check_in").alias("_d_in"), F.col("check_out").alias("_d_out"),
                     F.lit(True).alias("_d"))
    j = catalog.join(p, "id", "left").join(d, "id", "left")
    has_p, has_d = F.col("_p").isNotNull(), F.col("_d").isNotNull()
    return (j.withColumn("currency", F.when(has_p, F.col("_p_cur")).otherwise(F.col("currency")))
            .withColumn("usd_price", F.when(has_p, F.col("_p_usd")).otherwise(F.col("usd_price")))
            .withColumn("check_in", F.when(has_d, F.col("_d_in")).otherwise(F.col("check_in")))
            .withColumn("check_out", F.when(has_d, F.col("_d_out")).otherwise(F.col("check_out")))
            .drop("_p_cur", "_p_usd", "_p", "_d_in", "_d_out", "_d"))


def patch_scores(catalog: DataFrame, scores: DataFrame) -> DataFrame:
    """Attach `review_scores` (JSON text) to every catalog row; NULL without a score row."""
    return catalog.join(scores.select("id", "review_scores"), "id", "left")
