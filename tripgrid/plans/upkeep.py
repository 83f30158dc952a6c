"""Upkeep of the stored tables: the price ladder, removed listings and the listings' history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.operators import history, mutations
from tripgrid.operators.sharding import number_lines
from tripgrid.plans import catalog
from tripgrid.session import materialize, work_dir
from tripgrid.sources.tables import Tables


def price_percentiles(listings: DataFrame) -> DataFrame:
    """(percentile, score): the price at each hundredth of all priced listings in order of price."""
    prices = number_lines(listings.where("usd_price > 0").select("id", "usd_price"), [], ["usd_price", "id"])
    total = prices.count()
    # Whole numbers only, since a share like 0.07 times 100 is a little more than 7.
    wanted = listings.sparkSession.range(1, 101).select(
        F.col("id").cast("int").alias("percentile"), F.expr(f"(id * {total} + 99) div 100").alias("line_no"))
    return prices.join(F.broadcast(wanted), "line_no").select("percentile", F.col("usd_price").alias("score"))


def build_score_ladder(spark: SparkSession, root: str) -> DataFrame:
    """Write the ladder that the ad feeds score prices with, from the catalog's own prices, and return it."""
    ladder = materialize(price_percentiles(Tables(spark, root).listing_catalog), "percentiles")
    ladder.select("score", (F.col("percentile") - 1).cast("long").alias("source_pos")) \
          .write.parquet(work_dir(spark, "score_ladder") + "/score_ladder.parquet")
    return ladder


def purge(tables: dict[str, tuple[DataFrame, str]], ids: DataFrame, out_dir: str) -> DataFrame:
    """Write each table without the rows of ``ids`` (one column, id) and return how many rows of each id it had.

    ``tables`` holds, by the name of the count, a table and its column of listing ids.
    Rows without a listing id stay.
    """
    removed = [ids]
    for name, (table, key) in tables.items():
        mutations.delete_keys(table, ids.withColumnRenamed("id", key), [key]).write.parquet(f"{out_dir}/{name}")
        removed.append(table.select(F.col(key).alias("id")).join(ids, "id", "left_semi").groupBy("id").agg(F.count("*").alias(name)))
    return reduce(lambda x, y: x.join(y, "id", "left"), removed).na.fill(0, list(tables))


def purge_deleted_listings(spark: SparkSession, root: str) -> DataFrame:
    """Remove the listings marked as deleted, with all that belongs to them, from every stored table."""
    t, out = Tables(spark, root), work_dir(spark, "purge")
    ids = materialize(t.listing_catalog.where("is_deleted").select("id"), "deleted_ids")
    children = {"localized_rows": catalog.build_localized, "image_rows": catalog.build_images, "review_rows": catalog.build_reviews,
                "guest_review_rows": catalog.build_guest_reviews, "price_rows": catalog.build_price_history}
    tables = {name: (materialize(build(spark, root), name), "property_id") for name, build in children.items()}
    counts = purge(tables | {"vector_points": (t.listing_vectors, "property_id")}, ids, out)
    mutations.delete_keys(t.listing_catalog, ids, ["id"]).write.parquet(f"{out}/listing_catalog")
    return counts


def listing_history(spark: SparkSession, root: str) -> DataFrame:
    """Write every state that the detail drops gave each listing, and return the main columns."""
    t = Tables(spark, root)
    states = materialize(history.listing_states(t.detail_feed, t.location_names, t.country_names), "listing_history")
    return states.select("id", "state", "from_path", "from_pos", "until_path", "until_pos", "versions", "changed_columns",
                         "property_name", "country_code", "city", "review_score")


# Expected-result SQL (DuckDB, with the tables as views under their names).
SCORE_LADDER_SQL = """
with prices as (select usd_price, row_number() over (order by usd_price) k, count(*) over () n from listing_catalog where usd_price > 0)
select cast(p as integer) percentile, usd_price score from range(1, 101) t(p) join prices on k = (p * n + 99) // 100
"""
