"""Quick inspection queries over the stored catalog and its partitioned export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripgrid.operators import details
from tripgrid.plans.catalog import RESOLVE_COUNTRY_NAMES_SQL, RESOLVE_LOCATION_NAMES_SQL
from tripgrid.schemas import CATALOG
from tripgrid.session import work_dir
from tripgrid.sources.tables import Tables


def listings_in_country(spark: SparkSession, root: str, country: str = "fr") -> DataFrame:
    cat = Tables(spark, root).listing_catalog
    return cat.where(F.col("country_code") == F.lit(country.lower())) \
              .select("id", "property_name", "city", "updated_at")


def listings_per_country(spark: SparkSession, root: str) -> DataFrame:
    cat = Tables(spark, root).listing_catalog
    return cat.groupBy("country_code").agg(F.count(F.lit(1)).alias("listings")) \
              .orderBy(F.desc("listings"), F.asc("country_code"))


def top_categories(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The n most frequent category values; the counting is a distributed
    aggregate, and only the (small) per-value counts are ranked."""
    cat = Tables(spark, root).listing_catalog
    values = cat.select(F.explode("activity_categories").alias("category")).where(F.col("category").isNotNull())
    counts = values.groupBy("category").agg(F.count(F.lit(1)).alias("listings"))
    top = counts.orderBy(F.desc("listings"), F.asc("category")).limit(n)
    w = Window.orderBy(F.desc("listings"), F.asc("category"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def location_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Listings, prices and categories per location, and per country as location `all`."""
    t = Tables(spark, root)
    places = F.array_compact(F.array(F.lit("all"), "location_id"))
    # One row without a category stands for the listing itself.
    categories = F.concat(F.array(F.lit(None).cast("string")), F.array_compact(F.array_distinct(F.coalesce("activity_categories", F.array()))))
    rows = t.listing_catalog.select("country_code", "usd_price", F.explode(places).alias("location_id"), categories.alias("categories")) \
                            .select("*", F.explode("categories").alias("key"))
    priced = F.when(F.col("usd_price") > 0, F.col("usd_price"))
    counts = rows.groupBy("country_code", "location_id", "key").agg(
        F.count("*").alias("n"), F.avg(priced).alias("price"), F.count_if(priced < 200).alias("cheap"))
    whole = F.col("key").isNull()
    found = counts.groupBy("country_code", "location_id").agg(
        F.max(F.when(whole, F.col("n"))).alias("property_count"), F.max(F.when(whole, F.col("price"))).alias("average_price"),
        F.max(F.when(whole, F.col("cheap"))).alias("usd_price_under_200"),
        F.sort_array(F.collect_list(F.when(~whole, F.struct((-F.col("n")).alias("less"), "key")))).alias("ranked"))
    locations = details.resolve_location_names(t.location_names).select("country_code", F.col("code_text").alias("location_id"), "name")
    countries = details.resolve_country_names(t.country_names).select("country_code", F.lit("all").alias("location_id"), F.col("country").alias("name"))
    return found.join(locations.unionByName(countries), ["country_code", "location_id"], "left").select(
        "country_code", "location_id", "name", "property_count", "average_price", "usd_price_under_200",
        F.transform("ranked", lambda c: F.struct(c["key"].alias("key"), (-c["less"]).alias("doc_count"))).alias("categories"))


def preview_listings(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    cat = Tables(spark, root).listing_catalog
    return cat.orderBy("id").limit(n).select("id", "property_name", "country_code", "usd_price", "updated_at")


def write_by_country(catalog: DataFrame, table_dir: str) -> None:
    """Write catalog rows into a country-partitioned table.

    A missing table is created and a country without a partition gets one;
    rows are appended, so existing partitions and files are never removed.
    """
    (catalog.hint("rebalance", "country_code").write.mode("append")
     .partitionBy("country_code").parquet(table_dir))


def export_catalog_by_country(spark: SparkSession, root: str) -> DataFrame:
    table_dir = work_dir(spark, "catalog_by_country") + "/listing_catalog"
    write_by_country(Tables(spark, root).listing_catalog, table_dir)
    back = spark.read.schema(CATALOG).parquet(table_dir)
    return back.select("id", "country_code", "updated_at", F.col("country_code").alias("partition"))


# Expected-result SQL (DuckDB, tables registered as views under their names).

LISTINGS_IN_COUNTRY_SQL = """
select id, property_name, city, updated_at from listing_catalog where country_code = 'fr'
"""

LISTINGS_PER_COUNTRY_SQL = """
select country_code, count(*) listings from listing_catalog group by 1 order by listings desc, country_code
"""

TOP_CATEGORIES_SQL = """
select category, listings, cast(rank as integer) rank from (
  select category, count(*) listings, row_number() over (order by count(*) desc, category) rank
  from (select unnest(activity_categories) category from listing_catalog) where category is not null
  group by 1) where rank <= 50
"""

PREVIEW_LISTINGS_SQL = """
select id, property_name, country_code, usd_price, updated_at from listing_catalog order by id limit 10
"""

LOCATION_ROLLUPS_SQL = f"""
with places as (
  select country_code, location_id, usd_price, activity_categories from listing_catalog where location_id is not null
  union all select country_code, 'all', usd_price, activity_categories from listing_catalog),
names as (
  select country_code, code_text location_id, name from ({RESOLVE_LOCATION_NAMES_SQL})
  union all select country_code, 'all', country from ({RESOLVE_COUNTRY_NAMES_SQL})),
counts as (
  select country_code, location_id, key, count(*) doc_count
  from (select country_code, location_id, unnest(list_distinct(activity_categories)) key from places) group by 1, 2, 3),
lists as (
  select country_code, location_id, list({{'key': key, 'doc_count': doc_count}} order by doc_count desc, key) categories from counts group by 1, 2),
totals as (
  select country_code, location_id, count(*) property_count, avg(usd_price) filter (usd_price > 0) average_price,
    count(*) filter (usd_price > 0 and usd_price < 200) usd_price_under_200
  from places group by 1, 2)
select t.country_code, t.location_id, name, property_count, average_price, usd_price_under_200, coalesce(categories, []) categories
from totals t left join names n on n.country_code = t.country_code and n.location_id = t.location_id
left join lists l on l.country_code is not distinct from t.country_code and l.location_id = t.location_id
"""
