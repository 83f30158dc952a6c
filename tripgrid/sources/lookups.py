"""Readers for the JSON lookup files that describe places and markets.

Layouts under one static folder:

- `location_mapping/<cc>/<kind>.json`: `[{"<kind>_code": n, "<kind>": name}]`
  for kind city, district, landmark and region; the country is the folder name.
- `location_mapping/country.json`: `[{"country_code": cc, "country": name}]`.
- `country_map.json`: `[{"Code": cc, "Name": name}]` and
  `tier_region_continent_map.json`: `{"<CC>": {"continent_code", "tier_dest", "region"}}`.
- `price_score_percentiles.json`: a list of numbers, or an object whose first
  value is that list.

Each file is read whole (lookup files are small) and parsed with an explicit
schema; a missing or unreadable file contributes no rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("city", "district", "landmark", "region")


def _whole_files(spark: SparkSession, pattern: str) -> DataFrame:
    try:
        raw = spark.read.text(pattern, wholetext=True)
    except AnalysisException:  # a missing file or folder reads as no rows
        return spark.createDataFrame([], "path string, body string")
    return raw.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))


def read_location_names(spark: SparkSession, static_dir: str) -> DataFrame:
    """(country_code, kind, code, name, source_pos) from the per-country kind files."""
    files = _whole_files(spark, f"{static_dir.rstrip('/')}/location_mapping/*/*.json")
    files = files.select(
        F.lower(F.regexp_extract("path", r"/([^/]+)/[^/]+\.json$", 1)).alias("country_code"),
        F.regexp_extract("path", r"/([^/]+)\.json$", 1).alias("kind"), "body")
    files = files.where(F.col("kind").isin(*KINDS))
    entries = files.select("country_code", "kind", F.posexplode(
        F.from_json("body", T.ArrayType(T.MapType(T.StringType(), T.StringType())))).alias("source_pos", "m"))
    return entries.select(
        "country_code", "kind",
        F.try_element_at("m", F.concat(F.col("kind"), F.lit("_code"))).cast("long").alias("code"),
        F.try_element_at("m", F.col("kind")).alias("name"),
        F.col("source_pos").cast("long").alias("source_pos"))


def read_country_names(spark: SparkSession, static_dir: str) -> DataFrame:
    """(country_code, country, source_pos) from the country list."""
    files = _whole_files(spark, f"{static_dir.rstrip('/')}/location_mapping/country.json")
    schema = T.ArrayType(T.StructType([T.StructField("country_code", T.StringType()),
                                       T.StructField("country", T.StringType())]))
    entries = files.select(F.posexplode(F.from_json("body", schema)).alias("source_pos", "e"))
    return entries.select(F.col("e.country_code").alias("country_code"), F.col("e.country").alias("country"),
                          F.col("source_pos").cast("long").alias("source_pos"))


def read_market_dims(spark: SparkSession, static_dir: str) -> DataFrame:
    """(code, name, continent_code, tier_dest, region): names joined with markets on the code."""
    base = static_dir.rstrip("/")
    names = _whole_files(spark, f"{base}/country_map.json").select(F.explode(F.from_json(
        "body", T.ArrayType(T.StructType([T.StructField("Code", T.StringType()),
                                          T.StructField("Name", T.StringType())])))).alias("e"))
    names = names.select(F.col("e.Code").alias("code"), F.col("e.Name").alias("name"))
    market = T.MapType(T.StringType(), T.StructType([T.StructField("continent_code", T.StringType()),
                                                      T.StructField("tier_dest", T.StringType()),
                                                      T.StructField("region", T.StringType())]))
    markets = _whole_files(spark, f"{base}/tier_region_continent_map.json").select(
        F.explode(F.from_json("body", market)).alias("code", "m"))
    markets = markets.select("code", "m.continent_code", "m.tier_dest", "m.region")
    return names.join(markets, "code", "full_outer").where(F.col("code").isNotNull()) \
                .select("code", "name", "continent_code", "tier_dest", "region")


def read_score_ladder(spark: SparkSession, static_dir: str) -> DataFrame:
    """(score, source_pos) from a list of numbers, or from the first value of an object."""
    files = _whole_files(spark, f"{static_dir.rstrip('/')}/price_score_percentiles.json")
    as_list = F.from_json("body", T.ArrayType(T.DoubleType()))
    as_object = F.get(F.map_values(F.from_json("body", T.MapType(T.StringType(), T.ArrayType(T.DoubleType())))), 0)
    body = F.col("body")
    values = F.when(F.ltrim(body).startswith("["), as_list).otherwise(as_object)
    return files.select(F.posexplode(values).alias("source_pos", "score")) \
                .select("score", F.col("source_pos").cast("long").alias("source_pos"))
