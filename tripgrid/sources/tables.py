"""Readers for the stored tables under a data folder.

Each table is one Parquet dataset named ``<root>/<name>.parquet``. Feeds are read
with their explicit schemas so a drifting file cannot change column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripgrid.schemas import CATALOG, FEED_SCHEMAS

LOOKUP_TABLES = ("location_names", "country_names", "market_dims", "score_ladder")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table; feeds and the catalog use their declared schemas."""
    path = table_path(root, name)
    if name in FEED_SCHEMAS:
        return spark.read.schema(FEED_SCHEMAS[name]).parquet(path)
    if name == "listing_catalog":
        return spark.read.schema(CATALOG).parquet(path)
    return spark.read.parquet(path)


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
