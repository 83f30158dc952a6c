"""Aligning a DataFrame to a stored table's schema in one projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def default_for(field: T.StructField, store_defaults: bool):
    """The value an absent column gets: 0 for numbers and false for flags when
    ``store_defaults``, NULL otherwise."""
    if not store_defaults:
        return None
    if isinstance(field.dataType, _NUMERIC):
        return 0
    if isinstance(field.dataType, T.BooleanType):
        return False
    return None


def align_schema(df: DataFrame, schema: T.StructType, store_defaults: bool = True) -> DataFrame:
    """Add missing columns (with defaults), drop extra ones and put columns in
    table order, casting each to its table type."""
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(default_for(f, store_defaults)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def create_missing_tables(spark, folder: str, schemas: dict, partitioned=frozenset()) -> list[str]:
    """Create an empty Parquet table for every name in ``schemas`` that has no
    folder under ``folder`` yet; existing tables are left alone. Returns the
    names created."""
    jvm = spark.sparkContext._jvm
    created = []
    for name, schema in schemas.items():
        path = f"{folder.rstrip('/')}/{name}"
        p = jvm.org.apache.hadoop.fs.Path(path)
        if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
            continue
        writer = spark.createDataFrame([], schema).write.mode("errorifexists")
        if name in partitioned and "country_code" in schema.fieldNames():
            writer = writer.partitionBy("country_code")
        writer.parquet(path)
        created.append(name)
    return created
