"""Store exports of the imported tables.

Search index: bulk-load lines, an action line (`{"index": {...}}`) followed by
the document, for listings, localized rows, images, reviews, prices and skips.
Listings, reviews and skips carry their key as the document `_id`; the other
tables are appended without one.

Key-value store: one item per table key in the store's typed attribute format
(`{"S": ...}`, `{"N": "..."}`, `{"BOOL": ...}`, `{"L": [...]}`, `{"NULL": true}`).
Numbers are written as exact decimal text, every item carries every column
(absent values padded as NULL), and composite sort keys are built from the
key columns, e.g. `language#country_code` for localized rows and
`created_at#source_path#source_pos` for price snapshots, so snapshots of one
listing never collapse into one item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid.functions.text import plain_decimal
from tripgrid.operators.sitemaps import iso_utc
from tripgrid.operators.vectors import json_safe_payload


def search_documents(df: DataFrame, index: str, id_cols: list[str] | None) -> DataFrame:
    """(index, doc_id, action, document) per row."""
    doc_id = F.concat_ws("#", *[F.col(c).cast("string") for c in id_cols]) if id_cols else F.lit(None)
    meta = F.struct(F.lit(index).alias("_index"), doc_id.alias("_id")) if id_cols else \
        F.struct(F.lit(index).alias("_index"))
    return df.select(F.lit(index).alias("index"), doc_id.cast("string").alias("doc_id"),
                     F.to_json(F.struct(meta.alias("index"))).alias("action"),
                     json_safe_payload(df).alias("document"))


def _attribute(c: Column, dtype: T.DataType) -> Column:
    """One typed attribute: its typed member (S, N, BOOL or L), or `NULL: true`.

    Members that are NULL are left out when the item is written as JSON.
    """
    missing = c.isNull()
    if isinstance(dtype, T.StringType):
        key, value = "S", c
    elif isinstance(dtype, T.BooleanType):
        key, value = "BOOL", c
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        key, value = "N", c.cast("string")
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        # Exact decimal text (no exponent, no trailing zeros); NaN has no number form.
        missing = missing | F.isnan(c)
        key = "N"
        value = F.when(~F.isnan(c), plain_decimal(c.cast("double")))
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        key, value = "S", iso_utc(c)
    elif isinstance(dtype, T.DateType):
        key, value = "S", F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StringType):
        key = "L"
        value = F.transform(c, lambda x: F.struct(x.alias("S"), F.when(x.isNull(), F.lit(True)).alias("NULL")))
    else:
        key, value = "S", F.to_json(c)
    return F.struct(value.alias(key), F.when(missing, F.lit(True)).alias("NULL"))


def kv_items(df: DataFrame, table: str, pk: str, sk_cols: list[str] | None) -> DataFrame:
    """(table, pk, sk, item) with one typed, padded item per row."""
    sk = F.concat_ws("#", *[(iso_utc(F.col(c)) if isinstance(df.schema[c].dataType, T.TimestampType)
                             else F.col(c).cast("string")) for c in sk_cols]) if sk_cols else F.lit(None)
    attrs = F.struct(*[_attribute(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])
    item = F.to_json(attrs, {"ignoreNullFields": "true"})
    return df.select(F.lit(table).alias("table"), F.col(pk).cast("string").alias("pk"),
                     sk.cast("string").alias("sk"), item.alias("item"))
