"""Listing vectors: embedding text, batch embedding, point ids, payloads,
collection sync and cosine top-k search.

Embedding runs as an iterator pandas UDF around a caller-supplied encoder, so
a model is loaded once per task and fed Arrow batches. Search scores every
stored point inside the JVM (`zip_with` + `aggregate`) against a query vector
inlined as a literal, and keeps the top k with Spark's distributed top-k
(`TakeOrderedAndProject`), so no vector leaves the executors except the k
winners.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid.functions.ids import uuid5
from tripgrid.operators.details import resolve_listing_city
from tripgrid.operators.sitemaps import iso_utc

DIMENSIONS = 384


class HashingEncoder:
    """Deterministic lexical sentence encoder: signed feature hashing of word
    unigrams and bigrams into ``dim`` buckets, L2-normalized.

    It stands in for a neural sentence model when none is installed: equal
    texts always give equal vectors, in any process, batch or order. An empty
    text maps to a fixed unit vector.
    """

    def __init__(self, dim: int = DIMENSIONS):
        self.dim = dim

    def _features(self, text: str):
        words = re.findall(r"\w+", (text or "").lower())
        return words + [a + " " + b for a, b in zip(words, words[1:])]

    def encode(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float64)
        for row, text in enumerate(texts):
            for feat in self._features(text):
                h = int.from_bytes(hashlib.blake2b(feat.encode("utf-8"), digest_size=8).digest(), "little")
                out[row, h % self.dim] += 1.0 if (h >> 63) & 1 else -1.0
            norm = np.linalg.norm(out[row])
            if norm == 0:
                out[row, 0] = 1.0
            else:
                out[row] /= norm
        return out.astype(np.float32)


class WordCountEncoder:
    """Counts words by the CRC-32 of their UTF-8 bytes and scales the counts to unit length."""

    def encode(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), DIMENSIONS))
        for row, text in enumerate(texts):
            for word in re.findall(r"[^ ,.:]+", text.lower()):
                out[row, zlib.crc32(word.encode()) % DIMENSIONS] += 1
        return (out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1)).astype(np.float32)


def encoded(texts: pd.Series, encoder, batch_size: int) -> Iterator[pd.Series]:
    """The vectors of the texts, ``batch_size`` at a time, so that a task never holds those of a whole Arrow batch."""
    for i in range(0, len(texts), batch_size):
        yield pd.Series(list(encoder.encode(texts.iloc[i:i + batch_size].fillna("").tolist()).astype(np.float32)))


def embed(df: DataFrame, encoder, text_col: str = "text", out_col: str = "vector",
          batch_size: int = 100) -> DataFrame:
    """Add ``out_col`` = encoder(text) for every row, in Arrow batches."""

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield from encoded(texts, encoder, batch_size)

    return df.withColumn(out_col, encode(F.col(text_col)))


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def embedding_texts(catalog: DataFrame) -> DataFrame:
    """Row-form text: name, place, categories and address joined with `. `."""
    name = F.when(_present(F.col("property_name")), F.col("property_name")).otherwise(F.col("id"))
    place = F.when(_present(F.col("city")),
                   F.concat(F.lit("located in "), F.col("city"), F.lit(", "),
                            F.coalesce(F.col("country_code"), F.lit("None"))))
    cats = F.col("activity_categories")
    categories = F.when(cats.isNotNull() & (F.size(cats) > 0),
                        F.concat(F.lit("categories: "), F.array_join(cats, ", ")))
    display = F.when(_present(F.col("display")), F.col("display"))
    return catalog.select("id", F.concat_ws(". ", name, place, categories, display).alias("text"))


def record_texts(newest: DataFrame, location_names: DataFrame) -> DataFrame:
    """Record-form text of each listing's newest detail record."""
    m = F.col("name")
    en = F.try_element_at(m, F.lit("en-us"))
    first = F.get(F.map_values(m), 0)
    name = F.when(_present(en), en).when(_present(first), first).otherwise(F.col("id"))
    geo = resolve_listing_city(newest, location_names)
    d = newest.join(geo, "id", "left")
    place = F.when(_present(F.col("city")),
                   F.concat(F.lit("located in "), F.col("city"), F.lit(", "), F.col("country_code")))
    cats = F.col("categories")
    categories = F.when(cats.isNotNull() & (F.size(cats) > 0),
                        F.concat(F.lit("categories: "), F.array_join(cats, ", ")))
    addr = F.get(F.col("locations"), 0)["address"]
    address = F.when(_present(addr), addr)
    return d.select(F.col("id").alias("property_id"), F.concat_ws(". ", name, place, categories, address).alias("text"))


def point_ids(catalog: DataFrame) -> DataFrame:
    return catalog.select("id", uuid5(F.col("id")).alias("point_id"))


def json_safe_payload(df: DataFrame) -> Column:
    """The whole row as JSON text: decimals as numbers, times as ISO text,
    coordinates as a `{lat, lon}` object."""
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = iso_utc(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, T.DecimalType):
            c = c.cast("double")
        fields.append(c.alias(f.name))
    if "latitude" in df.columns and "longitude" in df.columns:
        both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        fields.append(F.when(both, F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))
                      .alias("latlon"))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def vector_payloads(catalog: DataFrame) -> DataFrame:
    return catalog.select("id", uuid5(F.col("id")).alias("point_id"), json_safe_payload(catalog).alias("payload"))


def cosine(v: Column, q: Column) -> Column:
    """Cosine similarity in double precision of two float arrays; NULL where one is all zeros."""
    dot = F.aggregate(F.zip_with(v, q, lambda a, b: a.cast("double") * b.cast("double")),
                      F.lit(0.0), lambda acc, x: acc + x)
    nv = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    nq = F.sqrt(F.aggregate(q, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return F.try_divide(dot, nv * nq)


def top_k(points: DataFrame, query: list[float], k: int, exclude_id: str | None = None) -> DataFrame:
    """(rank, property_id, score) of the k points most similar to ``query``."""
    q = F.array(*[F.lit(float(x)).cast("float") for x in query])
    cand = points.where(F.col("property_id").isNotNull())
    if exclude_id is not None:
        cand = cand.where(F.col("property_id") != F.lit(exclude_id))
    scored = cand.select("property_id", cosine(F.col("vector"), q).alias("score")).where(F.col("score").isNotNull())
    best = scored.orderBy(F.desc("score"), F.asc("property_id")).limit(k)
    w = Window.orderBy(F.desc("score"), F.asc("property_id"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "property_id", "score")


def stored_vector(points: DataFrame, listing_id: str) -> list[float] | None:
    """The stored vector of one listing (the first point in binary vector order if repeated)."""
    rows = points.where(F.col("property_id") == F.lit(listing_id)).select("vector") \
                 .orderBy("vector").limit(1).collect()
    return list(rows[0][0]) if rows else None
