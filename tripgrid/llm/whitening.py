"""Whitening of embeddings: their main directions, scaled to unit variance.

The covariance comes from variances alone (polarisation). For each dimension and
each sum of two dimensions, the squares of the centred values are added up;
half of what the sum's variance has beyond those of its two dimensions is
their covariance. Entries are whole steps of 1/256, and n times an entry less the
dimension's total is its distance from the mean in whole numbers, so all sums are
exact and don't depend on how rows are spread over tasks.

Vectors that repeat are counted once when the directions are fitted, however many
rows hold them. Rows whose vector is null or has null, NaN or infinite entries are
left out. A shorter vector counts as zero where it has no entries. Directions
in which nothing varies have a null value, and a table without rows has no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.session import materialize

STEPS = 256
#: Up to this size, distances are added and squared in 64-bit parts; beyond it, in Python's own integers.
LARGEST = 1 << 51
ROWS = 1 << 10
LIMB = 1 << 60


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are numbers."""
    bad = F.exists(vector, lambda c: F.coalesce(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(True)))
    return vector.isNotNull() & ~bad


def whole_steps(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with these ``totals`` per dimension, and what their covariance gives."""

    n: int
    totals: list[int]
    exact: bool
    values: np.ndarray = None
    directions: np.ndarray = None
    explained: np.ndarray = None
    identity_error: float | None = None

    def distances(self, column: pa.Array) -> np.ndarray:
        """n * x - total of each entry, one row per vector."""
        sizes = column.value_lengths().to_numpy()
        x = np.zeros((len(column), len(self.totals)), np.int64)
        x[np.arange(x.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
        kind = np.int64 if self.exact else object
        return x.astype(kind) * self.n - np.array(self.totals, kind)

    def whitened(self, distances: np.ndarray) -> np.ndarray:
        """The vectors along each direction, in standard deviations."""
        return (distances / self.n).astype(float) @ self.directions / np.sqrt(self.values)


def sums_of_squares(values: np.ndarray) -> list[int]:
    """The exact sum of squares of each column, for at most ROWS rows."""
    if values.dtype == object:
        return list((values * values).sum(0))
    high, low = values >> 26, values & (1 << 26) - 1
    parts = [np.einsum("ij,ij->j", a, b).tolist() for a, b in ((high, high), (high, low), (low, low))]
    return [(a << 52) + (b << 27) + c for a, b, c in zip(*parts)]


def totals(vectors: DataFrame) -> Whitening:
    """Number, totals per dimension and largest entry of distinct vectors ``x``."""
    n = vectors.count()
    rows = vectors.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(
        F.sum(F.col("x").cast("decimal(38,0)")).alias("total"), F.max(F.abs(F.col("x").cast("decimal(38,0)"))).alias("most")).orderBy("i").collect()
    return Whitening(n, [int(r["total"]) for r in rows], 2 * n * max((int(r["most"]) for r in rows), default=0) < LARGEST)


def covariance(vectors: DataFrame, model: Whitening) -> np.ndarray:
    """Covariance of distinct vectors ``x`` from the variances of dimensions and of their sums."""
    size = len(model.totals)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each dimension alone (j is null) and each pair, the task's sum of squares in two parts."""
        alone, both = [0] * size, [0] * len(pairs)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                d = model.distances(batch["x"].slice(start, ROWS))
                alone = [a + b for a, b in zip(alone, sums_of_squares(d))]
                both = [a + b for a, b in zip(both, (s for i in range(size) for s in sums_of_squares(d[:, i:] + d[:, i : i + 1])))]
        sums = alone + both
        yield pa.RecordBatch.from_arrays([
            pa.array([*range(size), *(i for i, _ in pairs)], pa.int32()), pa.array([None] * size + [j for _, j in pairs], pa.int32()),
            *(pa.array([Decimal(f(s)) for s in sums], pa.decimal128(38)) for f in (lambda s: s // LIMB, lambda s: s % LIMB))], ["i", "j", "high", "low"])

    rows = vectors.mapInArrow(squares, "i int, j int, high decimal(38,0), low decimal(38,0)").groupBy("i", "j").agg(
        F.sum("high").alias("high"), F.sum("low").alias("low")).collect()
    found = {(r["i"], r["j"]): int(r["high"]) * LIMB + int(r["low"]) for r in rows}
    out = np.zeros((size, size))
    for i, j in pairs if found else []:
        out[i, j] = out[j, i] = (found[i, j] - found[i, None] - found[j, None]) / (2 * model.n**3)
    return out


def fit(vectors: DataFrame, components: int) -> Whitening:
    """The directions of distinct vectors ``x`` with the largest variance."""
    model = totals(vectors)
    matrix = covariance(vectors, model)
    values, directions = np.linalg.eigh(matrix)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    # What is left of a direction without variance is a rounding error.
    values = np.where(values > len(matrix) * 1e-15 * max(values, default=0), values, np.nan)
    model = replace(model, values=values, directions=directions, explained=values / max(np.trace(matrix), 1e-300))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w = np.column_stack([np.ones(len(batch)), model.whitened(model.distances(batch["x"]))])
            i, j = np.indices((w.shape[1],) * 2).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array((w.T @ w).ravel())], ["i", "j", "product"])

    found = np.zeros((len(values) + 1,) * 2)
    for i, j, product in vectors.mapInArrow(products, "i int, j int, product double").groupBy("i", "j").agg(F.sum("product")).collect():
        found[i, j] = product / model.n
    errors = np.abs(found[1:, 1:] - np.outer(found[1:, 0], found[0, 1:]) - np.eye(len(values)))
    return replace(model, identity_error=None if np.isnan(errors).all() else float(np.nanmax(errors)))


def whiten(rows: DataFrame, key: str, vector: str, components: int = 4) -> DataFrame:
    """``key``, component (from 1), n, deviation, whitened, explained and identity_error of each row and direction.

    ``deviation`` is the squared distance from the mean, times n * n, in steps;
    null where it doesn't fit a bigint. ``explained`` is the direction's share of
    the whole variance. ``identity_error`` is how far the covariance of the
    whitened vectors is from the identity matrix at most.
    """
    rows = rows.where(is_finite(F.col(vector))).select(F.col(key).alias("key"), whole_steps(F.col(vector)).alias("x"))
    model = fit(materialize(rows.select("x").distinct(), "vectors"), components)
    kind = rows.schema["key"].dataType.simpleString()

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(model.values)
        for batch in batches:
            d = model.distances(batch["x"])
            fits = (d.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            deviation = np.where(fits, (d * d).sum(1), 0).astype(np.int64)
            whitened = model.whitened(d).ravel()
            each = pa.array(np.repeat(np.arange(len(batch)), size))
            explained = np.tile(model.explained, len(batch))
            yield pa.RecordBatch.from_arrays([
                batch["key"].take(each), pa.array(np.tile(np.arange(1, size + 1), len(batch)), pa.int32()), pa.array(np.full(len(each), model.n)),
                pa.array(deviation, mask=~fits).take(each), pa.array(whitened, mask=np.isnan(whitened)), pa.array(explained, mask=np.isnan(explained)),
                pa.array([model.identity_error] * len(each), pa.float64())], ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(placed, f"key {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double") \
               .withColumnRenamed("key", key)


def whitened_embeddings(spark, data_root: str) -> DataFrame:
    """All embeddings along the four directions in which they vary most."""
    return whiten(spark.read.parquet(f"{data_root}/embeddings.parquet"), "vec_id", "embedding")
