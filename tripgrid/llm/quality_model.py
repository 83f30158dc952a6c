"""Document quality learnt from preferences between documents (Bradley-Terry).

A document's strength is a weighted sum of features of its text. The weights
maximise the likelihood that the better document of each pair wins, which is
logistic regression on feature differences. A quantile of the strengths then
separates good from bad.

A null or empty text has all features zero and still gets a score. Labels only
choose the pairs; no column but the text enters a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.words import pieces, words

#: Characters whose shares are features.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?", b".,;:", b"\n", b"@/_=\\{}[]()", bytes(range(128, 256)))
_TABLE = np.array([[byte in group for group in CLASSES] for byte in range(256)], float)


def features(column: pa.Array) -> np.ndarray:
    """One row of features per text: square roots of shares, and the text's log length."""
    out = np.zeros((len(column), len(CLASSES) + 5))
    for first, data, offsets in pieces(column):
        counts = np.array([np.bincount(data[a:b], minlength=256) for a, b in zip(offsets, offsets[1:])])
        size = counts.sum(1, keepdims=True)
        out[first : first + len(counts), : len(CLASSES)] = np.sqrt(counts @ _TABLE / np.maximum(size, 1))
        out[first : first + len(counts), -1] = np.log1p(size[:, 0]) / 10
    for piece in words(column):
        for row, (a, b) in enumerate(zip(piece.bounds, piece.bounds[1:]), piece.first_row):
            if n := b - a:
                own = piece.hashes[a:b]
                distinct, times = np.unique(own, return_counts=True)
                out[row, -5:-1] = np.sqrt([len(distinct) / n, times.max() / n, (own[1:] == own[:-1]).sum() / n, 1 / n])
    return out


@dataclass(frozen=True)
class Ranking:
    """``score`` is ``cut`` for a document at the quantile that separates bad from good."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    cut: float

    def score(self, x: np.ndarray) -> np.ndarray:
        strength = (x - self.centre) / self.scale @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(strength + np.log(self.cut / (1 - self.cut)), -500, 500)))


def learn(x: np.ndarray, good: np.ndarray, cut: float = 0.3, pairs: int = 50_000, ridge: float = 1e-3, seed: int = 0) -> Ranking:
    """Fit weights to random pairs of a good and a bad document by Newton's method.

    The threshold lies at the quantile of strengths that is the share of bad
    documents. Without both kinds every document gets the same score.
    """
    centre, scale = (x.mean(0), x.std(0) + 1e-6) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    weights, z = np.zeros(x.shape[1]), (x - centre) / scale
    if not good.any() or good.all():
        return Ranking(centre, scale, weights, -10.0 if good.any() else 10.0, cut)
    random = np.random.default_rng(seed)
    gap = z[random.choice(np.flatnonzero(good), pairs)] - z[random.choice(np.flatnonzero(~good), pairs)]
    for _ in range(25):
        lost = 1 / (1 + np.exp(np.clip(gap @ weights, -500, 500)))
        slope = gap.T @ lost / pairs - ridge * weights
        bend = (gap * (lost * (1 - lost))[:, None]).T @ gap / pairs + ridge * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights = weights + step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    strengths = z @ weights
    below, above = np.quantile(strengths, [max(0, (~good).mean() - 0.005), min(1, (~good).mean() + 0.005)])
    return Ranking(centre, scale, weights, float(below + above) / 2, cut)


def fit(labelled: DataFrame, max_rows: int = 20_000) -> Ranking:
    """Learn from ``text`` and ``good`` (boolean) of at most ``max_rows`` labelled rows.

    The rows with the smallest hashes are taken, so the choice does not depend
    on partitioning. Features are measured where the texts are; only they move.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array(list(features(batch["text"])), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([x, batch["good"], batch["h"]], ["x", "good", "h"])

    chosen = labelled.where(F.col("good").isNotNull()).select("text", "good", F.xxhash64("text").alias("h"))
    rows = chosen.mapInArrow(measured, "x array<double>, good boolean, h bigint").orderBy("h").limit(max_rows).toPandas()
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, len(CLASSES) + 5))
    return learn(x, rows["good"].to_numpy(bool))


def some_labels(labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """At most about ``max_rows`` of the labels, chosen by the hash of doc_id."""
    share = max_rows / max(labels.count(), max_rows)
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(share * (1 << 40)))


def rank(docs: DataFrame, model: Ranking, key: str = "doc_id") -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every row."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(model.score(features(batch[1])))], [key, "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(scored, f"`{key}` {kind}, score double")


def quality_scores(spark, data_root: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    docs = spark.read.parquet(f"{data_root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/labels.parquet").select("doc_id", (F.col("quality") == 1).alias("good"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    # Ids are chosen before any text is read, so that few enough remain to send them to the texts.
    model = fit(docs.join(F.broadcast(some_labels(labels.where(~held_out))), "doc_id"))
    return rank(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                    (F.col("score") >= model.cut).cast("int").alias("predicted"))
