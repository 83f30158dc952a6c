"""Near-duplicate documents by SuperMinHash signatures.

1. Each document becomes its set of word shingles. Documents with equal sets
   are collapsed first, so large groups of copies cost one row each.
2. SuperMinHash gives every shingle a random order of the signature's slots and
   the values 0+r, 1+r, ... in that order; a slot keeps its smallest value.
   Once every slot has a value below the next level, the rest can't matter.
3. Documents that share a band of slots are candidates; `similar_groups` picks
   the pairs to compare.
4. Candidates are confirmed on their full shingle sets, and the confirmed links
   are grouped into connected components.

With 30 bands of 5 slots, a pair at similarity 0.8 goes unseen with a
probability of 7e-6. Null and empty texts have no shingles and no links. Rows
that repeat a key are one document as far as grouping goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.candidates import is_marked, mark, n_unlike, parities, similar_groups
from tripgrid.llm.rows import numbered
from tripgrid.llm.words import mix, words
from tripgrid.session import materialize

BANDS, SLOTS = 30, 5
_NEXT = np.uint64(0x9E3779B97F4A7C15)
CHUNK = 50_000
PARITY_WORDS = 8


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text: runs of ``size`` words, or all words where there are fewer."""
    sets = [np.zeros(0, np.uint64)] * len(texts)
    for piece in words(texts):
        for row, (a, b) in enumerate(zip(piece.bounds, piece.bounds[1:]), piece.first_row):
            if a < b:
                own, width = piece.hashes[a:b], min(size, b - a)
                joined = own[: len(own) - width + 1].copy()
                for i in range(1, width):
                    joined = mix(joined) + own[i : len(own) - width + 1 + i]
                joined = np.sort(joined)
                sets[row] = joined[np.concatenate([[True], joined[1:] != joined[:-1]])]
    return sets


def signatures(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """SuperMinHash signatures of non-empty sets, one in each row."""
    out = np.full(len(sets) * slots, np.inf)
    sizes = np.array([len(s) for s in sets])
    row, values = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    order = np.tile(np.arange(slots, dtype=np.uint16), (len(values), 1))
    for level in range(slots):
        values = mix(values + _NEXT)
        at = np.arange(len(values))
        pick = level + (values % np.uint64(slots - level)).astype(np.int64)
        slot = order[at, pick]
        order[at, pick] = order[:, level]
        np.minimum.at(out, row * slots + slot, level + (mix(values) >> np.uint64(11)) * 2.0**-53)
        undone = (out.reshape(-1, slots) >= level + 1).any(1)[row]
        if not undone.any():
            break
        if undone.mean() < 0.7:
            row, values, order = row[undone], values[undone], order[undone]
    return out.reshape(-1, slots)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band of each signature."""
    parts = signature.view(np.uint64).reshape(len(signature), bands, -1)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for i in range(parts.shape[2]):
        keys = mix(keys + parts[:, :, i] + _NEXT)
    return keys


def sketch(docs: DataFrame, size: int, bands: int, slots: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the set (print1, print2) and the band keys."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch[1], size)
            sizes = np.array([len(s) for s in sets])
            keys: list = [None] * len(sets)
            full = np.flatnonzero(sizes)
            for chunk in np.split(full, np.flatnonzero(np.diff(np.cumsum(sizes[full]) // CHUNK)) + 1) if len(full) else []:
                for i, own in zip(chunk, band_keys(signatures([sets[i] for i in chunk], bands * slots), bands).view(np.int64)):
                    keys[i] = own
            prints = [np.array([f(s) for s in sets], np.uint64).view(np.int64) for f in (
                lambda s: np.add.reduce(mix(s)), lambda s: np.add.reduce(mix(s ^ _NEXT)))]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(sizes), *map(pa.array, prints), pa.array(keys, pa.list_(pa.int64()))],
                                             ["doc_id", "n_shingles", "print1", "print2", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sketched, f"doc_id {kind}, n_shingles bigint, print1 bigint, print2 bigint, bands array<bigint>")


def can_overlap(percent: int):
    """Whether two sketches allow ``percent`` or more of the union in common.

    Each shingle that only one set has changes one parity, so sets differ in at
    least as many shingles as parities. Similar sets are never ruled out.
    """

    def close(x: Column, y: Column) -> Column:
        apart = F.greatest(n_unlike(x["parities"], y["parities"], range(PARITY_WORDS)), F.abs(x["size"] - y["size"]))
        return (100 + percent) * apart <= (100 - percent) * (x["size"] + y["size"])

    return close


def full_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``id``, ``item`` (the shingles as bytes) and ``sketch`` of the documents with these ids, and of few others."""
    marks, kind = mark(ids.select(F.xxhash64("id"))), docs.schema["doc_id"].dataType.simpleString()

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.filter(pa.array(is_marked(marks.value, batch["mark"].to_numpy())))
            sets = shingle_sets(own["text"], size)
            sketches = pa.StructArray.from_arrays([
                pa.array([len(s) for s in sets], pa.int64()), pa.array([parities(s, PARITY_WORDS) for s in sets], pa.list_(pa.int64()))], ["size", "parities"])
            yield pa.RecordBatch.from_arrays([own["doc_id"], pa.array([s.tobytes() for s in sets], pa.binary()), sketches], ["id", "item", "sketch"])

    found = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("mark")).mapInArrow(as_sets, f"id {kind}, item binary, sketch struct<size: bigint, parities: array<bigint>>")
    return materialize(found.dropDuplicates(["id"]), "sets")


def overlap(percent: int):
    """Whether sets have ``percent`` or more of their union in common."""

    def similar(left: pa.Array, right: pa.Array) -> np.ndarray:
        held = np.zeros(len(left), bool)
        for i, (x, y) in enumerate(zip(left, right)):
            both = np.sort(np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y)]))
            common = int((both[1:] == both[:-1]).sum())
            held[i] = 100 * common >= percent * (len(both) - common)
        return held

    return similar


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, bands: int = BANDS, slots: int = SLOTS) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id of its group) of every document."""
    sketches = materialize(sketch(docs, size, bands, slots), "sketches")
    one = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("print1", "print2").agg(
        F.min("doc_id").alias("id"), F.min("bands").alias("bands"))
    keys = materialize(one.select("id", F.explode("bands").alias("band")), "bands")
    several = keys.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    shared = materialize(keys.join(several, "band"), "shared_bands")
    groups = similar_groups(shared, full_sets(docs, shared, size), overlap(percent), can_overlap(percent))
    one = one.join(groups, one["id"] == groups["node"], "left").select(
        "print1", "print2", F.coalesce("label", "id").alias("component_id"))
    return sketches.join(one, ["print1", "print2"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_first(docs: DataFrame) -> DataFrame:
    """The first row of each group of near copies, in order of doc_id, and all rows without copies."""
    rows = numbered(docs)
    extra = near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text")).where("doc_id != component_id").select(F.col("doc_id").alias("extra_id"))
    return rows.join(extra, rows["row_id"] == extra["extra_id"], "left_anti").select("document.*")


def duplicate_documents(spark, data_root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    found = near_duplicates(spark.read.parquet(f"{data_root}/documents.parquet"), size=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
