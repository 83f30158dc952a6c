"""Documents that share most of their word n-grams, by a prefix-tree join.

1. A document is the set of its n-grams in one order for all documents: those
   that many documents have come first. Equal sets are one from here on.
2. Two similar sets share an n-gram among the last ones of each, where the rare
   ones are. How many are the last ones follows from the least similarity, so no
   pair is missed. Sets that share such a key are candidates; `similar_groups`
   says which of them to compare.
3. The candidates of one set stand in a prefix tree. A walk down the tree counts
   what each node's path has in common with the set, once for all sets below the
   node, and leaves a subtree as soon as the n-grams left on either side can't
   make up for those missing so far.

The order changes the work, never the result. Null texts and texts without words
have no n-grams and no links. Rows that repeat a key are one document as far as
grouping goes. Two of n different n-grams are taken for one with a probability of
about n * n / 2**64.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.candidates import is_marked, mark, parities, similar_groups
from tripgrid.llm.near_duplicates import PARITY_WORDS, can_overlap, shingle_sets
from tripgrid.llm.words import mix
from tripgrid.session import materialize

#: N-grams in this many documents of a batch may stand first in the order, and so many of them do at most.
MANY, LISTED = 5, 1 << 18
STEP = 256
RARE = np.uint64(1 << 63)
#: The chance that two similar sets share no key.
MISSED = 1e-12


def common_ngrams(docs: DataFrame, size: int) -> Broadcast:
    """Hashes of widespread n-grams, sorted, and the place of each in the order."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch["text"], size)]), return_counts=True)
            many = times >= MANY
            yield pa.RecordBatch.from_arrays([pa.array(found[many].view(np.int64)), pa.array(times[many])], ["ngram", "n"])

    listed = docs.select("text").mapInArrow(counted, "ngram bigint, n bigint").groupBy("ngram").agg(F.sum("n").alias("n")) \
                 .orderBy(F.desc("n"), "ngram").limit(LISTED).select("ngram").toPandas()["ngram"].to_numpy(np.int64).view(np.uint64)
    places = np.argsort(listed)
    return docs.sparkSession.sparkContext.broadcast((listed[places], places.astype(np.uint64)))


def in_order(ngrams: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Codes of sorted distinct n-grams that sort in the order: places of widespread ones, then hashes of the others."""
    hashes, places = common
    if not len(hashes):
        return ngrams >> np.uint64(1) | RARE
    at = np.minimum(np.searchsorted(hashes, ngrams), len(hashes) - 1)
    listed = hashes[at] == ngrams
    return np.concatenate([np.sort(places[at[listed]]), ngrams[~listed] >> np.uint64(1) | RARE])


def key_count(codes: np.ndarray, percent: int) -> int:
    """How many of the last n-grams of a set are its keys.

    A similar set lacks at most ``spare`` of its n-grams, so one more always holds a
    shared one. Rare n-grams stand in the order of their hashes, so that each of the
    last ones is shared with a probability of 1 - ``spare`` / ``rare`` or more, and in
    large sets far fewer do.
    """
    spare = len(codes) - -(-percent * len(codes) // 100)
    rare = len(codes) - int(np.searchsorted(codes, RARE))
    return min(spare + 1, math.ceil(math.log(MISSED) / math.log(spare / rare))) if 0 < spare < rare else spare + 1


def sketch(docs: DataFrame, common: Broadcast, size: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the set (print1, print2) and its last n-grams as keys."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch["text"], size)
            ordered = [in_order(s, common.value) for s in sets]
            keys = [s[-key_count(s, percent) :] if len(s) else s for s in ordered]
            bounds = np.cumsum([0, *map(len, keys)])
            prints = [np.array([f(s) for s in sets], np.uint64).view(np.int64) for f in (
                lambda s: np.add.reduce(mix(s)), lambda s: np.add.reduce(mix(s ^ RARE)))]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, prints),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)))],
                ["doc_id", "n_shingles", "print1", "print2", "keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sketched, f"doc_id {kind}, n_shingles bigint, print1 bigint, print2 bigint, keys array<bigint>")


def ordered_sets(docs: DataFrame, ids: DataFrame, common: Broadcast, size: int) -> DataFrame:
    """``id``, ``item`` (codes of the ordered set, as bytes that sort like them) and ``sketch`` of the documents with these ids, and of few others."""
    marks, kind = mark(ids.select(F.xxhash64("id"))), docs.schema["doc_id"].dataType.simpleString()

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.filter(pa.array(is_marked(marks.value, batch["mark"].to_numpy())))
            sets = shingle_sets(own["text"], size)
            items = [in_order(s, common.value).astype(">u8").tobytes() for s in sets]
            sketches = pa.StructArray.from_arrays([
                pa.array([len(s) for s in sets], pa.int64()), pa.array([parities(s, PARITY_WORDS) for s in sets], pa.list_(pa.int64()))], ["size", "parities"])
            yield pa.RecordBatch.from_arrays([own["doc_id"], pa.array(items, pa.binary()), sketches], ["id", "item", "sketch"])

    found = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("mark")).mapInArrow(
        as_sets, f"id {kind}, item binary, sketch struct<size: bigint, parities: array<bigint>>")
    return materialize(found.dropDuplicates(["id"]), "sets")


def walk(probe: bytes, sets: list[bytes], percent: int) -> Iterator[bool]:
    """Which of the sets share ``percent`` or more of the union with the probe.

    ``sets`` are sorted, so each one's path in the prefix tree leaves that of the
    set before it at the first n-gram in which they differ.
    """
    probe = np.frombuffer(probe, ">u8").astype(np.uint64)
    path, common = np.zeros(0, np.uint64), np.zeros(1, np.int64)  # common[d]: n-grams that the first d of the path share with the probe
    pruned = False  # whether nothing below the end of ``common`` can be similar
    for item in sets:
        own = np.frombuffer(item, ">u8").astype(np.uint64)
        depth = min(len(path), len(own), len(common) - 1)
        differ = np.flatnonzero(path[:depth] != own[:depth])
        depth = int(differ[0]) if len(differ) else depth
        if pruned and depth == len(common) - 1:
            yield False
            continue
        path, common, pruned = own, common[: depth + 1], False
        while True:
            shared = int(common[-1])
            left = len(probe) - (int(np.searchsorted(probe, own[depth - 1], "right")) if depth else 0)
            least = percent * (len(probe) + depth - shared)
            pruned = 100 * (shared + left) < least
            if pruned or 100 * (shared + min(left, len(own) - depth)) < least or depth == len(own):
                break
            part = own[depth : depth + STEP]
            held = probe[np.minimum(np.searchsorted(probe, part), len(probe) - 1)] == part
            common = np.concatenate([common, shared + np.cumsum(held)])
            depth += len(part)
        shared = int(common[-1])
        yield depth == len(own) and 100 * shared >= percent * (len(probe) + len(own) - shared)


def tree_join(percent: int):
    """Compares two columns of sets: those beside the same set on the other side stand in one tree."""

    def similar(left: pa.Array, right: pa.Array) -> np.ndarray:
        probes, others = sorted((left.dictionary_encode(), right.dictionary_encode()), key=lambda side: len(side.dictionary))
        probe, other = probes.indices.to_numpy(), others.indices.to_numpy()
        sets = others.dictionary.to_pylist()
        rank = np.empty(len(sets), np.int64)
        rank[sorted(range(len(sets)), key=sets.__getitem__)] = np.arange(len(sets))
        rows = np.lexsort([rank[other], probe])
        held = np.zeros(len(left), bool)
        for own in np.split(rows, np.flatnonzero(np.diff(probe[rows])) + 1) if len(rows) else []:
            held[own] = list(walk(probes.dictionary[int(probe[own[0]])].as_py(), [sets[i] for i in other[own]], percent))
        return held

    return similar


def linked_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable by links) of every document."""
    common = common_ngrams(docs, size)
    sketches = materialize(sketch(docs, common, size, percent), "sketches")
    one = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("print1", "print2").agg(
        F.min("doc_id").alias("id"), F.min("keys").alias("keys"))
    keys = materialize(one.select("id", F.explode("keys").alias("band")), "keys")
    several = keys.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    shared = materialize(keys.join(several, "band"), "shared_keys")
    groups = similar_groups(shared, ordered_sets(docs, shared, common, size), tree_join(percent), can_overlap(percent), large=True)
    one = one.join(groups, one["id"] == groups["node"], "left").select("print1", "print2", F.coalesce("label", "id").alias("component_id"))
    return sketches.join(one, ["print1", "print2"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def ngram_groups(spark, data_root: str) -> DataFrame:
    """Groups of documents that share 85 of 100 runs of four words."""
    return linked_documents(spark.read.parquet(f"{data_root}/documents.parquet"), size=4, percent=85)
