"""Benchmark passages in training documents, found with an FM-index per shard.

Each batch of documents becomes one index, and all benchmark windows are
searched in it. Words that occur in no benchmark text cannot be part of a hit,
so only runs of benchmark words that are long enough for a window are indexed.

The benchmark goes to the executors in blocks of bounded size, each searched in
all documents. Rows that share a key are one document: their hits are merged.
Null and empty texts have no words. Items without words have no windows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.fm_index import FMIndex
from tripgrid.llm.rows import numbered
from tripgrid.llm.words import ALPHANUMERIC, word_hashes, words

WINDOW = 13
SPANS = "array<struct<start: bigint, end: bigint>>"


class Patterns:
    """Windows of benchmark items as numbers of a common vocabulary, by length."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int = WINDOW):
        self.vocabulary = np.unique(np.concatenate([h for _, h in items] or [np.zeros(0, np.uint64)]))
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, hashes in items:
            ids = np.searchsorted(self.vocabulary, hashes) + 1
            for i in range(max(1, len(ids) - window + 1) if len(ids) else 0):
                owners[tuple(ids[i : i + window].tolist())].add(item)
        by_length: dict[int, list] = defaultdict(list)
        for pattern, own in owners.items():
            by_length[len(pattern)].append((pattern, sorted(own)))
        self.groups = [(np.array([p for p, _ in group]), [own for _, own in group]) for group in by_length.values()]
        self.shortest = min(by_length, default=0)

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of words, 0 for those that the benchmark lacks."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def long_runs(symbols: np.ndarray, bounds: np.ndarray, shortest: int) -> np.ndarray:
    """Places in runs of at least ``shortest`` non-zero symbols that cross no row bound."""
    cut = np.zeros(len(symbols) + 1, bool)
    cut[bounds] = True
    known = symbols > 0
    starts = np.flatnonzero(known & (cut[:-1] | ~np.concatenate([[False], known[:-1]])))
    ends = np.flatnonzero(known & (cut[1:] | ~np.concatenate([known[1:], [False]]))) + 1
    size = ends - starts
    starts, size = starts[size >= shortest], size[size >= shortest]
    return np.repeat(starts - np.cumsum(size) + size, size) + np.arange(size.sum())


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans become one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def search_batch(texts: pa.Array, patterns: Patterns) -> tuple[np.ndarray, dict[int, tuple[set, set]]]:
    """Words of each text, and by row the word spans and items found in it."""
    n_words = np.zeros(len(texts), np.int64)
    symbols, rows, places = [], [], []
    for piece in words(texts, ALPHANUMERIC):
        counts = np.diff(piece.bounds)
        n_words[piece.first_row : piece.first_row + len(counts)] = counts
        own = patterns.symbols(piece.hashes)
        kept = long_runs(own, piece.bounds, max(1, patterns.shortest))
        row = piece.rows[kept]
        # A zero after each run: where the next kept word isn't the next word of the same row.
        last = np.flatnonzero(np.append((np.diff(kept) != 1) | (np.diff(row) != 0), [True] * bool(len(kept)))) + 1
        symbols.append(np.insert(own[kept], last, 0))
        rows.append(np.insert(row + piece.first_row, last, -1))
        places.append(np.insert(kept - piece.bounds[row], last, -1))
    found: dict[int, tuple[set, set]] = defaultdict(lambda: (set(), set()))
    sequence = np.concatenate(symbols or [np.zeros(0, np.int64)])
    if len(sequence):
        index, row_of, place_of = FMIndex(sequence), np.concatenate(rows), np.concatenate(places)
        for group, owners in patterns.groups:
            for pattern, at in zip(*(x.tolist() for x in index.search(group))):
                spans, items = found[int(row_of[at])]
                spans.add((int(place_of[at]), int(place_of[at]) + group.shape[1]))
                items.update(owners[pattern])
    return n_words, found


def blocks(benchmark: DataFrame, max_words: int) -> Iterator[Patterns]:
    """Patterns of ``item_id`` and ``text`` rows, about ``max_words`` words at a time. There is one block at least."""
    items, size, any_yet = [], 0, False
    for item, text in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")), F.coalesce("text", F.lit(""))).toLocalIterator():
        items.append((item, word_hashes(text, ALPHANUMERIC)))
        size += len(items[-1][1])
        if size >= max_words:
            yield Patterns(items)
            items, size, any_yet = [], 0, True
    if items or not any_yet:
        yield Patterns(items)


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", max_block_words: int = 1_000_000) -> DataFrame:
    """``key``, ``n_words``, ``spans`` (merged word ranges) and ``items`` of every document."""
    kind = docs.schema[key].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def as_spans(found: list[tuple[int, int]]) -> list[dict]:
        return [{"start": a, "end": b} for a, b in merge(found)]

    def searched(shared):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_words, found = search_batch(batch[1], shared.value)
                rows = [found.get(i, ((), ())) for i in range(len(batch))]
                yield pa.RecordBatch.from_arrays([
                    batch[0], pa.array(n_words), pa.array([as_spans(s) for s, _ in rows], span),
                    pa.array([sorted(i) for _, i in rows], pa.list_(pa.string()))], [key, "n_words", "spans", "items"])
        return search

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [as_spans([(s["start"], s["end"]) for s in row]) for row in batch["spans"].to_pylist()]
            yield batch.set_column(2, "spans", pa.array(spans, span))

    schema = f"`{key}` {kind}, n_words bigint, spans {SPANS}, items array<string>"
    broadcast = docs.sparkSession.sparkContext.broadcast
    found = reduce(DataFrame.unionByName, [docs.select(key, "text").mapInArrow(searched(broadcast(patterns)), schema)
                                           for patterns in blocks(benchmark, max_block_words)])
    return found.groupBy(key).agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")).mapInArrow(merged, schema)


def is_contaminated():
    """True where benchmark passages cover a twentieth of a document's words or more."""
    return (n_hit() > 0) & (20 * n_hit() >= F.col("n_words"))


def n_hit():
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that benchmark passages contaminate."""
    rows = numbered(docs)
    bad = find_passages(rows, benchmark, "row_id").where(is_contaminated()).select(F.col("row_id").alias("bad_id"))
    return rows.join(bad, rows["row_id"] == bad["bad_id"], "left_anti").select("document.*")


def benchmark_passages(spark, data_root: str) -> DataFrame:
    """Benchmark words and items in every document."""
    docs, benchmark = (spark.read.parquet(f"{data_root}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_passages(docs, benchmark).select(
        "doc_id", "n_words", n_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
