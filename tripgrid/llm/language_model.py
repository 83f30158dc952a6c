"""A word-pair language model by deleted interpolation, and the texts' scores under it.

A word's probability mixes its share after the word before it, its share of all
words, and an even share. The mixture weights depend on how often the word
before was seen. They are learnt by expectation-maximisation on a tenth of the
training documents, with counts from the rest.

The model is never in one place. Documents are dealt into chunks. Each chunk
asks once for every word and word pair that it holds, as sorted 64-bit hashes
cut into key ranges. The task of a range adds up the chunks' counts and answers
each chunk with the totals, in the order of its question.

A null or empty text is the end token alone. Rows that repeat are scored each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.words import mix, words
from tripgrid.session import materialize

CHUNK_BYTES = 8 << 20
END = np.uint64(0x632BE59BD9B4E019)
ONE = np.uint64(1)
STEPS = 4  # of a doubling, in the statistics for the weights


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, with an end after each text, and each text's number of tokens."""
    found, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for piece in words(texts):
        found.append(np.insert(piece.hashes, piece.bounds[1:], END))
        sizes.append(np.diff(piece.bounds) + 1)
    return np.concatenate(found), np.concatenate(sizes)


def events(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys of words (even) and word pairs (odd), and the places of each token's two keys.

    The end of a text is the word before the next text's first.
    """
    before = np.concatenate([[END], found[:-1]])
    keys, place = np.unique(np.concatenate([found & ~ONE, mix(mix(before) + found) | ONE]), return_inverse=True)
    return keys, place[: len(found)], place[len(found) :]


def pack(values: np.ndarray) -> bytes:
    """Bytes of numbers, all first bytes first, which compresses well where neighbours are alike."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def learn_weights(bucket: np.ndarray, ratios: np.ndarray, times: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Mixture weights (even, word, pair) of each bucket by expectation-maximisation.

    ``ratios``: the three probabilities of each event, up to a common factor.
    A bucket without events gives all weight to the first two.
    """
    weights = np.full((64, 3), 1 / 3)
    weights[np.bincount(bucket, minlength=64) == 0] = [0.5, 0.5, 0]
    for _ in range(rounds):
        part = weights[bucket] * ratios
        part *= (times / part.sum(1))[:, None]
        total = np.stack([np.bincount(bucket, part[:, k], 64) for k in range(3)], 1) + 1e-3
        weights = np.where(total.sum(1, keepdims=True) > 0.01, total / total.sum(1, keepdims=True), weights)
    return weights


def bucket_of(seen: np.ndarray) -> np.ndarray:
    return np.log2(seen + 1).astype(np.int64)


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``key``, n_tokens, n_known, train_tokens, base_score and score of every row.

    The model learns from the rows where ``training`` is true. ``base_score``
    uses word counts plus one, ``score`` the mixture.
    """
    kind = docs.schema[key].dataType.simpleString()
    place = F.xxhash64(key, "text")
    rows = docs.select(F.col(key).alias("id"), "text", F.coalesce(training, F.lit(False)).alias("training"), place.alias("place"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // chunk_bytes + 1
    fold = chunks // 10 + 1
    # Chunks from 0 on hold the documents for the counts, those below 0 the tenth for the weights.
    for_weights = F.col("training") & (F.pmod(F.shiftright("place", 40), F.lit(10)) == 0)
    rows = rows.select("id", "text", "training", F.when(for_weights, -1 - F.pmod("place", F.lit(fold))).otherwise(F.pmod("place", F.lit(chunks))).alias("chunk"))
    borders = np.array([(i << 64) // chunks for i in range(1, chunks)], np.uint64)

    def ask(table: pa.Table) -> pa.Table:
        found, sizes = tokens(table["text"].combine_chunks())
        keys, word, pair = events(found)
        counted = np.repeat(table["training"].to_numpy(), sizes)
        counts = np.bincount(np.concatenate([word[counted], pair[counted]]), minlength=len(keys)).astype(np.uint32)
        cuts = [0, *np.searchsorted(keys, borders), len(keys)]
        own = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        return pa.table({"part": pa.array([i for i, *_ in own], pa.int64()), "chunk": pa.array([table["chunk"][0].as_py()] * len(own), pa.int64()),
                         "keys": pa.array([pack(keys[a:b]) for _, a, b in own], pa.binary()), "counts": pa.array([pack(counts[a:b]) for _, a, b in own], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        """Totals of the key range: of all training documents, and without the tenth for the weights."""
        asked = [unpack(x.as_py(), np.uint64) for x in table["keys"]]
        keys, place = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.concatenate([unpack(x.as_py(), np.uint32) for x in table["counts"]])
        early = np.repeat(table["chunk"].to_numpy() < 0, [len(x) for x in asked])
        total = np.bincount(place, counts, len(keys)).astype(np.uint64)
        fewer = total - np.bincount(place[early], counts[early], len(keys)).astype(np.uint64)
        is_word = keys & ONE == 0
        cuts = np.cumsum([len(x) for x in asked])[:-1]
        return pa.table({
            "chunk": table["chunk"], "part": table["part"],
            "total": pa.array([pack(x) for x in np.split(total[place], cuts)], pa.binary()),
            "fewer": pa.array([pack(x) if c < 0 else None for x, c in zip(np.split(fewer[place], cuts), table["chunk"].to_pylist())], pa.binary()),
            # The range's own sums stand in its first row.
            **{name: pa.array([int(v)] + [0] * (len(asked) - 1), pa.int64()) for name, v in (
                ("n", total[is_word].sum()), ("v", (total[is_word] > 0).sum()), ("fewer_n", fewer[is_word].sum()), ("fewer_v", (fewer[is_word] > 0).sum()))}})

    answers = rows.groupBy("chunk").applyInArrow(ask, "part bigint, chunk bigint, keys binary, counts binary").groupBy("part").applyInArrow(
        answer, "chunk bigint, part bigint, total binary, fewer binary, n bigint, v bigint, fewer_n bigint, fewer_v bigint")
    answers = materialize(answers, "totals")
    n, v, fewer_n, fewer_v = (int(x or 0) for x in answers.agg(*(F.sum(c) for c in ("n", "v", "fewer_n", "fewer_v"))).first())

    def chances(texts: pa.Array, answered: pa.Table, column: str, n: int, v: int):
        """Per token: times seen, times the word before was seen, and the three probabilities."""
        found, sizes = tokens(texts)
        _, word, pair = events(found)
        totals = np.concatenate([unpack(x.as_py(), np.uint64) for x in answered.sort_by("part")[column]]).astype(float)
        seen = totals[word]
        before = np.concatenate([[totals[word[np.flatnonzero(found == END)[0]]]], seen[:-1]])
        return sizes, seen, before, np.stack([np.full(len(seen), 1 / (v + 1)), seen / max(n, 1), totals[pair] / np.maximum(before, 1)], 1)

    def weigh(table: pa.Table, answered: pa.Table) -> pa.Table:
        _, _, before, p = chances(table["text"].combine_chunks(), answered, "fewer", fewer_n, fewer_v)
        steps = np.where(p > 0, np.round(STEPS * np.log2(np.where(p > 0, p, 1) / p[:, :1])), -10_000).astype(np.int64)
        kinds, times = np.unique(np.column_stack([bucket_of(before), steps[:, 1:]]), axis=0, return_counts=True)
        return pa.table({"bucket": kinds[:, 0], "word": kinds[:, 1], "pair": kinds[:, 2], "times": times})

    # Events with the same rounded probabilities are one row: some ten thousand at most, for any corpus.
    kinds = rows.where("chunk < 0").groupBy("chunk").cogroup(answers.where("chunk < 0").groupBy("chunk")).applyInArrow(
        weigh, "bucket bigint, word bigint, pair bigint, times bigint").groupBy("bucket", "word", "pair").agg(F.sum("times").alias("times")).toPandas()
    ratios = np.column_stack([np.ones(len(kinds)), *(np.where(kinds[c] == -10_000, 0, 2.0 ** (kinds[c] / STEPS)) for c in ("word", "pair"))])
    weights = learn_weights(kinds["bucket"].to_numpy(np.int64), ratios, kinds["times"].to_numpy(float))

    def score(table: pa.Table, answered: pa.Table) -> pa.Table:
        sizes, seen, before, p = chances(table["text"].combine_chunks(), answered, "total", n, v)
        starts = np.cumsum(sizes) - sizes
        return pa.table({
            key: table["id"], "n_tokens": sizes, "n_known": np.add.reduceat((seen > 0).astype(np.int64), starts), "train_tokens": np.full(len(sizes), n),
            "base_score": np.add.reduceat(np.log10((seen + 1) / (n + v + 1)), starts),
            "score": np.add.reduceat(np.log10((weights[bucket_of(before)] * p).sum(1)), starts)})

    return rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, f"`{key}` {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_scores(spark, data_root: str) -> DataFrame:
    """Log probability of every document, learnt from six sevenths of them."""
    docs = spark.read.parquet(f"{data_root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
