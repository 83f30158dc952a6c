"""Tokens per section of a document, from one encoding of the whole text.

Encoding sections apart gives other tokens at their borders and costs one call
each. Here the whole text is encoded once, the tokens' byte ranges are joined
with the sections' ranges, and a token that crosses a border belongs to the
section that holds its first byte.

A section is a line with its line feed. A null or empty text has one empty
section without tokens. Repeated rows are counted each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tripgrid.llm.secret_scan import default_vocabulary, read_ranks, tokenizer


def section_starts(text: bytes) -> np.ndarray:
    """Byte offsets at which lines begin."""
    starts = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.concatenate([[0], starts[starts < len(text)]])


def attribute(ids: list[int], sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Tokens per section: each token counts where its first byte lies."""
    ends = np.cumsum(sizes[np.asarray(ids, np.int64)])
    firsts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    return np.diff(np.append(np.searchsorted(firsts, starts), len(firsts)))


def token_sizes(encoding: tiktoken.Encoding) -> np.ndarray:
    """Bytes of each token."""
    sizes = np.zeros(encoding.n_vocab, np.int64)
    for token in encoding.token_byte_values():
        sizes[encoding.encode_single_token(token)] = len(token)
    return sizes


#: The encoder's split pattern runs out of stack on very long blanks. They are always one piece,
#: but for the last one before a word. Python alone counts four control characters as blanks.
BLANKS = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def encode(text: str, encoding: tiktoken.Encoding) -> list[int]:
    """The tokens of a text of any length."""
    ids, place = [], 0
    for m in BLANKS.finditer(text):
        end = m.end() - (m.end() < len(text))
        ids += encoding.encode_ordinary(text[place : m.start()]) + encoding._encode_single_piece(text[m.start() : end])
        place = end
    return ids + encoding.encode_ordinary(text[place:])


def count_tokens(docs: DataFrame, ranks: bytes, key: str = "doc_id") -> DataFrame:
    """``key``, ``section`` (from 0), ``start_byte``, ``n_tokens`` for each section of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = docs.schema[key].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(shared.value)
        sizes = token_sizes(encoding)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                starts, counts = [], []
                for value in part[1]:
                    text = value.as_py() or ""
                    starts.append(section_starts(text.encode()))
                    counts.append(attribute(encode(text, encoding), sizes, starts[-1]))
                lengths = [len(s) for s in starts]
                yield pa.RecordBatch.from_arrays([
                    part[0].take(pa.array(np.repeat(np.arange(len(part)), lengths))),
                    pa.array(np.concatenate([np.arange(n) for n in lengths])),
                    pa.array(np.concatenate(starts)), pa.array(np.concatenate(counts)),
                ], [key, "section", "start_byte", "n_tokens"])

    return docs.select(key, "text").mapInArrow(counted, f"`{key}` {kind}, section bigint, start_byte bigint, n_tokens bigint")


def section_tokens(spark, data_root: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every line of every document. ``vocabulary``: see `default_vocabulary`."""
    return count_tokens(spark.read.parquet(f"{data_root}/documents.parquet"), read_ranks(spark, vocabulary or default_vocabulary()))
