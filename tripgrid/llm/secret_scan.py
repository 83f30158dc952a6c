"""Secrets in texts: fixed patterns, and random strings found by token efficiency.

A tokenizer learnt from ordinary text needs few tokens for words and many for
random characters. Long runs of letters, digits and separators that average few
characters per token are therefore reported, unless they are digests, UUIDs or
numbers.

A null text is an empty one. Spans count code points, with the end exclusive.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Split pattern of the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
#: Shorter runs need a digit, since rare long words also take many tokens.
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9]|[A-Za-z+/_=-]{20})[A-Za-z0-9+/_=-]{16,}")
#: A run that holds other secrets is judged by what is left of it, from this many characters on.
LEFT = 12
#: Digests of 128 to 512 bits, UUIDs, and plain numbers.
KNOWN = re.compile(r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
                   r"|(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})|[0-9+/_=-]+")


def default_vocabulary() -> str:
    """A byte-level rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(spark, path: str) -> bytes:
    """A vocabulary file's content, read through Spark, so ``path`` may lie in any store."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file: lines of a base64 token and its rank."""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def outside(text: str, runs: Iterable[re.Match], spans: list[tuple[int, int, int]]) -> Iterator[tuple[re.Match, str]]:
    """Each run with its characters outside all spans. Both are walked once, in order."""
    held: list[list[int]] = []
    for start, _, end in sorted(spans):
        if held and start <= held[-1][1]:
            held[-1][1] = max(held[-1][1], end)
        else:
            held.append([start, end])
    at = 0
    for run in runs:
        while at < len(held) and held[at][1] <= run.start():
            at += 1
        left, place = [], run.start()
        while at < len(held) and held[at][0] < run.end():
            left.append(text[place : held[at][0]])
            place = held[at][1]
            if place > run.end():
                break
            at += 1
        yield run, "".join(left) + text[place : run.end()]


def find_spans(text: str, encoding: tiktoken.Encoding, max_chars_per_token: float = 2.0) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets, in order; ``kind`` is a place in KINDS."""
    lowered = text.lower()
    spans = []
    if any(word in lowered for word in KEYWORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for m, left in outside(text, RUN.finditer(text), spans[:]):
        if len(left) >= LEFT and not KNOWN.fullmatch(m[0]) and len(left) <= max_chars_per_token * len(encoding.encode_ordinary(left)):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def scan(docs: DataFrame, ranks: bytes, key: str = "doc_id", max_chars_per_token: float = 2.0) -> DataFrame:
    """``key`` and ``spans`` (kind, start, end) of every row. ``ranks``: a vocabulary of a few MB at most."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = docs.schema[key].dataType.simpleString()

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(shared.value)
        fields = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(text.as_py() or "", encoding, max_chars_per_token)]
                    for text in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(rows, pa.list_(fields))], [key, "spans"])

    return docs.select(key, "text").mapInArrow(scanned, f"`{key}` {kind}, spans array<struct<kind string, start bigint, end bigint>>")


def secret_spans(spark, data_root: str, vocabulary: str | None = None) -> DataFrame:
    """Counts and spans of the secrets in every document.

    ``vocabulary`` is a rank file; see `default_vocabulary`.
    """
    found = scan(spark.read.parquet(f"{data_root}/documents.parquet"), read_ranks(spark, vocabulary or default_vocabulary()))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        joined("spans").alias("spans"), count("random"))
