"""Which tokens of two vocabularies cover the same text, and how often each pair meets.

Both encodings of a text end a token at many common bytes. Those ends cut the
text into groups that neither vocabulary crosses. They are found by a galloping
intersection: the shorter list of ends drives a search in doubling steps, then
by halves, into the longer one. The positions found also say which tokens
overlap, since they grow from end to end by the tokens that lie between.

A space between two other characters starts a token in both vocabularies, so
texts are encoded from space to space, each distinct part once, and very long
texts need no more memory at a time than short ones.

A null or empty text has no tokens, and neither has one whose tokens don't spell
it, such as a text with the character that stands for a space in one vocabulary.
Repeated rows count each.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.session import materialize

CUT = re.compile(r"(?<=\S) (?=\S)")
SEGMENT_CHARS = 1 << 18
#: Pairs of tokens that documents handled together hold. More lets them share more lookups and takes more memory.
BLOCK_LINKS = 1 << 23
#: Pairs of tokens that are handed on at a time, unless one text has more.
SENT_LINKS = 1 << 19
#: The cache is emptied beyond this. Half a million parts take about 50 MB more than an eighth of a million, and a quarter less time.
CACHED_PARTS, CACHED_TOKENS = 1 << 19, 1 << 21


class Vocabulary(NamedTuple):
    """``encode`` gives the token ids of each text with a space before it; ``spelled`` the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    spelled: list[bytes]


def byte_level(content: bytes) -> Vocabulary:
    """A byte-level vocabulary from the JSON file of the tokenizers library."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    # Printable characters of Latin-1 stand for their own byte, those from 256 on for the other bytes in order.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    model = Tokenizer.from_str(content.decode())
    model.encode_special_tokens = True
    spelled = [b""] * model.get_vocab_size()
    for token, i in model.get_vocab().items():
        spelled[i] = bytes(byte_of[c] for c in token)
    return Vocabulary(lambda texts: [e.ids for e in model.encode_batch([" " + t for t in texts], add_special_tokens=False)], spelled)


def sentence_pieces(content: bytes) -> Vocabulary:
    """A vocabulary of pieces from a SentencePiece model file. It puts the space before a text by itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=content)
    spelled = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), spelled)


def vocabulary_file(spark, path: str) -> tuple[str, bytes]:
    """Ending and content of a file, read through Spark, so ``path`` may lie in any store."""
    return os.path.splitext(path)[1], bytes(spark.read.format("binaryFile").load(path).first()["content"])


def read(file: tuple[str, bytes]) -> Vocabulary:
    """A vocabulary from a .json or a .model file."""
    return {".json": byte_level, ".model": sentence_pieces}[file[0]](file[1])


def gallop(short: np.ndarray, long: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each value of ``short``, the place of the first value in ``long`` that isn't below it.

    Both are sorted and end with the same value. ``start``: a place for each
    value that isn't behind the one looked for.
    """
    low, high, step = start.copy(), start.copy(), 1
    ahead = np.flatnonzero(long[high] < short)
    while len(ahead):
        low[ahead] = high[ahead] + 1
        high[ahead] = np.minimum(high[ahead] + step, len(long) - 1)
        step *= 2
        ahead = ahead[long[high[ahead]] < short[ahead]]
    wide = np.flatnonzero(low < high)
    while len(wide):
        middle = (low[wide] + high[wide]) // 2
        below = long[middle] < short[wide]
        low[wide] = np.where(below, middle + 1, low[wide])
        high[wide] = np.where(below, high[wide], middle)
        wide = wide[low[wide] < high[wide]]
    return low


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places ``start`` to ``start + size - 1`` of each pair, one after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def starts_of(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


class Side:
    """One vocabulary's tokens of the text parts encoded so far."""

    def __init__(self, vocabulary: Vocabulary, end: str):
        self.encode, self.spelled = vocabulary
        self.sizes = np.array([len(s) for s in self.spelled])
        # What an id looks like within a group, and as the group's last one.
        self.names = np.array([[f"{i}{mark}" for i in range(len(self.sizes))] for mark in (",", end)], object)
        self.clear()

    def clear(self) -> None:
        self.ids, self.starts = array("i"), array("q", [0])

    def add(self, parts: list[str]) -> list[bool]:
        """Encodes further parts and says of each whether its tokens spell it."""
        spelled = []
        for part, ids in zip(parts, self.encode(parts)):
            spelled.append(b"".join([self.spelled[i] for i in ids]) == b" " + part.encode())
            self.ids.extend(ids)
            self.starts.append(len(self.ids))
        return spelled

    def tokens(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of these parts, and how many each has."""
        starts = np.asarray(self.starts)
        sizes = starts[parts + 1] - starts[parts]
        return np.asarray(self.ids)[ranges(starts[parts], sizes)], sizes


class Aligned(NamedTuple):
    """Of one text: tokens on both sides, groups, their text and the overlapping pairs as left * right vocabulary + right."""

    n_left: int
    n_right: int
    n_groups: int
    groups: str
    links: np.ndarray


class Aligner:
    def __init__(self, left: Vocabulary, right: Vocabulary):
        self.left, self.right = Side(left, "|"), Side(right, ";")
        self.known: dict[str, int] = {}
        self.spelled = array("b")

    def numbers(self, parts: list[str]) -> np.ndarray:
        """The place of each part among those encoded."""
        if len(self.known) > CACHED_PARTS or len(self.left.ids) > CACHED_TOKENS:
            self.known, self.spelled = {}, array("b")
            self.left.clear()
            self.right.clear()
        new = [p for p in dict.fromkeys(parts) if p not in self.known]
        self.spelled.extend(a and b for a, b in zip(self.left.add(new), self.right.add(new)))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        return np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))

    def align(self, texts: list[str]) -> list[Aligned | None]:
        """Aligns texts that are laid end to end, so that each vocabulary has one list of ends. None: not spelled."""
        if not texts:
            return []
        parts = [CUT.split(t) for t in texts]
        numbers = self.numbers([p for own in parts for p in own])
        first = starts_of(np.array([len(p) for p in parts]))
        spelled = np.array(self.spelled, bool)[numbers]
        whole = np.array([spelled[a:b].all() for a, b in zip(first, first[1:])])
        numbers = numbers[np.repeat(whole, np.diff(first))]
        if not len(numbers):
            return [None] * len(texts)
        first = starts_of(np.where(whole, np.diff(first), 0))

        (left, in_left), (right, in_right) = self.left.tokens(numbers), self.right.tokens(numbers)
        ends = np.cumsum(self.left.sizes[left]), np.cumsum(self.right.sizes[right])
        counts, swap = (in_left, in_right), len(left) > len(right)
        short, long = int(swap), int(not swap)
        found = gallop(ends[short], ends[long], np.repeat(starts_of(counts[long])[:-1], counts[short]))
        common = ends[long][found] == ends[short]

        # A token of the short list overlaps all tokens from where the one before it ended to where it ends.
        since = np.concatenate([[0], (found + common)[:-1]])
        overlaps = found - since + 1
        pair = np.repeat(np.arange(len(found)), overlaps), ranges(since, overlaps)
        links = left[pair[short]] * len(self.right.sizes) + right[pair[long]]

        # Where groups end on each side, and where their tokens stand once both sides take turns.
        last = [np.flatnonzero(common), found[common]]
        last_left, last_right = last[short], last[long]
        sizes_left, sizes_right = np.diff(last_left, prepend=-1), np.diff(last_right, prepend=-1)
        written = np.empty(len(left) + len(right), object)
        at_end = np.zeros(len(left), np.int8), np.zeros(len(right), np.int8)
        at_end[0][last_left] = at_end[1][last_right] = 1
        before_right = np.repeat(np.cumsum(sizes_right) - sizes_right, sizes_left)
        written[np.arange(len(left)) + before_right] = self.left.names[at_end[0], left]
        written[np.arange(len(right)) + np.repeat(np.cumsum(sizes_left), sizes_right)] = self.right.names[at_end[1], right]

        in_text = [starts_of(c)[first] for c in (in_left, in_right)]
        groups, pairs = starts_of(common)[in_text[short]], starts_of(overlaps)[in_text[short]]
        written = written.tolist()
        return [Aligned(b - a, d - c, groups[i + 1] - groups[i], "".join(written[a + c : b + d])[:-1], links[pairs[i] : pairs[i + 1]]) if whole[i] else None
                for i, (a, b, c, d) in enumerate(zip(in_text[0], in_text[0][1:], in_text[1], in_text[1][1:]))]


def segments(text: str) -> Iterator[str]:
    """The text in parts of about SEGMENT_CHARS, without the spaces at which it is cut."""
    start = 0
    while cut := CUT.search(text, start + SEGMENT_CHARS):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


def joined(parts: list[Aligned | None]) -> Aligned:
    """The alignment of a text from those of its segments."""
    if not parts or any(p is None for p in parts):
        return Aligned(0, 0, 0, "", np.zeros(0, np.int64))
    if len(parts) == 1:
        return parts[0]
    return Aligned(*(sum(p[i] for p in parts) for i in range(3)), ";".join(p.groups for p in parts), np.concatenate([p.links for p in parts]))


def align_texts(texts: Iterable[str | None], aligner: Aligner) -> Iterator[Aligned]:
    """The alignment of each text, from at most two segments' length of text at a time."""
    waiting: list[list[str]] = []
    size = 0
    for text in texts:
        own = segments(text) if text else iter(())
        if len(text or "") > SEGMENT_CHARS:
            yield from short_texts(waiting, aligner)
            waiting, size = [], 0
            yield joined([aligner.align([s])[0] for s in own])
            continue
        waiting.append(list(own))
        size += len(text or "")
        if size > SEGMENT_CHARS:
            yield from short_texts(waiting, aligner)
            waiting, size = [], 0
    yield from short_texts(waiting, aligner)


def short_texts(texts: list[list[str]], aligner: Aligner) -> Iterator[Aligned]:
    found = iter(aligner.align([s for own in texts for s in own]))
    for own in texts:
        yield joined([next(found) for _ in own])


def align_tokens(docs: DataFrame, left: str, right: str, key: str = "doc_id") -> DataFrame:
    """``key``, n_left, n_right, n_groups, ``groups``, ``links`` and ``block`` of every row, for two vocabulary files.

    ``groups`` lists the ids of each group, as in ``17,4|9;5|8,2``: left ids, a
    bar, right ids, a semicolon. ``links`` has left id * right vocabulary size +
    right id for each two tokens that overlap. Rows with the same ``block`` were
    aligned together; `score_links` uses it.
    """
    spark, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()
    files = [vocabulary_file(spark, path) for path in (left, right)]
    short = len(read(files[0]).spelled) * len(read(files[1]).spelled) < 1 << 31
    shared = spark.sparkContext.broadcast(files)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*map(read, shared.value))
        block, in_block = TaskContext.get().partitionId() << 32, 0
        release_unused()
        for batch in batches:
            start, rows, size = 0, [], 0
            for row, one in enumerate(align_texts((text.as_py() for text in batch[1]), aligner)):
                rows.append(one)
                size += len(one.links)
                if size > SENT_LINKS or row == len(batch) - 1:
                    n_left, n_right, n_groups, groups, links = zip(*rows)
                    lists = pa.ListArray.from_arrays(pa.array(starts_of(np.array([len(x) for x in links])), pa.int32()), pa.array(np.concatenate(links), pa.int32() if short else pa.int64()))
                    yield pa.RecordBatch.from_arrays([
                        batch[0].slice(start, len(rows)), *(pa.array(x, pa.int64()) for x in (n_left, n_right, n_groups)), pa.array(groups, pa.string()),
                        lists, pa.array([block] * len(rows), pa.int64())], [key, "n_left", "n_right", "n_groups", "groups", "links", "block"])
                    in_block += size
                    start, rows, size = row + 1, [], 0
                    if in_block > BLOCK_LINKS:
                        block, in_block = block + 1, 0

    return docs.select(key, "text").mapInArrow(
        aligned, f"`{key}` {kind}, n_left bigint, n_right bigint, n_groups bigint, groups string, links array<{'int' if short else 'bigint'}>, block bigint")


def release_unused() -> None:
    """Gives back what Arrow keeps of earlier batches and tasks, since Python workers live on and would add it to theirs."""
    pa.default_memory_pool().release_unused()


def distinct_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """block, link and how often it occurs, for each block in a batch."""
    release_unused()
    for batch in batches:
        blocks, links = batch["block"].to_numpy(), batch["links"]
        cuts = [0, *np.flatnonzero(np.diff(blocks)) + 1, len(blocks)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                found, times = links.slice(a, b - a).flatten().value_counts().flatten()
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), blocks[a])), found.cast(pa.int64()), times], ["block", "link", "times"])


def row_sums(rows: pa.ListArray, known: np.ndarray, values: tuple[np.ndarray, ...]) -> np.ndarray:
    """How many links each row has, and the sum over them of each of ``values``, which belong to the sorted ``known``.

    Links are looked up SENT_LINKS at a time, across rows, so a long list takes little more memory than it has itself.
    """
    links, cuts = rows.flatten().to_numpy(), starts_of(rows.value_lengths().to_numpy())
    known = known.astype(links.dtype)
    until, before = np.zeros((len(values), len(cuts)), np.int64), np.zeros(len(values), np.int64)
    for start in range(0, len(links) + 1, SENT_LINKS):
        place = np.searchsorted(known, links[start : start + SENT_LINKS])
        own = slice(*np.searchsorted(cuts, [start, start + SENT_LINKS]))
        for i, value in enumerate(values):
            sums = starts_of(value[place].astype(np.int64))
            until[i, own] = before[i] + sums[cuts[own] - start]
            before[i] += sums[-1]
    return np.diff(np.vstack([cuts, until]))


def score_links(aligned: DataFrame, n_right: int) -> DataFrame:
    """Adds n_links, n_best and count_sum to a stored result of `align_tokens`, in place of ``links`` and ``block``.

    A link's count is how often its two ids overlap in all texts. ``count_sum``
    adds up the counts of a row's links; ``n_best`` is how many of them have the
    highest count of their right id. Each block asks for the counts of its
    distinct links, so what is shuffled is far less than one row per link.
    """
    asked = materialize(aligned.select("block", "links").mapInArrow(distinct_links, "block bigint, link bigint, times bigint"), "links")
    counts = asked.groupBy("link").agg(F.sum("times").alias("n")).withColumn("right", F.col("link") % F.lit(n_right))
    # One row for each id of the right vocabulary at most.
    highest = F.broadcast(counts.groupBy("right").agg(F.max("n").alias("highest")))
    counts = counts.join(highest, "right").select("link", "n", (F.col("n") == F.col("highest")).alias("best"))
    answers = asked.select("block", "link").join(counts, "link").select("block", "link", "n", "best")
    kept = [f for f in aligned.schema.fields if f.name not in ("links", "block")]

    def scored(rows: pa.Table, answered: pa.Table) -> pa.Table:
        release_unused()
        link, best, n = (answered[c].to_numpy() for c in ("link", "best", "n"))
        order = np.argsort(link)
        sums = [row_sums(batch["links"], link[order], (best[order], n[order])) for batch in rows.to_batches()]
        added = np.concatenate([np.zeros((3, 0), np.int64), *sums], axis=1)
        return pa.table([*(rows[f.name] for f in kept), *added], [*(f.name for f in kept), "n_links", "n_best", "count_sum"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return aligned.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scored, f"{schema}, n_links bigint, n_best bigint, count_sum bigint")


def default_vocabularies() -> tuple[str, str]:
    """Two vocabulary files in the folder that the environment variable TOKENIZER_DIR names."""
    return tuple("file://" + os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def document_alignment(spark, data_root: str, vocabularies: tuple[str, str] | None = None) -> DataFrame:
    """How two vocabularies' tokens overlap in every document."""
    left, right = vocabularies or default_vocabularies()
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = align_tokens(spark.read.parquet(f"{data_root}/documents.parquet"), left, right).select(
        "doc_id", F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), "n_groups", digest, "links", "block")
    return score_links(materialize(aligned, "aligned"), len(read(vocabulary_file(spark, right)).spelled))
