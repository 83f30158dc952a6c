"""Lines that repeat across documents, up to a few edits.

Equal lines of any length are grouped by their hash. A line within ``edits`` edits of another shares one of its ``edits`` + 1 equal
segments with it, at nearly the same place. Lines are therefore joined on
hashes of (segment number, line length, segment), for the few places and
lengths where a match can lie, and confirmed by edit distance. Groups of equal
or similar lines keep their first line, in order of doc_id and position.

Lines of up to 2 * ``edits`` * (``edits`` + 1) characters only repeat as exact
copies, as so many edits turn them into quite other lines. Blank lines part
paragraphs and never count as repeats. Null and empty texts have no lines.
Rows that share a doc_id are one document in `repeated_lines`; removal tells them
apart. Lines are told apart by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.llm.candidates import is_marked, mark, n_unlike, parities, similar_groups
from tripgrid.llm.rows import numbered
from tripgrid.llm.words import Substrings, mix
from tripgrid.session import materialize

EDITS = 2
PIECE_CHARS = 200_000
#: Lengths of the runs of characters in a line's sketch, and 64-bit words for each.
GRAMS = ((1, 1), (2, 8), (3, 8))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class Lines:
    """Lines of at least ``min_chars`` characters of some texts, as ranges of one array of code points. Blank lines are left out."""

    def __init__(self, texts: list[str], min_chars: int):
        chars = code_points("\n".join(texts))
        ends = np.append(np.flatnonzero(chars == 10), len(chars))
        starts = np.concatenate([[0], ends[:-1] + 1])
        counts = np.array([text.count("\n") + 1 for text in texts])
        place = np.arange(len(ends)) - np.repeat(np.cumsum(counts) - counts, counts)
        visible = np.concatenate([[0], np.cumsum((chars != 32) & ((chars < 9) | (chars > 13)))])
        kept = (ends - starts >= min_chars) & (visible[ends] > visible[starts])
        self.row, self.place = np.repeat(np.arange(len(texts)), counts)[kept], place[kept]
        self.starts, self.ends, self.chars = starts[kept], ends[kept], chars
        self.parts = Substrings(chars.astype(np.uint64) + np.uint64(1))
        self.ids = self.parts.hashes(self.starts, self.ends).view(np.int64)


def sketch(line: np.ndarray) -> np.ndarray:
    """Parities of a line's single characters, pairs and triples, from its code points."""
    chars, parts = line.astype(np.uint64), []
    for size, n_words in GRAMS:
        grams = mix(chars[: len(chars) - size + 1] + np.uint64(1))
        for i in range(1, size):
            grams = mix(grams + chars[i : len(chars) - size + 1 + i])
        parts.append(parities(grams, n_words))
    return np.concatenate(parts)


def can_match(edits: int):
    """Whether two sketches allow ``edits`` edits: one edit takes and adds at most n runs of n characters."""

    def close(x: Column, y: Column) -> Column:
        held, first = F.lit(True), 0
        for size, n_words in GRAMS:
            held &= n_unlike(x, y, range(first, first + n_words)) <= 2 * size * edits
            first += n_words
        return held

    return close


def pieces(texts: pa.Array, min_chars: int) -> Iterator[tuple[int, Lines]]:
    """(first row, lines) of slices of a text column."""
    own, first, size = [], 0, 0
    for row, text in enumerate(texts):
        own.append(text.as_py() or "")
        size += len(own[-1])
        if size > PIECE_CHARS or row == len(texts) - 1:
            yield first, Lines(own, min_chars)
            own, first, size = [], row + 1, 0


def segment_keys(lines: Lines, chosen: np.ndarray, edits: int) -> np.ndarray:
    """Keys of the chosen lines, a row each: where a segment of a similar line that is no longer can lie.

    With equal lengths and no shift these are the line's own segments.
    """
    starts, size, keys = lines.starts[chosen], (lines.ends - lines.starts)[chosen], []
    for less in range(edits + 1):
        short, long = (size - less) // (edits + 1), (size - less) % (edits + 1)
        for i in range(edits + 1):
            first = i * short + np.maximum(0, i - (edits + 1 - long))
            length = short + (i >= edits + 1 - long)
            for shift in range(max(-i, less - (edits - i)), min(i, less + edits - i) + 1):
                at = starts + first + shift
                keys.append(mix(lines.parts.hashes(at, at + length) + ((size - less) * (edits + 1) + i).astype(np.uint64)))
    return np.stack(keys, 1).view(np.int64) if keys else np.zeros((0, 0), np.int64)


def within(left: list[str], right: list[str], edits: int) -> np.ndarray:
    """Whether each pair is at most ``edits`` edits apart.

    Bit b of state d says that the first i characters on the left and the first
    i + b - edits on the right are at most d edits apart. All pairs take step i
    together.
    """
    result, width = np.zeros(len(left), bool), 2 * edits + 1
    sizes = np.array([(len(a), len(b)) for a, b in zip(left, right)]).reshape(-1, 2)
    order = np.argsort(sizes.max(1), kind="stable")
    for chosen in np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes.max(1)[order]) >> 20)) + 1):
        if not len(chosen):
            continue
        longest = int(sizes[chosen].max())
        x, y = np.zeros((longest, len(chosen)), np.uint32), np.full((longest + width, len(chosen)), 1 << 30, np.uint32)
        for k, i in enumerate(chosen):
            x[: sizes[i, 0], k], y[edits : edits + sizes[i, 1], k] = code_points(left[i]), code_points(right[i])
        # With d edits the right side may already be up to d characters ahead.
        state = [np.full(len(chosen), ((1 << (d + 1)) - 1) << edits & (1 << width) - 1, np.uint32) for d in range(edits + 1)]
        target = sizes[chosen, 1] - sizes[chosen, 0] + edits
        for i in range(longest + 1):
            now = sizes[chosen, 0] == i
            if now.any():
                near = (target >= 0) & (target < width)
                result[chosen[now]] = (near & (state[edits] >> np.clip(target, 0, width - 1).astype(np.uint32) & 1 == 1))[now]
            if i == longest:
                break
            same = sum(((x[i] == y[i + b]).astype(np.uint32) << np.uint32(b)) for b in range(width))
            before, state = state, [state[0] & same]
            for d in range(1, edits + 1):
                state.append((before[d] & same | before[d - 1] | before[d - 1] >> 1 | state[d - 1] << 1) & np.uint32((1 << width) - 1))
    return result


def repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """doc_id and ``places`` (line numbers from 0, ascending) of the lines that repeat an earlier line."""
    min_chars = 2 * edits * (edits + 1) + 1
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, lines in pieces(batch[1], 1):
                yield pa.RecordBatch.from_arrays([pa.array(lines.ids), batch[0].take(pa.array(lines.row + first)), pa.array(lines.place)], ["id", "doc_id", "place"])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task gives the keys of equal lines once in a batch."""
        for batch in batches:
            seen = np.zeros(0, np.int64)
            for _, lines in pieces(batch[1], min_chars):
                ids, chosen = np.unique(lines.ids, return_index=True)
                new = ~np.isin(ids, seen)
                seen = np.concatenate([seen, ids[new]])
                keys = segment_keys(lines, chosen[new], edits)
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(ids[new], keys.shape[1]))], ["band", "id"])

    keys = texts.mapInArrow(keyed, "band bigint, id bigint")
    # One shuffle: sort by key, then keep the keys of several lines.
    own = Window.partitionBy("band")
    several = keys.select("band", "id", (F.min("id").over(own) != F.max("id").over(own)).alias("several"))
    shared = materialize(several.where("several").select("band", "id").distinct(), "shared_segments")
    groups = similar_groups(shared, full_lines(texts, shared, min_chars),
                            lambda left, right: within(left.to_pylist(), right.to_pylist(), edits),
                            can_match(edits))

    lines = materialize(texts.mapInArrow(located, f"id bigint, doc_id {kind}, place bigint"), "lines")
    lines = lines.join(groups, lines["id"] == groups["node"], "left").select(F.coalesce("label", "id").alias("line"), "doc_id", "place")
    firsts = lines.groupBy("line").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return lines.join(firsts, "line").where(~F.struct("doc_id", "place").eqNullSafe(F.col("first"))) \
        .groupBy("doc_id").agg(F.sort_array(F.collect_set("place")).alias("places"))


def full_lines(texts: DataFrame, ids: DataFrame, min_chars: int) -> DataFrame:
    """``id``, ``item`` (the text) and ``sketch`` of the lines with these ids, and of few others."""
    marks = mark(ids.select("id"))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, lines in pieces(batch[1], min_chars):
                ids, chosen = np.unique(lines.ids, return_index=True)
                keep = is_marked(marks.value, ids)
                own = [lines.chars[lines.starts[i] : lines.ends[i]] for i in chosen[keep]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[keep]), pa.array([x.tobytes().decode("utf-32-le", "surrogatepass") for x in own], pa.string()),
                    pa.array([sketch(x) for x in own], pa.list_(pa.int64()))], ["id", "item", "sketch"])

    return materialize(texts.mapInArrow(marked, "id bigint, item string, sketch array<bigint>").dropDuplicates(["id"]), "marked_lines")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines. A document that loses all its text goes."""
    rows = numbered(docs)
    found = repeated_lines(rows.select(F.col("row_id").alias("doc_id"), "text")).select(F.col("doc_id").alias("found_id"), "places")
    lines = F.split("text", "\n")
    rest = F.array_join(F.transform(F.array_except(F.sequence(F.lit(0).cast("long"), F.size(lines) - F.lit(1).cast("long")), "places"),
                                    lambda i: F.get(lines, i.cast("int"))), "\n")
    joined = rows.join(found, rows["row_id"] == found["found_id"], "left")
    joined = joined.withColumn("text", F.when(F.col("places").isNull(), F.col("text")).otherwise(rest))
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return joined.where(F.col("places").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*(
        F.when(F.col("places").isNull(), F.col(f"document.`{c}`")).otherwise(new[c].cast(docs.schema[c].dataType)).alias(c) if c in new
        else F.col(f"document.`{c}`") for c in docs.columns))


def line_repeats(spark, data_root: str) -> DataFrame:
    """Every document's number of lines, and the lines that repeat an earlier line of the corpus."""
    docs = spark.read.parquet(f"{data_root}/documents.parquet").select("doc_id", "text")
    found = repeated_lines(docs).select(F.col("doc_id").alias("found_id"), "places")
    counts = docs.select("doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long").alias("n_lines"))
    return counts.join(found, counts["doc_id"].eqNullSafe(found["found_id"]), "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_repeated"), F.coalesce("places", F.array().cast("array<bigint>")).alias("places"))
