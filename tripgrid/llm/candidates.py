"""Groups of similar items from keys that similar items share.

Comparing all items of a key would grow with the square of its group. Here the
items of a key are compared with one of them, the hub, and the confirmed links
are grouped. Keys that still hold several groups get other hubs in the next
turns, for as long as these find links. In the end, items that no hub has joined
are compared with all items of the other groups of their key, so no pair is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.operators.duplicates import components
from tripgrid.session import materialize

MARKS = 1 << 25
TURNS = 4
#: Another hub follows only if the last one was similar to this share of what it was compared with.
WORTHWHILE = 0.01


def mark(numbers: DataFrame) -> Broadcast:
    """A bit map of 4 MB that has the bits of all values of a bigint column, and few others.

    It keeps rows out of later steps that cannot matter; a join does the rest.
    """
    place = F.pmod(F.col(numbers.columns[0]), F.lit(MARKS)).alias("place")
    bits = numbers.select(place).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).toPandas()
    marks = np.zeros(MARKS // 64, np.int64)
    marks[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    return numbers.sparkSession.sparkContext.broadcast(marks)


def is_marked(marks: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    place = numbers % MARKS
    return marks[place >> 6] >> (place & 63) & 1 == 1


def parities(hashes: np.ndarray, words: int) -> np.ndarray:
    """For each of 64 * ``words`` parts of all possible hashes, whether an odd number of these is in it."""
    bits = np.bincount((hashes >> np.uint64(7)) % np.uint64(64 * words), minlength=64 * words) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def n_unlike(x: Column, y: Column, places: range) -> Column:
    """How many parities differ in these places of two arrays. Each hash that only one side has changes one."""
    return sum((F.bit_count(x[i].bitwiseXOR(y[i])) for i in places), F.lit(0)).cast("long")


def confirm(pairs: DataFrame, items: DataFrame, similar: Callable[[pa.Array, pa.Array], np.ndarray]) -> DataFrame:
    """Those of the pairs (a, b) whose items are similar."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = pa.array(similar(batch["left"], batch["right"]), pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(held)

    left, right = (items.select(F.col("id").alias(i), F.col("item").alias(name)) for i, name in (("a", "left"), ("b", "right")))
    return materialize(pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
                       .mapInArrow(compared, pairs.select("a", "b").schema), "links")


def sift(pairs: DataFrame, items: DataFrame, close: Callable[[Column, Column], Column]) -> tuple[DataFrame, DataFrame]:
    """The pairs (a, b) whose sketches are close, and the items of these pairs and few others.

    A sketch takes a small part of an item's room, so large items of pairs that can't be similar stay where they are.
    """
    left, right = (items.select(F.col("id").alias(i), F.col("sketch").alias(f"{i}_sketch")) for i in ("a", "b"))
    near = materialize(pairs.join(left, "a").join(right, "b").where(close(F.col("a_sketch"), F.col("b_sketch"))).select("a", "b"), "near_pairs")
    marks = mark(near.select(F.explode(F.array(F.xxhash64("a"), F.xxhash64("b")))))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.filter(pa.array(is_marked(marks.value, batch["mark"].to_numpy())))
            yield own.select(["id", "item"])

    own = items.select("id", "item", F.xxhash64("id").alias("mark"))
    return near, materialize(own.mapInArrow(marked, own.drop("mark").schema), "near_items")


def similar_groups(shared: DataFrame, items: DataFrame, similar: Callable[[pa.Array, pa.Array], np.ndarray],
                   close: Callable[[Column, Column], Column], large: bool = False) -> DataFrame:
    """(node, label) of every item with a confirmed link; label is the smallest id of its group.

    ``shared``: ``band`` and ``id`` of keys with several items. ``items``: ``id``,
    ``item`` and ``sketch`` of all of these. ``similar`` compares two columns of
    items. ``close`` is true for the sketches of all similar items. The last turn,
    where the number of rows doesn't bind that of pairs, makes no other pairs.
    With ``large`` items, the other turns compare sketches first, too.
    """
    member, links, tried = shared.select("band", "id", F.col("id").alias("label")), None, None
    turn, by_hub = 0, True
    while True:
        if by_hub:
            # The first hub is the smallest id, which is the same for many keys of a group.
            order = F.xxhash64("id", "band", F.lit(turn)) if turn else F.lit(0).cast("long")
            hub = F.min(F.struct(order.alias("order"), "id", "label"))
            other = member.groupBy("band").agg(hub.alias("hub")).select("band", "hub.*").drop("order")
            wanted = F.col("label") != F.col("other_label")
        else:
            member = materialize(member.join(items.select("id", "sketch"), "id"), "sketched")
            other = member
            wanted = (F.col("label") < F.col("other_label")) & close(F.col("sketch"), F.col("other_sketch"))
        other = other.select("band", *(F.col(c).alias(f"other_{c}") for c in other.columns if c != "band"))
        pairs = member.join(other, "band").where(wanted).select(
            F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()
        pairs = materialize(pairs.join(tried, ["a", "b"], "left_anti") if tried else pairs, "pairs")
        found = confirm(*(sift(pairs, items, close) if large else (pairs, items)), similar)
        tried, links = (tried.unionByName(pairs), links.unionByName(found)) if tried else (pairs, found)
        n_found = found.count()
        if n_found or not turn:
            groups = components(links, "a", "b")
        if not by_hub:
            return groups
        turn += 1
        by_hub = turn < TURNS and n_found > WORTHWHILE * pairs.count()
        member = member.drop("label").join(groups, member["id"] == groups["node"], "left").select(
            "band", "id", F.coalesce("label", "id").alias("label"))
        split = member.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("band")
        member = materialize(member.join(split, "band"), "split_bands")
        if member.isEmpty():
            return groups
