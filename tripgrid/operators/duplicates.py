"""Near-duplicate listings: cosine self-join over stored vectors, and the
connected components of the resulting pairs.

Exact detection packs the points into blocks of about `tile_size` vectors and
compares every pair of blocks by a matrix product (numpy). Blocks are written
once and each task reads the ones that it compares, so the work grows with the
square of the collection, but what is shuffled and written only with its size.
Each pair of blocks gives only scores at or above the threshold, and of these
each point's best `limit`, so that many equal vectors don't give all their
pairs. No product is larger than two blocks.

The approximate variant first buckets points by random-hyperplane signatures
(Charikar's SimHash, several independent tables) and compares the points of
each bucket in the same way, so work grows with bucket sizes rather than with
the square of the collection. Each point is sent to one bucket a table, however
many candidates it meets there. Oversized buckets are split into tiles.

Per-listing caps (`limit` nearest, self included) use a row-number filter that
Spark turns into a partial top-k before the shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.session import materialize

THRESHOLD = 0.95
LIMIT = 500
TILE_SIZE = 2048
#: Files that the blocks of vectors are written to at most.
MOST_FILES = 64
PAIR_COLUMNS = ("p_key", "q_key", "property_id", "duplicate_id", "score")
PAIR_SCHEMA = "p_key string, q_key string, property_id string, duplicate_id string, score double"


def keyed_points(vectors: DataFrame) -> DataFrame:
    """Points with a listing id, each with a stable point key."""
    pts = vectors.where(F.col("property_id").isNotNull() & F.col("vector").isNotNull())
    key = F.sha2(F.concat_ws("\u0001", F.col("property_id"), F.to_json(F.col("vector"))), 256)
    return pts.select(key.alias("key"), "property_id", "vector")


def best_columns(scores: np.ndarray, threshold: float, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of each row's ``limit`` highest scores from ``threshold`` on; of equal ones, the first."""
    wanted = scores >= threshold
    for row in np.flatnonzero(wanted.sum(1) > limit):
        columns = np.flatnonzero(wanted[row])
        wanted[row, columns[np.argsort(-scores[row, columns], kind="stable")[limit:]]] = False
    return np.nonzero(wanted)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matches(left: tuple, right: tuple, same: bool, threshold: float, limit: int) -> list[pd.DataFrame]:
    """Each point's best matches among the other points of two sets. No other can be among its best ``limit`` overall.

    A set is its keys, listing ids and unit vectors, sorted by listing id and key. With ``same``, both are one set.
    """
    close = left[2].astype(np.float32) @ right[2].astype(np.float32).T >= threshold - 1e-4
    if same:
        np.fill_diagonal(close, False)
    # Only points with a match in sight are scored in double precision.
    rows, columns = np.flatnonzero(close.any(1)), np.flatnonzero(close.any(0))
    if not len(rows):
        return []
    # Rounded, so that equal vectors tie wherever they stand in the product.
    scores = np.round(left[2][rows] @ right[2][columns].T, 12)
    if same:
        scores[rows[:, None] == columns] = -np.inf

    def found(p: tuple, q: tuple, p_at: np.ndarray, q_at: np.ndarray, scores: np.ndarray) -> pd.DataFrame:
        i, j = best_columns(scores, threshold - 1e-9, limit)
        return pd.DataFrame({"p_key": p[0][p_at[i]], "q_key": q[0][q_at[j]], "property_id": p[1][p_at[i]],
                             "duplicate_id": q[1][q_at[j]], "score": scores[i, j]})

    one_way = found(left, right, rows, columns, scores)
    return [one_way] if same else [one_way, found(right, left, columns, rows, scores.T)]


def _all_matches(parts: list[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(parts) if parts else pd.DataFrame({c: pd.Series(dtype="float64" if c == "score" else object) for c in PAIR_COLUMNS})


def _block_product(threshold: float, limit: int):
    def points(row, side: str) -> tuple:
        keys = getattr(row, f"{side}_keys")
        return keys, getattr(row, f"{side}_ids"), _unit(getattr(row, f"{side}_vectors").reshape(len(keys), -1))

    def run(batches):
        for pdf in batches:
            for row in pdf.itertuples():
                yield _all_matches(_matches(points(row, "a"), points(row, "b"), row.a_tile == row.b_tile, threshold, limit))

    return run


def tiled_pairs(points: DataFrame, group_col: str | None, threshold: float, tile_size: int, limit: int = LIMIT) -> DataFrame:
    """Each point's ``limit`` best (p, q) with cosine >= threshold, other than itself, in every pair of tiles of each group (or overall)."""
    if group_col:
        return _grouped_pairs(points.withColumnRenamed(group_col, "bucket"), threshold, tile_size, limit)
    tiles = max(1, -(-points.count() // tile_size))
    packed = points.withColumn("tile", F.pmod(F.xxhash64("key"), F.lit(tiles)).cast("int")) \
        .repartition(min(tiles, MOST_FILES), "tile").groupBy("tile") \
        .agg(F.sort_array(F.collect_set(F.struct("property_id", "key", "vector"))).alias("p"))
    blocks = materialize(packed.select("tile", F.col("p.key").alias("keys"), F.col("p.property_id").alias("ids"),
                                       F.flatten("p.vector").alias("vectors")), "vector_blocks")
    a, b = (blocks.select(*(F.col(c).alias(f"{side}_{c}") for c in blocks.columns)) for side in "ab")
    # Of the two orders of each pair, one that gives all tasks about as many.
    odd = (F.col("a_tile") + F.col("b_tile")) % 2 == 1
    once = (F.col("a_tile") == F.col("b_tile")) | ((F.col("a_tile") < F.col("b_tile")) & odd) | ((F.col("a_tile") > F.col("b_tile")) & ~odd)
    return a.join(b.hint("shuffle_replicate_nl"), once).mapInPandas(_block_product(threshold, limit), PAIR_SCHEMA)


def _grouped_pairs(points: DataFrame, threshold: float, tile_size: int, limit: int) -> DataFrame:
    """Buckets of up to ``tile_size`` points are sent once, many together; every pair of tiles (t <= u) of a larger one is a group of its own."""
    sizes = materialize(points.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket_sizes")
    groups = -(-(sizes.where(F.col("n") <= tile_size).agg(F.sum("n")).first()[0] or 1) // tile_size)
    tiles = F.ceil(F.col("n") / tile_size).cast("int")
    tile = F.pmod(F.xxhash64("key"), tiles).cast("int")
    sent = points.join(F.broadcast(sizes), "bucket").select(
        "bucket", "key", "property_id", "vector", tile.alias("tile"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"),
        F.when(tiles == 1, F.pmod(F.xxhash64("bucket"), F.lit(groups))).alias("small"), F.when(tiles > 1, F.col("bucket")).alias("large"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop_duplicates(["bucket", "key"]).sort_values(["bucket", "tile", "property_id", "key"])
        same = pdf["t"].iloc[0] == pdf["u"].iloc[0]
        place = pdf["bucket" if same else "tile"].to_numpy()
        cuts = [0, *(np.flatnonzero(place[1:] != place[:-1]) + 1), len(pdf)]
        columns = pdf["key"].to_numpy(), pdf["property_id"].to_numpy(), _unit(np.vstack(pdf["vector"].to_numpy()))
        sets = [tuple(c[i:j] for c in columns) for i, j in zip(cuts, cuts[1:])]
        pairs = [(x, x) for x in sets] if same else [sets] if len(sets) == 2 else []
        return _all_matches([found for p, q in pairs for found in _matches(p, q, same, threshold, limit)])

    return sent.select("small", "large", F.least("tile", "other").alias("t"), F.greatest("tile", "other").alias("u"),
                       "bucket", "tile", "key", "property_id", "vector").groupBy("small", "large", "t", "u").applyInPandas(run, PAIR_SCHEMA)


def cap_and_drop_self(pairs: DataFrame, threshold: float, limit: int) -> DataFrame:
    """Keep each point's `limit` best, where the point itself takes its place by a score of 1, and of these >= threshold."""
    pairs = pairs.dropDuplicates(["p_key", "q_key"])
    w = Window.partitionBy("p_key").orderBy(F.desc("score"), F.asc("duplicate_id"), F.asc("q_key"))
    ranked = pairs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= limit)
    after_self = F.struct(-F.col("score"), "duplicate_id", "q_key") > F.struct(F.lit(-1.0), "property_id", "p_key")
    kept = ranked.where((F.col("_r") + after_self.cast("int") <= limit) & (F.col("score") >= threshold))
    return kept.select("property_id", "duplicate_id", F.round("score", 6).alias("score"))


def similar_pairs(vectors: DataFrame, threshold: float = THRESHOLD, limit: int = LIMIT,
                  tile_size: int = TILE_SIZE) -> DataFrame:
    """Exact directed duplicate pairs (property_id, duplicate_id, score)."""
    return cap_and_drop_self(tiled_pairs(keyed_points(vectors), None, threshold, tile_size, limit), threshold, limit)


def _signatures(tables: int, bits: int, dim: int, seed: int):
    """The bucket of each vector in every table."""
    planes = np.random.default_rng(seed).standard_normal((dim, tables * bits))
    weights = (1 << np.arange(bits, dtype=np.int64))

    @F.pandas_udf("array<long>")
    def buckets(vectors: pd.Series) -> pd.Series:
        if vectors.empty:
            return pd.Series([], dtype=object)
        signs = (np.vstack(vectors.to_numpy()).astype(np.float64) @ planes) >= 0
        codes = signs.reshape(len(vectors), tables, bits).astype(np.int64) @ weights
        return pd.Series(list(codes + np.arange(tables, dtype=np.int64) * (1 << bits)))

    return buckets


def approx_pairs(vectors: DataFrame, threshold: float = THRESHOLD, limit: int = LIMIT, tables: int = 16,
                 bits: int = 12, seed: int = 7, tile_size: int = TILE_SIZE) -> DataFrame:
    """Duplicate pairs among points that share a SimHash bucket, scored exactly (no false pairs).

    A pair at the threshold (angle 18.2 degrees) agrees on one hyperplane with
    probability 0.899, on a 12-bit band with 0.279, and meets in at least one of
    16 tables with probability 0.995.
    """
    pts = keyed_points(vectors)
    first = pts.select("vector").first()
    dim = len(first[0]) if first else 384
    bucketed = pts.withColumn("bucket", F.explode(_signatures(tables, bits, dim, seed)("vector")))
    return cap_and_drop_self(tiled_pairs(bucketed, "bucket", threshold, tile_size, limit), threshold, limit)


def components(edges: DataFrame, src: str = "property_id", dst: str = "duplicate_id") -> DataFrame:
    """(node, label) where label is the smallest node id in its connected component.

    Minimum-label propagation with pointer jumping: every round a node takes
    the smallest label among itself, its neighbours and its label's label.
    Each round is written to the shared folder; it stops when no label changes.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    e = materialize(e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = e.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label")) \
              .withColumnRenamed("a", "node")
    labels = materialize(labels, "labels")
    while True:
        via_nbr = e.join(labels.withColumnRenamed("node", "b").withColumnRenamed("label", "nl"), "b") \
                   .groupBy("a").agg(F.min("nl").alias("m1")).withColumnRenamed("a", "node")
        jump = labels.join(labels.select(F.col("node").alias("label"), F.col("label").alias("m2")), "label", "left")
        nxt = jump.join(via_nbr, "node", "left").select(
            "node", F.least("label", F.coalesce("m1", "label"), F.coalesce("m2", "label")).alias("new"),
            "label")
        nxt = materialize(nxt, "labels")
        changed = nxt.where(F.col("new") != F.col("label")).limit(1).count()
        labels = nxt.select("node", F.col("new").alias("label"))
        if changed == 0:
            return labels


def duplicate_groups(pairs: DataFrame) -> DataFrame:
    """(property_id, group_id, group_size) of every listing that has a pair."""
    labels = components(pairs)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("property_id"), F.col("label").alias("group_id"),
                                               F.col("group_size").cast("long"))


def main_listings(groups: DataFrame, catalog: DataFrame) -> DataFrame:
    """(id, duplicate_id, group_size): each listing of a duplicate group with the one to keep, which has none itself.

    The listing with the most reviews is kept, then the smallest id. Deleted and
    unknown listings don't count, and groups with fewer than two others have no rows.
    """
    present = catalog.where(~F.coalesce("is_deleted", F.lit(False))).select("id", F.coalesce("number_of_review", F.lit(-1)).alias("reviews"))
    members = groups.select("group_id", F.col("property_id").alias("id")).join(present, "id")
    kept = members.groupBy("group_id").agg(
        F.min(F.struct((-F.col("reviews")).alias("order"), "id"))["id"].alias("main_id"), F.count("*").alias("group_size")).where("group_size > 1")
    return members.join(kept, "group_id").select("id", F.when(F.col("id") != F.col("main_id"), F.col("main_id")).alias("duplicate_id"), "group_size")
