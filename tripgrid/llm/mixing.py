"""Sampling documents so that sources, languages and topics reach target shares.

Iterative proportional fitting scales the tokens of each cell (a combination of
source, language and topic) until every marginal has its target. A document is
then drawn by its cell's ratio of wanted to present tokens. A ratio above one
gives whole copies and draws the rest.

Only sums by cell are shuffled, and all steps are DataFrame functions. A null
source, language or topic is a value like any other. Null and empty texts have
no tokens and are drawn like their cell. Draws depend on doc_id and text alone,
so equal rows are drawn alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.session import materialize

DIMENSIONS = ("source", "lang", "topic")
#: Patterns that name a text's topic; the first that fits wins.
TOPICS = (("tables", r"\|"), ("contacts", r"[\w.]+@[\w.]+\.\w|\+?[0-9][0-9 ()-]{6,}[0-9]"))


def topic_of(text: Column) -> Column:
    topic = F.lit("prose")
    for name, pattern in reversed(TOPICS):
        topic = F.when(text.rlike(pattern), name).otherwise(topic)
    return topic


def n_tokens(text: Column) -> Column:
    """Words of a text, at least one, so that cells of empty texts count."""
    return F.greatest(F.lit(1), F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), ""))).cast("double")


def tempered_targets(cells: DataFrame, power: float = 0.5) -> DataFrame:
    """Adds target_<dimension>: each value's tokens to ``power``, so that large values lose share to small ones."""
    for name in DIMENSIONS:
        sums = cells.groupBy(name).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("t"))
        sums = sums.select(F.col(name).alias("value"), (F.col("t") / F.sum("t").over(Window.partitionBy(F.lit(0)))).alias(f"target_{name}"))
        cells = cells.join(sums, cells[name].eqNullSafe(sums["value"])).drop("value")
    return cells


def rake(cells: DataFrame, sweeps: int = 4, tolerance: float = 1e-6) -> DataFrame:
    """Adds ``wanted``: tokens per cell whose marginals are the target shares of all tokens.

    ``cells``: the dimensions, tokens and a target share per dimension. Rounds
    of ``sweeps`` sweeps run until no marginal is off by more than
    ``tolerance``. Where targets contradict, they end once ``wanted`` stays as it
    is. Errors that shrink slowly are no sign of that: sources of almost one
    language each take hundreds of sweeps.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    cells = cells.withColumn("wanted", F.col("tokens"))
    smallest = F.least(*(F.col(f"target_{name}") for name in DIMENSIONS)) * total
    while True:
        cells = cells.withColumn("before", F.col("wanted"))
        for _ in range(sweeps):
            for name in DIMENSIONS:
                cells = cells.withColumn("wanted", F.col("wanted") * F.col(f"target_{name}") * total / F.sum("wanted").over(Window.partitionBy(name)))
        cells = materialize(cells, "cells")
        # The last dimension fits exactly after a sweep; the first is the farthest off.
        first = DIMENSIONS[0]
        off, change = cells.groupBy(first).agg(
            (F.sum("wanted") / F.max(f"target_{first}") / total - 1).alias("off"),
            F.max(F.abs(F.col("wanted") - F.col("before")) / smallest).alias("change")).agg(F.max(F.abs("off")), F.max("change")).first()
        if off is None or off <= tolerance or change <= tolerance / 100:
            return cells.drop("before")


def draw(docs: DataFrame, topic: Column | None = None, power: float = 0.5, seed: int = 0) -> DataFrame:
    """``document`` (the whole row), topic, ``expected`` and drawn ``copies`` of every row."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    rows = docs.select(row.alias("document"), "source", "lang", (topic_of(F.coalesce("text", F.lit(""))) if topic is None else topic).alias("topic"))
    sums = rows.withColumn("n", n_tokens(F.col("document.text"))).groupBy(*DIMENSIONS).agg(F.sum("n").alias("tokens"))
    cells = rake(materialize(tempered_targets(materialize(sums, "cells"), power), "cells"))
    ratio = cells.select(*(F.col(c).alias(f"cell_{c}") for c in DIMENSIONS), (F.col("wanted") / F.col("tokens")).alias("expected"))
    chance = F.pmod(F.xxhash64("document.doc_id", "document.text", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    same = [F.col(c).eqNullSafe(F.col(f"cell_{c}")) for c in DIMENSIONS]
    return rows.join(ratio, same, "left").select(
        "document", "topic", "expected", F.floor(F.col("expected") + chance).cast("long").alias("copies"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """The drawn documents, with ``copies`` telling how often each is to be used. Columns named topic or copies are replaced."""
    drawn = draw(docs).where("copies > 0")
    return drawn.select(*(F.col(f"document.`{c}`") for c in docs.columns if c not in ("topic", "copies")), "topic", "copies")


def mixed_documents(spark, data_root: str) -> DataFrame:
    """How often each document is drawn for even shares of sources, languages and topics."""
    return draw(spark.read.parquet(f"{data_root}/documents.parquet")).select(
        "document.doc_id", "document.source", "document.lang", "topic", "expected", "copies")
