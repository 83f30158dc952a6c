"""Quality rules as a table of thresholds, compiled into Spark expressions.

Every measure is a built-in Spark expression over a document's own text, so
the rules run inside the scan: no shuffle, no user function.

A null or empty text has no words and fails the word-count rule. Repeated rows
are judged alike. Other columns of the input may have any name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

#: Frequent short words of English, French, German and Spanish.
STOP_WORDS = (
    "a and are as be by for from in is it of on that the this to was with "
    "au de des du elle en est et la le les par pas pour que qui sur un une "
    "auf das dem den der des die ein eine für ist mit nicht sich und von zu "
    "con del el las los no por se su una y"
).split()


@dataclass(frozen=True)
class Rule:
    """Bounds of ``measure / per`` for documents of at least ``min_words`` words."""

    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    min_words: int = 0


RULES = (
    Rule("n_words", least=20),
    Rule("n_repeat_words", per="n_words", most=0.3),
    Rule("n_symbols", per="n_words", most=0.1),
    Rule("n_exclamations", per="n_words", most=0.3),
    Rule("word_chars", per="n_words", least=2, most=15),
    Rule("n_stop_words", least=1, min_words=50),
    Rule("n_dup_lines", per="n_lines", most=0.5, min_words=50),
)


def measure(docs: DataFrame) -> DataFrame:
    """``document`` (the whole input row) and the measures of its text.

    Words are runs between white space. ``n_repeat_words`` counts the words in
    8-word windows that occur twice or more in the text, ``n_dup_lines`` the
    lines with a word that equal an earlier line. Windows are compared by
    64-bit hash; positions are only sorted where a window does repeat.
    """
    steps = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"),
                        F.coalesce("text", F.lit("")).alias("t"))
    steps = steps.select("document", "t", F.array_remove(F.split("t", SPACE + "+"), "").alias("words"),
                         F.filter(F.split("t", "\n"), lambda line: line.rlike(NOT_SPACE)).alias("lines"))
    steps = steps.select("*", F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))).alias("windows"))
    steps = steps.select("*", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("ordered"))

    def repeats(x: Column, i: Column) -> Column:
        return F.coalesce(F.get("ordered", i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
            F.get("ordered", i + 1)["h"] == x["h"], F.lit(False))

    steps = steps.withColumn("starts", F.sort_array(F.transform(F.filter("ordered", repeats), lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return steps.select(
        "document",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("t", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("t", F.lit("!")).cast("long").alias("n_exclamations"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
    )


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """One expression that is true where every rule of the table holds."""
    verdict = F.lit(True)
    for rule in rules:
        value, scale = F.col(rule.measure), F.col(rule.per) if rule.per else F.lit(1)
        held = F.lit(True)
        if rule.least is not None:
            held = held & (value >= rule.least * scale)
        if rule.most is not None:
            held = held & (value <= rule.most * scale)
        verdict = verdict & (held | (F.col("n_words") < rule.min_words))
    return verdict


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass all rules, with their own columns.

    A filter would be pushed below the measures and repeat their expressions
    many times over. Unpacking an array of one row or none is not.
    """
    return measure(docs).select(F.inline(F.when(passes(rules), F.array("document"))))


def quality_measures(spark, data_root: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{data_root}/documents.parquet").select("doc_id", "text")
    # Integers, so that a share of exactly 30 % is not a matter of rounding.
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measure(docs).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & passes()).alias("kept"))
