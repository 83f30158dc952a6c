"""Allow and block rules for hosts and paths, joined to URLs by a sorted sweep.

A host's labels in reverse order make subdomains follow their domain, so a rule
covers an interval of keys, and intervals either nest or lie apart. URLs and
rules are dealt out by ranges of keys and sorted together; one pass per range
keeps the rules that are open at the current key on a stack.

The key of a rule's host ends where its subdomains begin; the path is compared
for the rules on the stack. The longest fitting rule wins; of equally long ones
that with the longer host, then blocking. Without a rule a URL is allowed.
A null URL or one without "://" has an empty host and path. Repeated rows are
judged each. Rules with a null field fit nothing.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: (host, path, verdict)
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse, each ended by a character below all others, so that a domain precedes its subdomains."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "\x01"), F.lit("\x01"))


def judge(urls: DataFrame, rules: DataFrame, key: str = "page_id", ranges: int | None = None) -> DataFrame:
    """``key``, host, path, rule and verdict of every row. ``rules``: host, path, verdict."""
    spark = urls.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = urls.schema[key].dataType.simpleString()
    urls = urls.select(F.col(key).alias("id"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("key", host_key(F.col("host")))
    rules = rules.dropna(subset=["host", "path", "verdict"]).select(host_key(F.translate("host", UPPER, LOWER)).alias("key"), "host", "path", "verdict")

    # Borders only balance the ranges. About 50 keys a range are drawn by hash of the row.
    share = max(1, int(urls.count() / (50 * ranges)))
    drawn = sorted(r[0] for r in urls.where(F.pmod(F.xxhash64("id", "host", "path"), F.lit(share)) == 0).select("key").limit(200 * ranges).collect())
    borders = [drawn[i * len(drawn) // ranges] for i in range(1, ranges)] if drawn else []

    def first_range(value: str) -> int:
        return bisect_left(borders, value)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A host that fills several ranges is spread over them."""
        for batch in batches:
            places = []
            for value, number in zip(batch["key"].to_pylist(), batch["spread"].to_pylist()):
                low = first_range(value)
                places.append(low + number % (bisect_right(borders, value) - low + 1))
            yield batch.append_column("range", pa.array(places, pa.int64()))

    def deal_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A rule goes to every range that its interval meets."""
        for batch in batches:
            rows, places = [], []
            for row, value in enumerate(batch["key"].to_pylist()):
                own = range(first_range(value), bisect_right(borders, value[:-1] + "\x02") + 1)
                rows += [row] * len(own)
                places += own
            yield batch.take(pa.array(rows, pa.int64())).append_column("range", pa.array(places, pa.int64()))

    columns = f"key string, id {kind}, host string, path string, verdict string, spread bigint"
    dealt_urls = urls.select("key", "id", "host", "path", F.lit(None).cast("string").alias("verdict"),
                             F.pmod(F.xxhash64("id", "path"), F.lit(1 << 30)).alias("spread"))
    dealt_rules = rules.select("key", F.lit(None).cast(kind).alias("id"), "host", "path", "verdict", F.lit(-1).cast("long").alias("spread"))
    both = dealt_urls.mapInArrow(deal, columns + ", range bigint").unionByName(dealt_rules.mapInArrow(deal_rules, columns + ", range bigint"))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rules: list[tuple[str, str, dict[str, str]]] = []
        place, longest = None, 0  # of the rules' paths
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["range"] != place:
                    place, open_rules = row["range"], []
                while open_rules and not row["key"].startswith(open_rules[-1][0]):
                    open_rules.pop()
                if row["spread"] < 0:
                    if not open_rules or open_rules[-1][0] != row["key"]:
                        open_rules.append((row["key"], row["host"], {}))
                    paths, longest = open_rules[-1][2], max(longest, len(row["path"]))
                    paths[row["path"]] = max(row["verdict"], paths.get(row["path"], ""))
                else:
                    out.append((row["id"], row["host"], row["path"], *best(open_rules, row["path"][:longest])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 5, [batch.schema.field("id").type, *[pa.string()] * 4])],
                [key, "host", "path", "rule", "verdict"])

    return both.repartition(ranges, "range").sortWithinPartitions("range", "key", "spread").mapInArrow(
        sweep, f"`{key}` {kind}, host string, path string, rule string, verdict string")


def best(open_rules: list[tuple[str, str, dict[str, str]]], path: str) -> tuple[str | None, str]:
    """The longest rule on the stack whose path starts ``path``, and its verdict."""
    found, length = (None, "allow"), -1
    for _, host, paths in reversed(open_rules):
        for size in range(len(path), -1, -1):
            if len(host) + size <= length:
                break
            if verdict := paths.get(path[:size]):
                found, length = (host + path[:size], verdict), len(host) + size
                break
    return found


def judge_pages(spark, data_root: str) -> DataFrame:
    """The rule and verdict for every page's URL."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge(spark.read.parquet(f"{data_root}/pages.parquet"), rules)
