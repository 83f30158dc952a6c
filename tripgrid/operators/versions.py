"""Newest-version selection by feed position.

A record's version is its `(source_path, source_pos)`: the later file path (as
binary text) and then the later array position wins. Arrival time never
decides, so a late file from an older drop cannot override a newer record.

Selection is a grouped `max_by`, a hash aggregate with map-side partial
aggregation: a listing that is re-sent in every drop (a hot key) is reduced
on each mapper first and never gathered whole into one task, which a
`row_number()` window would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def source_order() -> Column:
    return F.struct("source_path", "source_pos")


def latest_by_source(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None,
                     count_versions: bool = False) -> DataFrame:
    """One row per key: the row with the greatest `(source_path, source_pos)`.

    ``columns`` are carried from the winning row (default: every non-key column).
    With ``count_versions`` a `versions` column counts distinct positions per key.
    """
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    payload = F.struct(*columns)
    aggs = [F.max_by(payload, source_order()).alias("_win")]
    if count_versions:
        aggs.append(F.count_distinct(F.col("source_path"), F.col("source_pos")).alias("versions"))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, "_win.*", *["versions"] * count_versions)


def distinct_positions(df: DataFrame) -> DataFrame:
    """Collapse exact repeated feed rows: one row per `(source_path, source_pos)`.

    Rows equal in position are copies, so any representative is the row.
    """
    return df.dropDuplicates(["source_path", "source_pos"])


def latest_detail_versions(detail: DataFrame) -> DataFrame:
    """Per listing id, the winning version's position and the number of versions."""
    out = latest_by_source(detail.where(F.col("id").isNotNull()), ["id"],
                           ["source_path", "source_pos"], count_versions=True)
    return out.select("id", "source_path", "source_pos", "versions")


# Detail fields each consumer reads; passing them keeps the others (long
# descriptions above all) out of the shuffle, since Catalyst cannot prune fields
# inside the aggregated record.
GEO_FIELDS = ("locations",)
PROPERTY_FIELDS = ("name", "locations", "urls", "supported_languages", "photos", "categories", "ratings", "badges")


def newest_details(detail: DataFrame, fields=None) -> DataFrame:
    """The newest detail record of every non-NULL listing id (``fields`` only, if given)."""
    cols = [c for c in detail.columns if c != "id"] if fields is None else list(fields)
    return latest_by_source(detail.where(F.col("id").isNotNull()), ["id"], cols)
