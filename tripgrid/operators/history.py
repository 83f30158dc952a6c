"""How listings changed from drop to drop.

A version is a delivered detail record, a state a run of versions in a row that
give the same listing columns. A listing table as of any drop is made of the
states that begin at or before it and end after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.operators.details import build_properties
from tripgrid.operators.versions import PROPERTY_FIELDS, distinct_positions

PLACE = ("source_path", "source_pos")


def listing_states(detail: DataFrame, location_names: DataFrame, country_names: DataFrame) -> DataFrame:
    """Every state of every listing, numbered from the oldest, with all detail columns of the listing table.

    ``from_path`` and ``from_pos`` are its first version, ``until_path`` and
    ``until_pos`` that of the next state (NULL for the last). ``changed_columns``
    names what differs from the state before. Two NULLs are equal.
    """
    records = distinct_positions(detail.where(F.col("id").isNotNull())).select("id", *PLACE, *PROPERTY_FIELDS)
    values = build_properties(records, location_names, country_names, carry=PLACE)
    columns = [c for c in values.columns if c not in ("id", *PLACE)]
    listing = Window.partitionBy("id")
    in_order = listing.orderBy(*PLACE)

    compared = values.select("*", F.lag(F.struct(*columns)).over(in_order).alias("_before"),
                             F.row_number().over(in_order).alias("_version"), F.count("*").over(listing).alias("_versions"))
    differing = F.array_compact(F.array(*(F.when(~F.col(f"_before.{c}").eqNullSafe(F.col(c)), F.lit(c)) for c in sorted(columns))))
    first = F.col("_before").isNull()
    states = compared.withColumn("changed_columns", F.when(first, F.array().cast("array<string>")).otherwise(differing)) \
                     .where((F.col("_version") == 1) | (F.size("changed_columns") > 0))
    following = F.coalesce(F.lead("_version").over(in_order), F.col("_versions") + 1)
    return states.select(
        "id", F.row_number().over(in_order).alias("state"),
        F.col("source_path").alias("from_path"), F.col("source_pos").alias("from_pos"),
        F.lead("source_path").over(in_order).alias("until_path"), F.lead("source_pos").over(in_order).alias("until_pos"),
        (following - F.col("_version")).cast("long").alias("versions"), "changed_columns", *columns)
