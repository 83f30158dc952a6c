"""Telling apart rows that may share a doc_id or have none."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.session import materialize


def numbered(docs: DataFrame) -> DataFrame:
    """``row_id``, ``text`` and ``document`` (the whole row) of every row. Row ids sort like doc_id.

    A row that comes from a file is known by the file and its place there. Other rows
    are written once, since another reading could number them otherwise.
    """

    def rows(*place):
        document = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
        return docs.select(F.struct("doc_id", *place).alias("row_id"), "text", document.alias("document"))

    try:
        return rows(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    except AnalysisException:
        return materialize(rows(F.monotonically_increasing_id().alias("row")), "rows")
