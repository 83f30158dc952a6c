"""Session settings and the shared work folder.

Jobs that materialize tables (merged catalogs, feed files, checkpoints) write
under the folder named by ``spark.checkpoint.dir``. On a cluster that setting
must point at shared storage; it is only filled in here for local sessions,
where a fresh folder per run is created.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "tripgrid", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="tripgrid-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared folder."""
    root = ensure_checkpoint_dir(spark)
    base = root.rsplit("/", 1)[0] if "/" in root.rstrip("/") else root
    return f"{base.rstrip('/')}/tripgrid-out/{job}-{uuid.uuid4().hex[:12]}"


def table_dir(spark: SparkSession, name: str, source: str) -> str:
    """The fixed place of a table that jobs derive from the tables in ``source``."""
    root = ensure_checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]
    return f"{root}/tripgrid-tables/{name}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None when it is remote."""
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return None
    return os.path.abspath(path)


def materialize(df, name: str = "step"):
    """Write ``df`` once to a new Parquet table in the shared folder and read it back.

    Cuts the lineage like a checkpoint, but computes the plan only once (an
    uncached `DataFrame.checkpoint()` runs it twice), and the table survives
    lost executors because it lives in shared storage.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_id(docs):
    """Writes the rows with a ``row_id`` each, also where doc_id is null or repeated. Row ids sort like doc_id."""
    return materialize(docs.withColumn("row_id", F.struct("doc_id", F.monotonically_increasing_id().alias("row"))), "rows")
