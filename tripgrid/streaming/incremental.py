"""Incremental catalog import over a stream of drop files.

All four feeds land in one folder as Parquet drop files with one explicit,
unified schema (`DROP_ROW`): a `feed` tag, one typed record column per feed and
the source columns. One file stream reads them with `trigger(availableNow)`;
each micro-batch is applied by `foreachBatch` in feed order: details, then
scores, prices and reviews.

State is a set of Parquet tables. A batch writes only what it brings, to a folder of its own,
and the tables are read from the folders of several batches:

- `details`: newest record per listing id (by `(source_path, source_pos)`, so a
  late file from an older drop never wins);
- `scores`, `prices`, `dates`: newest score breakdown, newest qualifying price
  and newest snapshot with a stay date per listing, over all rows seen;
- `reviews`: newest matched review per (review id, listing id);
- `held_reviews`, `held_prices`: whole orphan rows, retried in every batch that brings listings;
- `history`: price snapshots matched in that batch, written once;
- `skips`: the listings that rows held in that batch wait for.

Once a table has `MOST_FOLDERS` folders, the next batch merges them into one.

A batch writes its tables and then a commit marker; a batch id at
or below the last marker is skipped, so replays and restarts from the stream
checkpoint never apply a file twice. Price history is the union of the
`history` tables of all committed batches. Listing rows, price history, reviews and
skips are derived from the latest committed state on read.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid.functions.timeparse import stay_date
from tripgrid.operators import children, details, mutations
from tripgrid.operators.versions import distinct_positions, latest_by_source
from tripgrid.schemas import DETAIL_RECORD, PRICE_RECORD, REVIEW_RECORD, SCORE_RECORD, SOURCE_FIELDS
from tripgrid.sources.tables import Tables

FEED_COLUMNS = {"detail_feed": "detail", "score_feed": "score", "price_feed": "price", "review_feed": "review"}
RECORDS = {"detail": DETAIL_RECORD, "score": SCORE_RECORD, "price": PRICE_RECORD, "review": REVIEW_RECORD}

DROP_ROW = T.StructType(
    [T.StructField("feed", T.StringType())]
    + [T.StructField(col, RECORDS[col]) for col in ("detail", "score", "price", "review")]
    + SOURCE_FIELDS)

#: How many folders a state table is read from at most.
MOST_FOLDERS = 16
#: The state tables that hold one row, the newest, per key.
STATE_KEYS = {"details": ["id"], "scores": ["id"], "prices": ["id"], "dates": ["id"], "reviews": ["id", "attraction"]}


def to_drop_rows(feed_table: DataFrame, feed: str) -> DataFrame:
    """Wrap one typed feed table into the unified drop-row layout."""
    col = FEED_COLUMNS[feed]
    record = RECORDS[col]
    cols = [F.lit(feed).alias("feed")]
    for other in ("detail", "score", "price", "review"):
        if other == col:
            cols.append(F.struct(*[F.col(f.name) for f in record.fields]).alias(other))
        else:
            cols.append(F.lit(None).cast(RECORDS[other]).alias(other))
    cols += [F.col("source_path"), F.col("source_pos"), F.col("arrived_at")]
    return feed_table.select(*cols)


def _feed(batch: DataFrame, feed: str) -> DataFrame:
    col = FEED_COLUMNS[feed]
    return batch.where(F.col("feed") == feed).select(f"{col}.*", "source_path", "source_pos", "arrived_at")


class StreamState:
    """Versioned state tables of one incremental import.

    Every batch attempt writes its tables into a folder of its own
    (`v<batch>-<attempt>`); committing a batch writes one marker file
    `commits/<batch>.json` with that folder, the tables written to it and the
    folders that hold each table now. Nothing is ever overwritten or
    deleted: a crashed attempt leaves an unreferenced folder and the retry
    writes a new one.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.dir = state_dir.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._Path(self.dir).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _markers(self) -> list:
        """The marker files of all committed batches, in batch order."""
        folder = self._Path(f"{self.dir}/commits")
        if not self.fs.exists(folder):
            return []
        return sorted((s.getPath() for s in self.fs.listStatus(folder) if s.getPath().getName().endswith(".json")),
                      key=lambda path: path.getName())

    def _read_marker(self, path) -> dict:
        stream = self.fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()).decode("utf-8"))
        finally:
            stream.close()

    def commits(self) -> list[dict]:
        """Commit records of every committed batch, in batch order."""
        return [self._read_marker(path) for path in self._markers()]

    def last_commit(self) -> dict | None:
        markers = self._markers()
        return self._read_marker(markers[-1]) if markers else None

    def committed(self) -> int:
        """The last committed batch id, -1 before the first batch."""
        last = self.last_commit()
        return -1 if last is None else int(last["batch_id"])

    def new_version(self, batch_id: int) -> str:
        return f"v{batch_id}-{uuid.uuid4().hex[:12]}"

    def commit(self, batch_id: int, version: str, written: list[str], folders: dict[str, list[str]]) -> None:
        marker = self._Path(f"{self.dir}/commits/{batch_id:020d}.json")
        record = {"batch_id": batch_id, "version": version, "written": written, "folders": folders}
        out = self.fs.create(marker, False)
        try:
            out.write(bytearray(json.dumps(record).encode("utf-8")))
        finally:
            out.close()

    def folders(self, name: str, last: dict | None) -> list[str]:
        """The versions that hold a table as of a commit. Markers without a list name one version with all tables."""
        if last is None:
            return []
        return last["folders"].get(name, []) if "folders" in last else [last["version"]]

    def table(self, name: str, versions: list[str], schema: T.StructType) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.dir}/{v}/{name}" for v in versions))

    def write(self, name: str, version: str, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(f"{self.dir}/{version}/{name}")

    def write_all(self, version: str, tables: dict[str, DataFrame]) -> None:
        """Write tables that don't depend on each other at the same time, as small batches leave most cores idle."""
        with ThreadPoolExecutor(len(tables)) as pool:
            for written in [pool.submit(self.write, name, version, df) for name, df in tables.items()]:
                written.result()

    def history(self, schema: T.StructType) -> DataFrame:
        """Matched snapshots of every committed batch."""
        return self.table("history", [c["version"] for c in self.commits() if "history" in c.get("written", ["history"])], schema)


def _schema_of(df: DataFrame) -> T.StructType:
    return df.schema


class IncrementalImport:
    """Applies micro-batches of drop rows to the stream state."""

    def __init__(self, spark: SparkSession, state_dir: str, catalog: DataFrame, location_names: DataFrame):
        self.spark = spark
        self.state = StreamState(spark, state_dir)
        self.catalog_ids = catalog.select("id")
        self.location_names = location_names
        empty = spark.createDataFrame([], DROP_ROW)
        self.schemas = {
            "details": _schema_of(_feed(empty, "detail_feed").drop("arrived_at")),
            "scores": T.StructType([T.StructField("id", T.StringType()), T.StructField("source_path", T.StringType()),
                                    T.StructField("source_pos", T.LongType()),
                                    T.StructField("breakdown", SCORE_RECORD["breakdown"].dataType)]),
            "prices": T.StructType([T.StructField("id", T.StringType()), T.StructField("source_path", T.StringType()),
                                    T.StructField("source_pos", T.LongType()),
                                    T.StructField("currency", T.StringType()),
                                    T.StructField("usd_price", T.DoubleType())]),
            "dates": T.StructType([T.StructField("id", T.StringType()), T.StructField("source_path", T.StringType()),
                                   T.StructField("source_pos", T.LongType()), T.StructField("ci", T.DateType()),
                                   T.StructField("co", T.DateType())]),
            "reviews": _schema_of(_feed(empty, "review_feed").drop("arrived_at")),
            "held_reviews": _schema_of(_feed(empty, "review_feed").drop("arrived_at")),
            "held_prices": _schema_of(_feed(empty, "price_feed").drop("arrived_at")),
        }
        self.history_schema = self.schemas["held_prices"]

    def current(self, name: str, last: dict | None = None) -> DataFrame:
        """A state table as of a commit, by default the last one."""
        versions = self.state.folders(name, last or self.state.last_commit())
        rows = self.state.table(name, versions, self.schemas[name])
        return self._newest(name, rows) if name in STATE_KEYS and len(versions) > 1 else rows

    def _newest(self, name: str, rows: DataFrame) -> DataFrame:
        columns = self.schemas[name].names
        keys = STATE_KEYS[name]
        return latest_by_source(rows, keys, [c for c in columns if c not in keys]).select(*columns)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        st = self.state
        last = st.last_commit()
        if last is not None and batch_id <= int(last["batch_id"]):
            return  # already applied; a replay after restart changes nothing
        version = st.new_version(batch_id)
        rows = batch.persist()
        try:
            written = self._apply(rows, version, last)
        finally:
            rows.unpersist()
        folders = {name: st.folders(name, last) for name in self.schemas}
        for name, merged in written.items():
            if name in folders:
                folders[name] = [version] if merged else [*folders[name], version]
        st.commit(batch_id, version, list(written), folders)

    def _apply(self, rows: DataFrame, v: str, last: dict | None) -> dict[str, bool]:
        """Write what a batch changes. Returns the tables written, each with whether it holds all earlier rows too."""
        st = self.state
        feeds = {r.feed for r in rows.select("feed").distinct().collect()}
        tables, merged = {}, {}

        def arrived(feed: str, key: str) -> DataFrame:
            found = _feed(rows, feed).where(F.col(key).isNotNull()).drop("arrived_at")
            return found if feed in feeds else found.limit(0)

        def full(name: str) -> bool:
            return len(st.folders(name, last)) >= MOST_FOLDERS

        def keep_newest(name: str, new: DataFrame) -> None:
            merged[name] = full(name)
            new = new.select(*self.schemas[name].names)
            tables[name] = self._newest(name, self.current(name, last).unionByName(new) if merged[name] else new)

        det, pr, rv = arrived("detail_feed", "id"), arrived("price_feed", "id"), arrived("review_feed", "attraction")
        if "detail_feed" in feeds:
            keep_newest("details", det)
        if "score_feed" in feeds:
            keep_newest("scores", arrived("score_feed", "id"))
        if "price_feed" in feeds:
            cur = F.col("price.currency")
            keep_newest("prices", pr.where((cur != "") & F.col("price.total").isNotNull()).select(
                "id", "source_path", "source_pos", cur.alias("currency"), F.col("price.total").alias("usd_price")))
            url = F.col("urls.web.detail")
            keep_newest("dates", pr.select(
                "id", "source_path", "source_pos", stay_date(url, "start_date").alias("ci"),
                stay_date(url, "end_date").alias("co")).where(F.col("ci").isNotNull() | F.col("co").isNotNull()))

        # Held rows can only find their listing in a batch that brings listings.
        children_of = {"held_prices": pr, "held_reviews": rv}
        for name, feed in (("held_prices", "price_feed"), ("held_reviews", "review_feed")):
            merged[name] = bool(st.folders(name, last)) and ("detail_feed" in feeds or full(name))
            if merged[name]:
                children_of[name] = self.current(name, last).unionByName(children_of[name])
            elif feed not in feeds:
                del merged[name]
        if "held_prices" in merged or "held_reviews" in merged:
            # Each table asks for the known listings by itself, so that none has to wait until another is written.
            known = self.catalog_ids.unionByName(st.table("details", st.folders("details", last), self.schemas["details"]).select("id")) \
                .unionByName(det.select("id"))
            tables["skips"], merged["skips"] = children.build_skips(children_of["held_reviews"], children_of["held_prices"], known), False
        if "held_prices" in merged:
            cand = children_of["held_prices"]
            tables["history"], merged["history"] = cand.join(known, "id", "left_semi"), False
            tables["held_prices"] = distinct_positions(cand.join(known, "id", "left_anti"))
        if "held_reviews" in merged:
            cand, known_id = children_of["held_reviews"], known.select(F.col("id").alias("attraction"))
            keep_newest("reviews", cand.join(known_id, "attraction", "left_semi").where(F.col("id").isNotNull()))
            tables["held_reviews"] = distinct_positions(cand.join(known_id, "attraction", "left_anti"))
        if tables:
            st.write_all(v, tables)
        return merged


def run_stream(spark: SparkSession, landing_dir: str, checkpoint_dir: str, job: IncrementalImport,
               max_files_per_trigger: int | None = None) -> None:
    """Process every drop file now in ``landing_dir`` (resuming from the checkpoint)."""
    reader = spark.readStream.schema(DROP_ROW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(landing_dir)
    query = (stream.writeStream.foreachBatch(lambda df, bid: job.apply(df, bid))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class StreamResults:
    """Tables derived from the latest committed stream state."""

    def __init__(self, job: IncrementalImport, catalog: DataFrame, location_names: DataFrame,
                 country_names: DataFrame, run_ts):
        self.job, self.catalog, self.run_ts = job, catalog, run_ts
        self.location_names, self.country_names = location_names, country_names

    def _state(self, name):
        return self.job.current(name)

    def merged(self) -> DataFrame:
        newest = self._state("details")
        props = details.build_properties(newest, self.location_names, self.country_names)
        return mutations.upsert_listings(self.catalog, props, self.run_ts)

    def known(self) -> DataFrame:
        return self.merged().select("id", "country_code")

    def listings(self) -> DataFrame:
        merged = self.merged()
        known = merged.select("id")
        prices = self._state("prices").join(known, "id", "left_semi").select("id", "currency", "usd_price")
        dates = self._state("dates").join(known, "id", "left_semi").select(
            "id", F.date_format("ci", "yyyy-MM-dd").alias("check_in"),
            F.date_format("co", "yyyy-MM-dd").alias("check_out"))
        scores = self._state("scores").join(known, "id", "left_semi").select(
            "id", F.to_json("breakdown", {"ignoreNullFields": "false"}).alias("review_scores"))
        return mutations.patch_scores(mutations.patch_prices(merged, prices, dates), scores)

    def latest_prices_for(self, ids: DataFrame) -> DataFrame:
        """Catalog price patch from the stream state (known = ``ids``)."""
        prices = self._state("prices").join(ids, "id", "left_semi").select("id", "currency", "usd_price")
        dates = self._state("dates").join(ids, "id", "left_semi").select(
            "id", F.date_format("ci", "yyyy-MM-dd").alias("check_in"),
            F.date_format("co", "yyyy-MM-dd").alias("check_out"))
        return mutations.patch_prices(self.catalog, prices, dates) \
            .select("id", "currency", "usd_price", "check_in", "check_out")

    def price_history(self) -> DataFrame:
        hist = self.job.state.history(self.job.history_schema)
        return children.build_price_history(hist, self.known(), self.run_ts)

    def reviews(self) -> DataFrame:
        return children.build_reviews(self._state("reviews"), self.known())

    def held_review_listings(self) -> DataFrame:
        return self._state("held_reviews").select(F.col("attraction").alias("property_id")).distinct()

    def skips(self) -> DataFrame:
        known = self.known().select("id")
        return children.build_skips(self._state("held_reviews"), self._state("held_prices"), known)


def import_incremental(spark: SparkSession, landing_dir: str, data_root: str, work: str, run_ts,
                       max_files_per_trigger: int | None = None) -> StreamResults:
    """Apply every drop file now in ``landing_dir`` to the state under ``work``.

    ``data_root`` supplies the stored catalog and lookup tables. Progress is kept
    in ``work`` (stream checkpoint and state), so calling this again later
    applies only files that arrived since. Returns accessors for the listing
    rows, price history, reviews and skips of the latest committed state.
    """
    t = Tables(spark, data_root)
    job = IncrementalImport(spark, f"{work.rstrip('/')}/state", t.listing_catalog, t.location_names)
    run_stream(spark, landing_dir, f"{work.rstrip('/')}/checkpoint", job, max_files_per_trigger)
    return StreamResults(job, t.listing_catalog, t.location_names, t.country_names, run_ts)
