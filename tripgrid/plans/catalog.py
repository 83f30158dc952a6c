"""Catalog import jobs: each function takes a session and a data folder and
returns the result as a DataFrame.

The full import (:func:`import_catalog`) runs details, scores, prices and
reviews in that order, writes every output table to a fresh run folder and
returns the merged listing rows read back from the written table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.operators import children, details, mutations, versions
from tripgrid.session import materialize, work_dir
from tripgrid.sources.tables import Tables

# Fixed load time, so reruns of the same drops produce identical rows.
DEFAULT_RUN_TS = datetime(2026, 5, 1, 0, 0, 0, tzinfo=timezone.utc)

IMPORT_COLUMNS = ["id", "property_name", "property_slug", "country_code", "country", "city", "review_score",
                  "number_of_review", "review_scores", "currency", "usd_price", "check_in", "check_out",
                  "updated_at"]


def latest_detail_versions(spark: SparkSession, root: str) -> DataFrame:
    return versions.latest_detail_versions(Tables(spark, root).detail_feed)


def _newest(spark, root, fields):
    return versions.newest_details(Tables(spark, root).detail_feed, fields)


def primary_location(spark: SparkSession, root: str) -> DataFrame:
    return details.primary_location(_newest(spark, root, versions.GEO_FIELDS))


def display_names(spark: SparkSession, root: str) -> DataFrame:
    return details.display_names(_newest(spark, root, ["name"]))


def listing_slugs(spark: SparkSession, root: str) -> DataFrame:
    return details.listing_slugs(details.display_names(_newest(spark, root, ["name"])))


def resolve_location_names(spark: SparkSession, root: str) -> DataFrame:
    return details.resolve_location_names(Tables(spark, root).location_names)


def resolve_country_names(spark: SparkSession, root: str) -> DataFrame:
    return details.resolve_country_names(Tables(spark, root).country_names)


def resolve_listing_city(spark: SparkSession, root: str) -> DataFrame:
    newest = _newest(spark, root, versions.GEO_FIELDS)
    return details.resolve_listing_city(newest, Tables(spark, root).location_names)


def build_properties(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    newest = versions.newest_details(t.detail_feed, versions.PROPERTY_FIELDS)
    return details.build_properties(newest, t.location_names, t.country_names)


def build_localized(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return details.build_localized(t.detail_feed, t.location_names)


def build_images(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return details.build_images(t.detail_feed, t.location_names)


def build_location_stubs(spark: SparkSession, root: str) -> DataFrame:
    return details.build_location_stubs(_newest(spark, root, versions.GEO_FIELDS))


def _known(t: Tables) -> DataFrame:
    return children.known_listings(t.listing_catalog, t.detail_feed, t.location_names)


def build_reviews(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return children.build_reviews(t.review_feed, _known(t))


def parse_review_times(spark: SparkSession, root: str) -> DataFrame:
    return children.review_times(Tables(spark, root).review_feed)


def build_guest_reviews(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return children.build_guest_reviews(t.guest_review_feed, _known(t))


def stay_dates_from_urls(spark: SparkSession, root: str) -> DataFrame:
    return children.stay_dates(Tables(spark, root).price_feed)


def build_price_history(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    t = Tables(spark, root)
    return children.build_price_history(t.price_feed, _known(t), run_ts)


def price_calendar(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return children.price_calendar(t.price_feed, _known(t))


def catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    """What importing the detail drops would insert and change in the stored catalog."""
    t = Tables(spark, root)
    changes = mutations.changed_columns(t.listing_catalog, build_properties(spark, root), "id", mutations.UPSERT_COLUMNS)
    return changes.select("id", "change", "changed_columns", F.col("old.country_code").alias("old_country_code"), "new.country_code")


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return children.latest_prices(t.price_feed, _known(t))


def latest_stay_dates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return children.latest_stay_dates(t.price_feed, _known(t))


def build_skips(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return children.build_skips(t.review_feed, t.price_feed, _known(t))


def apply_price_updates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    cat = t.listing_catalog
    patched = mutations.patch_prices(cat, *children.latest_price_and_dates(t.price_feed, cat.select("id")))
    return patched.select("id", "currency", "usd_price", "check_in", "check_out")


def apply_score_updates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    cat = t.listing_catalog
    return mutations.patch_scores(cat.select("id"), children.latest_scores(t.score_feed, cat.select("id")))


def _write_read(spark: SparkSession, df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new ``path`` and read it back.

    A partitioned write is rebalanced on the partition column first: one
    shuffle groups each value into few tasks (few files per partition instead
    of one per task and value), and the adaptive planner splits a value that is
    too large for one task and merges small ones.
    """
    if partition_by:
        df = df.hint("rebalance", partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def upsert_listings(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Merge the newest details into the catalog and write the merged table to a new folder."""
    t = Tables(spark, root)
    newest = versions.newest_details(t.detail_feed, versions.PROPERTY_FIELDS)
    props = details.build_properties(newest, t.location_names, t.country_names)
    merged = mutations.upsert_listings(t.listing_catalog, props, run_ts)
    out = _write_read(spark, merged, work_dir(spark, "upsert_listings") + "/listing_catalog")
    return out.select(*merged.columns)


class ImportRun:
    """All tables of one import run, built lazily from one data folder."""

    def __init__(self, spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS):
        t = Tables(spark, root)
        self.spark, self.t, self.run_ts = spark, t, run_ts
        newest = versions.newest_details(t.detail_feed, versions.PROPERTY_FIELDS)
        self.props = details.build_properties(newest, t.location_names, t.country_names)
        self.merged = mutations.upsert_listings(t.listing_catalog, self.props, run_ts)

    def known(self, merged: DataFrame) -> DataFrame:
        return merged.select("id", "country_code")

    def finish(self, merged: DataFrame) -> DataFrame:
        """Patch scores and prices onto the merged listings."""
        t = self.t
        known = self.known(merged)
        patched = mutations.patch_prices(merged, *children.latest_price_and_dates(t.price_feed, known))
        return mutations.patch_scores(patched, children.latest_scores(t.score_feed, known))

    def children(self, merged: DataFrame) -> dict[str, DataFrame]:
        t = self.t
        known = self.known(merged)
        return {
            "rental_property_localize": details.build_localized(t.detail_feed, t.location_names),
            "property_image_meta": details.build_images(t.detail_feed, t.location_names),
            "property_reviews": children.build_reviews(t.review_feed, known),
            "property_guest_reviews": children.build_guest_reviews(t.guest_review_feed, known),
            "price_history": children.build_price_history(t.price_feed, known, self.run_ts),
            "skip_properties": children.build_skips(t.review_feed, t.price_feed, known),
        }


# How each child table is merged with an earlier run's, and on which key.
# Price history is append-only, keyed by snapshot position so a rerun of the
# same drops appends nothing twice.
CHILD_KEYS = {
    "rental_property_localize": ("upsert", ["property_id", "language", "country_code"]),
    "property_image_meta": ("insert_absent", ["property_id", "url"]),
    "property_reviews": ("upsert", ["id", "country_code"]),
    "property_guest_reviews": ("upsert", ["id"]),
    "price_history": ("insert_absent", ["source_path", "source_pos"]),
    "skip_properties": ("upsert", ["property_id"]),
}


def apply_child(mode: str, keys, prior: DataFrame | None, built: DataFrame) -> DataFrame:
    if prior is None:
        return built
    if mode == "upsert":
        return mutations.upsert_rows(prior, built, keys)
    if mode == "insert_absent":
        return mutations.insert_absent(prior, built, keys)
    return mutations.append_rows(prior, built)


def run_import(spark: SparkSession, root: str, out_dir: str, run_ts=DEFAULT_RUN_TS,
               prior_dir: str | None = None) -> dict[str, DataFrame]:
    """Run the whole import and write every table under ``out_dir``.

    ``prior_dir`` may hold child tables of an earlier run; they are merged
    (upsert, insert-absent or append by table) rather than replaced.
    Returns the written tables, read back.
    """
    run = ImportRun(spark, root, run_ts)
    merged = _write_read(spark, run.merged, f"{out_dir}/stage_listings")
    final = run.finish(merged)
    written = {"listing_catalog": _write_read(spark, final, f"{out_dir}/listing_catalog", "country_code")}
    for name, built in run.children(merged).items():
        mode, keys = CHILD_KEYS[name]
        prior = None
        if prior_dir:
            try:
                prior = spark.read.parquet(f"{prior_dir}/{name}")
            except AnalysisException:
                prior = None
        written[name] = _write_read(spark, apply_child(mode, keys, prior, built), f"{out_dir}/{name}")
    counts = run_counts(run, written)
    written["run_counts"] = _write_read(spark, counts, f"{out_dir}/run_counts")
    return written


def run_counts(run: ImportRun, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per printed metric of an import run."""
    t = run.t
    known = tables["listing_catalog"].select("id")

    def metric(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(name).alias("metric"), "value")

    # Counting listing ids needs only the newest-version keys, not the built rows.
    upserted = versions.latest_detail_versions(t.detail_feed).select("id")
    inserted = upserted.join(t.listing_catalog.select("id"), "id", "left_anti")
    parts = [
        metric("listings_upserted", upserted),
        metric("listings_inserted", inserted),
        metric("localized_rows", tables["rental_property_localize"]),
        metric("image_rows", tables["property_image_meta"]),
        metric("review_rows", tables["property_reviews"]),
        metric("guest_review_rows", tables["property_guest_reviews"]),
        metric("price_rows", tables["price_history"]),
        metric("skip_rows", tables["skip_properties"]),
        metric("orphan_reviews", children.orphan_reviews(t.review_feed, known)),
        metric("orphan_prices", children.orphan_prices(t.price_feed, known)),
        metric("score_updates", children.latest_scores(t.score_feed, known)
               .where(F.col("review_scores").isNotNull())),
        metric("catalog_rows", tables["listing_catalog"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("metric", F.col("value").cast("long").alias("value"))


def import_catalog(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Run the import into a new run folder and return the merged listing rows."""
    written = run_import(spark, root, work_dir(spark, "import_catalog"), run_ts)
    return written["listing_catalog"].select(*IMPORT_COLUMNS)


def complete_listings(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Every delivered listing with its links, price, stay dates and scores, as search and key-value stores need it."""
    run = ImportRun(spark, root, run_ts)
    prices = ["currency", "usd_price", "check_in", "check_out"]
    current = run.finish(materialize(run.merged.select("id", "country_code", *prices), "current")).select("id", *prices, "review_scores")
    links = details.partner_links(versions.newest_details(run.t.detail_feed, ["urls"]))
    return run.props.join(links, "id").join(current, "id").select(
        "id", "property_name", "property_slug", "country_code", "country", "city", "display", "latitude", "longitude", "activity_categories",
        "languages", "images", "uploaded_image_count", "review_score_general", "number_of_review", "feed_provider_url", "partners_url",
        *prices, "review_scores")


def import_run_counts(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    written = run_import(spark, root, work_dir(spark, "import_run_counts"), run_ts)
    return written["run_counts"]


# Expected-result SQL (DuckDB, tables registered as views under their names) stating
# what the import queries return; tests compare the Spark jobs with it.

_NEWEST_DETAILS_SQL = """newest as (
  select * exclude (rn) from (
    select *, row_number() over (partition by id order by source_path desc, source_pos desc) rn
    from detail_feed where id is not null) where rn = 1)"""

_PRIMARY_SQL = """pl as (
  select id, coalesce(
      list_filter(list_transform(locations, lambda l, i: {'i': i - 1, 'l': l}), lambda x: x.l.type = 'departure')[1],
      list_transform(locations, lambda l, i: {'i': i - 1, 'l': l})[1]) p
  from newest)"""

_LOCATION_NAMES_SQL = """names as (
  select country_code, code, cast(code as varchar) code_text, name, kind from (
    select *, row_number() over (partition by country_code, code order by r, source_pos) rn from (
      select *, case kind when 'city' then 1 when 'district' then 2 when 'landmark' then 3
                          when 'region' then 4 end r
      from location_names where code is not null and name is not null) where r is not null) where rn = 1)"""

_LISTING_CITY_SQL = """city as (
  select g.id, g.country_code, cast(g.city_code as varchar) location_id, substr(n.name, 1, 250) city
  from (select id, lower(case when p.l.country is null or p.l.country = '' then 'xx' else p.l.country end)
               country_code, p.l.city city_code from pl) g
  left join names n on n.country_code = g.country_code and n.code = g.city_code)"""

_KNOWN_SQL = """known as (
  select coalesce(c.id, d.id) id, coalesce(d.country_code, c.country_code) country_code
  from (select id, country_code from listing_catalog) c full outer join
       (select id, country_code from city) d on c.id = d.id)"""

_STAY_DATES_SQL = """dates as (
  select source_path, source_pos, id,
    case when regexp_full_match(s, '\\d{4}-\\d{1,2}-\\d{1,2}') then cast(try_strptime(s, '%Y-%m-%d') as date) end
      check_in,
    case when regexp_full_match(e, '\\d{4}-\\d{1,2}-\\d{1,2}') then cast(try_strptime(e, '%Y-%m-%d') as date) end
      check_out
  from (
    select source_path, source_pos, id,
      url_decode(replace(regexp_extract_all(q, '(?:^|&)start_date=([^&]+)', 1)[1], '+', ' ')) s,
      url_decode(replace(regexp_extract_all(q, '(?:^|&)end_date=([^&]+)', 1)[1], '+', ' ')) e
    from (
      select source_path, source_pos, id,
        case when contains(urls.web.detail, '?') then regexp_extract(urls.web.detail, '^[^?]*\\?([^#]*)', 1) end q
      from (select distinct on (source_path, source_pos) * from price_feed))))"""

LATEST_DETAIL_VERSIONS_SQL = f"""
with d as (select distinct id, source_path, source_pos from detail_feed where id is not null)
select id, source_path, source_pos, versions from (
  select *, row_number() over (partition by id order by source_path desc, source_pos desc) rn,
         count(*) over (partition by id) versions from d) where rn = 1
"""

PRIMARY_LOCATION_SQL = f"""
with {_NEWEST_DETAILS_SQL}, {_PRIMARY_SQL}
select id, cast(p.i as integer) loc_index, p.l.address address, p.l.city city_code, p.l.country country,
  p.l.post_code post_code, p.l.type loc_type,
  case when p.l.coordinates.latitude is not null and p.l.coordinates.longitude is not null
       then p.l.coordinates.latitude end latitude,
  case when p.l.coordinates.latitude is not null and p.l.coordinates.longitude is not null
       then p.l.coordinates.longitude end longitude
from pl
"""

DISPLAY_NAMES_SQL = f"""
with {_NEWEST_DETAILS_SQL}
select id, substr(full_name, 1, 450) property_name, full_name from (
  select id, case when v is null or v = '' then id else v end full_name from (
    select id, case when map_contains(name, 'en-us') then name['en-us'] else map_values(name)[1] end v
    from newest))
"""

RESOLVE_LOCATION_NAMES_SQL = f"""
with {_LOCATION_NAMES_SQL}
select * from names
"""

RESOLVE_COUNTRY_NAMES_SQL = """
select lower(country_code) country_code, arg_max(country, source_pos) country
from country_names where country_code is not null and country is not null group by 1
"""

RESOLVE_LISTING_CITY_SQL = f"""
with {_NEWEST_DETAILS_SQL}, {_PRIMARY_SQL}, {_LOCATION_NAMES_SQL}, {_LISTING_CITY_SQL}
select * from city
"""

STAY_DATES_FROM_URLS_SQL = f"""
with {_STAY_DATES_SQL}
select source_path, source_pos, check_in, check_out from dates
"""

LATEST_PRICES_SQL = f"""
with {_NEWEST_DETAILS_SQL}, {_PRIMARY_SQL}, {_LOCATION_NAMES_SQL}, {_LISTING_CITY_SQL}, {_KNOWN_SQL}
select id, currency, usd_price from (
  select id, price.currency currency, price.total usd_price,
    row_number() over (partition by id order by source_path desc, source_pos desc) rn
  from price_feed
  where id in (select id from known) and price.currency is not null and price.currency <> ''
    and price.total is not null) where rn = 1
"""

LATEST_STAY_DATES_SQL = f"""
with {_NEWEST_DETAILS_SQL}, {_PRIMARY_SQL}, {_LOCATION_NAMES_SQL}, {_LISTING_CITY_SQL}, {_KNOWN_SQL},
{_STAY_DATES_SQL}
select id, strftime(check_in, '%Y-%m-%d') check_in, strftime(check_out, '%Y-%m-%d') check_out from (
  select *, row_number() over (partition by id order by source_path desc, source_pos desc) rn
  from dates where id in (select id from known) and (check_in is not null or check_out is not null))
where rn = 1
"""

BUILD_PRICE_HISTORY_SQL = f"""
with {_NEWEST_DETAILS_SQL}, {_PRIMARY_SQL}, {_LOCATION_NAMES_SQL}, {_LISTING_CITY_SQL}, {_KNOWN_SQL},
{_STAY_DATES_SQL}
select p.source_path, p.source_pos, p.id property_id, p.price.currency currency, p.price.total total,
  d.check_in, d.check_out, k.country_code, '111' feed, TIMESTAMP '2026-05-01 00:00:00' created_at
from (select distinct on (source_path, source_pos) * from price_feed where id is not null) p
join known k on k.id = p.id
join dates d on d.source_path = p.source_path and d.source_pos = p.source_pos
"""

BUILD_SKIPS_SQL = f"""
with {_NEWEST_DETAILS_SQL}, {_PRIMARY_SQL}, {_LOCATION_NAMES_SQL}, {_LISTING_CITY_SQL}, {_KNOWN_SQL},
r as (select attraction property_id, arg_max(id, (source_path, source_pos)) review_id from review_feed
      where attraction is not null and attraction not in (select id from known) group by 1),
p as (select distinct id property_id from price_feed where id is not null and id not in (select id from known))
select coalesce(p.property_id, r.property_id) property_id,
  case when p.property_id is not null then 'price snapshot references an attraction not yet imported'
       else 'review ' || coalesce(r.review_id, 'None') || ' references an attraction not yet imported' end reason,
  '111' feed
from r full outer join p on r.property_id = p.property_id
"""

APPLY_PRICE_UPDATES_SQL = f"""
with {_STAY_DATES_SQL},
lp as (select id, currency, usd_price from (
  select id, price.currency currency, price.total usd_price,
    row_number() over (partition by id order by source_path desc, source_pos desc) rn
  from price_feed where price.currency is not null and price.currency <> '' and price.total is not null)
  where rn = 1),
ld as (select id, strftime(check_in, '%Y-%m-%d') check_in, strftime(check_out, '%Y-%m-%d') check_out from (
  select *, row_number() over (partition by id order by source_path desc, source_pos desc) rn
  from dates where check_in is not null or check_out is not null) where rn = 1)
select c.id,
  case when lp.id is not null then lp.currency else c.currency end currency,
  case when lp.id is not null then lp.usd_price else c.usd_price end usd_price,
  case when ld.id is not null then ld.check_in else c.check_in end check_in,
  case when ld.id is not null then ld.check_out else c.check_out end check_out
from listing_catalog c left join lp on lp.id = c.id left join ld on ld.id = c.id
"""

BUILD_IMAGES_SQL = f"""
with {_LOCATION_NAMES_SQL},
versions as (select * from detail_feed where id is not null),
pv as (
  select id, source_path, source_pos, photos, coalesce(
      list_filter(list_transform(locations, lambda l, i: {{'i': i - 1, 'l': l}}), lambda x: x.l.type = 'departure')[1],
      list_transform(locations, lambda l, i: {{'i': i - 1, 'l': l}})[1]) p
  from versions),
urls as (
  select id property_id, source_path, source_pos, u.url url,
    lower(case when p.l.country is null or p.l.country = '' then 'xx' else p.l.country end) country_code
  from (select *, unnest(coalesce(photos, [])) u from pv) where u.url is not null and u.url <> '')
select property_id, url, country_code, '111' feed, false is_deleted from (
  select *, row_number() over (partition by property_id, url order by source_path desc, source_pos desc) rn
  from urls) where rn = 1
"""

BUILD_GUEST_REVIEWS_SQL = f"""
with {_NEWEST_DETAILS_SQL}, {_PRIMARY_SQL}, {_LOCATION_NAMES_SQL}, {_LISTING_CITY_SQL}, {_KNOWN_SQL}
select id, attraction property_id, '111' feed,
  lower(substr(case when reviewer['country'] is null or reviewer['country'] = '' then 'xx'
                    else reviewer['country'] end, 1, 2)) country_code,
  coalesce(language_code, 'en') language_code, coalesce(score, 0) score, summary, negative, positive,
  reviewer['name'] reviewer_name, review_date, checkin_date, checkout_date
from (
  select *, row_number() over (partition by id order by source_path desc, source_pos desc) rn
  from guest_review_feed where id is not null and attraction in (select id from known))
where rn = 1
"""

_REVIEW_TIME_SQL = r"""times as (
  select source_path, source_pos, date, case when ok then
      make_timestamp(y, mo, d, h, mi, s + f) - to_minutes(zsign * (zh * 60 + zm)) end review_date
  from (
    select *, m is not null and try_strptime(y || '-' || mo || '-' || d, '%Y-%m-%d') is not null
              and h <= 23 and mi <= 59 and s <= 59 and zh <= 23 and zm <= 59 ok
    from (
      select source_path, source_pos, date, m,
        cast(coalesce(nullif(m.y1, ''), m.y2) as integer) y, cast(coalesce(nullif(m.mo1, ''), m.mo2) as integer) mo,
        cast(coalesce(nullif(m.d1, ''), m.d2) as integer) d, cast(coalesce(nullif(m.h, ''), '0') as integer) h,
        cast(coalesce(nullif(m.mi, ''), '0') as integer) mi, cast(coalesce(nullif(m.s, ''), '0') as integer) s,
        coalesce(cast(nullif(m.f, '') as double) / pow(10, length(m.f)), 0) f,
        case when m.z like '-%' then -1 else 1 end zsign,
        cast(case when m.z in ('', 'Z') then '0' else substr(m.z, 2, 2) end as integer) zh,
        cast(case when m.z in ('', 'Z') then '0' else substr(m.z, 5, 2) end as integer) zm
      from (
        select source_path, source_pos, date,
          case when regexp_full_match(date, '(?:(\d{4})-(\d{2})-(\d{2})|(\d{4})(\d{2})(\d{2}))(?:[T ](\d{2})(?::(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?(Z|[+-]\d{2}:\d{2})?)?')
            then regexp_extract(date, '^(?:(\d{4})-(\d{2})-(\d{2})|(\d{4})(\d{2})(\d{2}))(?:[T ](\d{2})(?::(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?(Z|[+-]\d{2}:\d{2})?)?$',
                                ['y1', 'mo1', 'd1', 'y2', 'mo2', 'd2', 'h', 'mi', 's', 'f', 'z']) end m
        from (select distinct on (source_path, source_pos) source_path, source_pos, date from review_feed)))))"""

PARSE_REVIEW_TIMES_SQL = f"""
with {_REVIEW_TIME_SQL}
select source_path, source_pos, date, review_date from times
"""

BUILD_REVIEWS_SQL = f"""
with {_NEWEST_DETAILS_SQL}, {_PRIMARY_SQL}, {_LOCATION_NAMES_SQL}, {_LISTING_CITY_SQL}, {_KNOWN_SQL},
{_REVIEW_TIME_SQL}
select r.id, r.attraction property_id, k.country_code, '111' feed,
  case when r.language is null or r.language = '' then 'en' else substr(r.language, 1, 3) end language_code,
  coalesce(cast(r.rating as double), 0) score, r.text summary, r.author reviewer_name,
  r.author_country_code reviewer_country, t.review_date
from (
  select *, row_number() over (partition by f.id, k.country_code order by f.source_path desc, f.source_pos desc) rn
  from review_feed f join known k on k.id = f.attraction where f.id is not null) r
join known k on k.id = r.attraction
join times t on t.source_path = r.source_path and t.source_pos = r.source_pos
where r.rn = 1
"""

APPLY_SCORE_UPDATES_SQL = """
select c.id, case when s.id is null or s.breakdown is null then null else to_json(s.breakdown) end review_scores
from listing_catalog c left join (
  select id, breakdown from (
    select *, row_number() over (partition by id order by source_path desc, source_pos desc) rn
    from score_feed where id is not null) where rn = 1) s on s.id = c.id
"""

PRICE_CALENDAR_SQL = f"""
with quotes as (
  select * from ({BUILD_PRICE_HISTORY_SQL}) where check_in is not null and total is not null and currency <> ''),
newest as (
  select * from quotes qualify row_number() over (partition by property_id, check_in order by source_path desc, source_pos desc) = 1)
select n.property_id, n.check_in, n.check_out, n.currency, n.total,
  min(q.total) filter (q.currency = n.currency) lowest_total, count(*) quotes
from newest n join quotes q using (property_id, check_in) group by 1, 2, 3, 4, 5
"""
