"""Advertising feed jobs: the page feed per continent, the remarketing feed,
their file assignment and the feed index.

:func:`generate_ad_feeds` validates its parameters and dimensions, numbers the
lines of every series in id order with a distributed numbering (no
single-task window), writes the CSV files from executors and returns one row
per written file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.operators import feeds, publish, sharding
from tripgrid.session import materialize, work_dir
from tripgrid.sources.tables import Tables

PAGE_HEADERS = [("page_url", "Page URL"), ("custom_label", "Custom label")]
REMARKETING_HEADERS = [
    ("property_id", "Property ID"), ("property_name", "Property Name"), ("final_url", "Final URL"),
    ("image_url", "Image URL"), ("destination_name", "Destination Name"), ("description", "Description"),
    ("price", "Price"), ("star_rating", "Star Rating"), ("category", "Category"),
]


@dataclass(frozen=True)
class FeedConfig:
    site: str = "https://www.example.com"
    partner: str = "tripgrid"
    page_prefix: str = "page_feed"
    remarketing_prefix: str = "remarketing_feed"
    page_base_url: str = "https://feeds.example.com/page"
    remarketing_base_url: str = "https://feeds.example.com/remarketing"
    max_rows: int = 700_000


DEFAULT = FeedConfig()


def _rows(spark: SparkSession, root: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    return feeds.feed_listings(t.listing_catalog, t.market_dims, t.score_ladder, cfg.site, cfg.partner)


def normalize_feed_listings(spark: SparkSession, root: str) -> DataFrame:
    return feeds.normalize_feed_listings(Tables(spark, root).listing_catalog)


def market_enrichment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feeds.market_enrichment(t.listing_catalog, t.market_dims)


def price_score(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    cat = feeds.with_ladder(t.listing_catalog.select("id", "usd_price"), t.score_ladder)
    return cat.select("id", "usd_price", feeds.price_score_col(F.col("usd_price")).alias("score"))


def price_segments(spark: SparkSession, root: str) -> DataFrame:
    cat = Tables(spark, root).listing_catalog
    return cat.select("id", "usd_price", feeds.price_segment_col(F.col("usd_price")).alias("segment"))


def page_urls(spark: SparkSession, root: str, site: str = DEFAULT.site) -> DataFrame:
    return feeds.page_urls(Tables(spark, root).listing_catalog, site)


def eligible_feed_listings(spark: SparkSession, root: str) -> DataFrame:
    return feeds.eligible(_rows(spark, root)).select("id", "continent", "ad_url")


def page_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    return feeds.page_feed_rows(_rows(spark, root))


def ad_descriptions(spark: SparkSession, root: str) -> DataFrame:
    return feeds.eligible(_rows(spark, root)).select("id", "description")


def remarketing_rows(spark: SparkSession, root: str) -> DataFrame:
    return feeds.remarketing_rows(_rows(spark, root))


def feed_lines(rows: DataFrame, cfg: FeedConfig, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every feed line with its campaign, series, line number, part and file name.

    ``carry`` names row columns kept on every line, so writers need no join back.
    """
    ok = feeds.eligible(rows)
    page = ok.select(F.lit("page").alias("campaign_type"), F.lower("continent").alias("series"),
                     "continent", "id", *carry)
    rem = ok.select(F.lit("remarketing").alias("campaign_type"), F.lit("remarketing").alias("series"),
                    F.lit(None).cast("string").alias("continent"), "id", *carry)
    lines = sharding.number_lines(page.unionByName(rem), ["campaign_type", "series"], ["id"])
    lines = sharding.assign_row_parts(lines, cfg.max_rows)
    totals = lines.groupBy("campaign_type", "series").agg(F.max("part").alias("_parts"))
    lines = lines.join(F.broadcast(totals), ["campaign_type", "series"])
    page_name = F.when(F.col("_parts") == 1, F.concat(F.lit(cfg.page_prefix + "_"), F.col("series"), F.lit(".csv"))) \
                 .otherwise(F.concat(F.lit(cfg.page_prefix + "_"), F.col("series"), F.lit("_part"),
                                     F.col("part").cast("string"), F.lit(".csv")))
    rem_name = F.concat(F.lit(cfg.remarketing_prefix + "_part"), F.col("part").cast("string"), F.lit(".csv"))
    name = F.when(F.col("campaign_type") == "page", page_name).otherwise(rem_name)
    return lines.select("campaign_type", "continent", "id", "line_no", "part", name.alias("file_name"), *carry)


def assign_feed_files(spark: SparkSession, root: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    return feed_lines(_rows(spark, root, cfg), cfg).select("campaign_type", "id", "line_no", "part", "file_name")


def _validate(spark: SparkSession, root: str, cfg: FeedConfig) -> Tables:
    if cfg.max_rows <= 0:
        raise ValueError("max_rows must be positive")
    t = Tables(spark, root)
    for name in ("market_dims", "score_ladder"):
        try:
            getattr(t, name).schema
        except AnalysisException as err:
            raise FileNotFoundError(f"dimension table {name} is missing under {root}") from err
    return t


def run_ad_feeds(spark: SparkSession, root: str, out_dir: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Write both feeds and the feed index under ``out_dir``; return one row per file."""
    t = _validate(spark, root, cfg)
    rows = feeds.feed_listings(t.listing_catalog, t.market_dims, t.score_ladder, cfg.site, cfg.partner)
    carry = ("ad_url", "custom_label", "booking_id", "property_name", "final_url", "image_url",
             "destination_name", "description", "price", "star_rating", "category")
    full = materialize(feed_lines(rows, cfg, carry).withColumnRenamed("ad_url", "page_url")
                       .withColumnRenamed("booking_id", "property_id"), "feed-lines")
    lines = full.select("campaign_type", "file_name", "continent", "id")
    publish.write_named_csv(full.where(F.col("campaign_type") == "page"), out_dir, "file_name", "line_no",
                            PAGE_HEADERS)
    publish.write_named_csv(full.where(F.col("campaign_type") == "remarketing"), out_dir, "file_name", "line_no",
                            REMARKETING_HEADERS)
    files = lines.groupBy("campaign_type", "file_name", "continent").agg(
        F.count(F.lit(1)).alias("rows"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    files = materialize(files, "feed-files")
    if files.where(F.col("campaign_type") == "remarketing").limit(1).count() == 0:
        empty = f"{cfg.remarketing_prefix}_part1.csv"
        header = ",".join(h for _, h in REMARKETING_HEADERS)
        stub = spark.createDataFrame([(empty, 0, header)], "file_name string, line_no int, line string")
        publish.write_named_text(stub, out_dir, "file_name", "line_no", "line", line_sep="\r\n")
        files = files.unionByName(spark.createDataFrame(
            [("remarketing", empty, None, 0, None, None)],
            "campaign_type string, file_name string, continent string, rows bigint, first_id string, "
            "last_id string"))
    index = manifest(files, cfg)
    index_df = index.withColumn("_name", F.lit("feed_index.csv")).withColumn("_order", F.lit(0))
    publish.write_named_csv(index_df.coalesce(1), out_dir, "_name", "_order",
                            [(c, c) for c in ("campaign_type", "file_name", "continent", "rows", "feed_url")])
    return files.select("campaign_type", "file_name", "continent", "rows", "first_id", "last_id")


def manifest(files: DataFrame, cfg: FeedConfig) -> DataFrame:
    base = F.when(F.col("campaign_type") == "page", F.lit(cfg.page_base_url.rstrip("/"))) \
            .otherwise(F.lit(cfg.remarketing_base_url.rstrip("/")))
    return files.select("campaign_type", "file_name", "continent", F.col("rows").cast("long").alias("rows"),
                        F.concat(base, F.lit("/"), F.col("file_name")).alias("feed_url")) \
                .orderBy("campaign_type", "file_name")


def generate_ad_feeds(spark: SparkSession, root: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    return run_ad_feeds(spark, root, work_dir(spark, "ad_feeds"), cfg)


def ad_feed_manifest(spark: SparkSession, root: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    out_dir = work_dir(spark, "ad_feeds")
    files = run_ad_feeds(spark, root, out_dir, cfg)
    return manifest(files, cfg)


# Expected-result SQL (DuckDB, tables registered as views under their names) stating
# what the feed queries return; tests compare the Spark jobs with it.

_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _void_sql(x: str) -> str:
    return f"coalesce(nullif({_strip_sql(x)}, ''), 'void')"


def _first_usable_sql(x: str) -> str:
    return (f"coalesce(list_filter(list_transform(coalesce({x}, []), lambda e: {_strip_sql('e')}), "
            f"lambda e: e is not null and e <> '')[1], 'void')")


NORMALIZE_FEED_LISTINGS_SQL = f"""
select id, {_void_sql('booking_id')} booking_id, {_void_sql('property_name')} property_name,
  {_void_sql('property_slug')} property_slug, {_void_sql('city')} city, {_void_sql('state')} state,
  upper({_void_sql('country_code')}) country_code,
  {_first_usable_sql('activity_categories')} category, {_first_usable_sql('images')} image_url,
  list_filter(list_transform(coalesce(property_attributes, []), lambda e: {_strip_sql('e')}),
              lambda e: e is not null and e <> '') property_attributes,
  usd_price
from listing_catalog
"""

_MARKETS_SQL = f"""markets as (
  select k country_key, {_void_sql('m.name')} country, {_void_sql('m.continent_code')} continent,
         {_void_sql('m.tier_dest')} tier, {_void_sql('m.region')} region
  from (select upper({_strip_sql('code')}) k,
               min({{'name': name, 'continent_code': continent_code, 'tier_dest': tier_dest, 'region': region}}) m
        from market_dims group by 1))"""

MARKET_ENRICHMENT_SQL = f"""
with {_MARKETS_SQL}
select c.id, upper({_strip_sql('c.country_code')}) country_key, coalesce(m.country, 'void') country,
  coalesce(m.continent, 'void') continent, coalesce(m.tier, 'void') tier, coalesce(m.region, 'void') region
from listing_catalog c left join markets m on m.country_key = upper({_strip_sql('c.country_code')})
"""

PRICE_SCORE_SQL = """
select c.id, c.usd_price, (select min(score) from score_ladder s where s.score >= c.usd_price) score
from listing_catalog c
"""

PRICE_SEGMENTS_SQL = """
select id, usd_price, case when usd_price is null then 'void' when usd_price < 200 then 'segments 1'
  when usd_price < 500 then 'segments 2' when usd_price < 1000 then 'segments 3'
  when usd_price < 5000 then 'segments 4' else 'segments 5' end segment
from listing_catalog
"""

_ELIGIBLE_SQL = f"""{_MARKETS_SQL},
urls as (
  select id, case when slug = 'void' or pid = 'void' then 'void'
    else '{DEFAULT.site}/property/' || url_encode(slug) || '/' || url_encode(pid) end ad_url
  from (select id, {_void_sql('property_slug')} slug,
          case when booking_id is not null and booking_id <> '' then {_void_sql('booking_id')}
               else {_void_sql('id')} end pid from listing_catalog)),
eligible as (
  select u.id, coalesce(m.continent, 'void') continent, u.ad_url
  from urls u join listing_catalog c on c.id = u.id
  left join markets m on m.country_key = upper({_strip_sql('c.country_code')})
  where u.ad_url <> 'void' and coalesce(m.continent, 'void') in ('AFR', 'AS', 'EUR', 'NAM', 'OC', 'SAM'))"""

ELIGIBLE_FEED_LISTINGS_SQL = f"""
with {_ELIGIBLE_SQL}
select * from eligible
"""

ASSIGN_FEED_FILES_SQL = f"""
with {_ELIGIBLE_SQL},
lines as (
  select 'page' campaign_type, lower(continent) series, id from eligible
  union all select 'remarketing', 'remarketing', id from eligible),
numbered as (
  select *, row_number() over (partition by campaign_type, series order by id) line_no from lines),
parted as (
  select *, cast(ceil(line_no / {DEFAULT.max_rows}) as integer) part,
         max(cast(ceil(line_no / {DEFAULT.max_rows}) as integer)) over (partition by campaign_type, series) parts
  from numbered)
select campaign_type, id, line_no, part,
  case when campaign_type = 'remarketing' then '{DEFAULT.remarketing_prefix}_part' || part || '.csv'
       when parts = 1 then '{DEFAULT.page_prefix}_' || series || '.csv'
       else '{DEFAULT.page_prefix}_' || series || '_part' || part || '.csv' end file_name
from parted
"""


def _num_sql(x: str, keep_zero: bool) -> str:
    whole = f"cast(cast({x} as bigint) as varchar)" + (" || '.0'" if keep_zero else "")
    return f"case when {x} is null then 'void' when {x} = floor({x}) then {whole} else cast({x} as varchar) end"


_FEED_ROWS_SQL = f"""{_ELIGIBLE_SQL},
rows as (
  select e.id, e.continent, e.ad_url, c.booking_id, c.property_name, c.usd_price,
    {_void_sql('c.city')} city, {_void_sql('c.state')} state,
    coalesce(m.country, 'void') country, coalesce(m.tier, 'void') tier, coalesce(m.region, 'void') region,
    {_first_usable_sql('c.activity_categories')} category, {_first_usable_sql('c.images')} image_url,
    (select min(score) from score_ladder s where s.score >= c.usd_price) score
  from eligible e join listing_catalog c on c.id = e.id
  left join markets m on m.country_key = upper({_strip_sql('c.country_code')})),
described as (
  select *,
    case when booking_id is null or booking_id = '' then 'Discover'
         else ['Discover', 'Explore', 'Enjoy', 'Experience', 'Book'][
           cast(list_sum(list_transform(string_split(booking_id, ''), lambda ch: unicode(ch))) % 5 as integer) + 1]
    end opener,
    case when category = 'void' then 'experience' else lower({_strip_sql("replace(category, '_', ' ')")}) end phrase,
    concat_ws(', ', nullif(city, 'void'), nullif(country, 'void')) place
  from rows)"""

PAGE_FEED_ROWS_SQL = f"""
with {_FEED_ROWS_SQL}
select id, continent, ad_url page_url, concat_ws(';', 'SINGLE_PRODUCT', city, country, 'void',
  case when usd_price is null then 'void' when usd_price < 200 then 'segments 1' when usd_price < 500 then 'segments 2'
       when usd_price < 1000 then 'segments 3' when usd_price < 5000 then 'segments 4' else 'segments 5' end,
  {_num_sql('usd_price', False)}, {_num_sql('score', False)}, 'void', '{DEFAULT.partner}', continent, tier,
  'property', region) custom_label
from rows
"""

AD_DESCRIPTIONS_SQL = f"""
with {_FEED_ROWS_SQL}
select id, case when place = '' then opener || ' this ' || phrase || ' experience.'
                else opener || ' this ' || phrase || ' in ' || place || '.' end description
from described
"""

REMARKETING_ROWS_SQL = f"""
with {_FEED_ROWS_SQL}
select id, booking_id property_id, property_name,
  ad_url || '?origin=csv_feed&score=' || {_num_sql('score', True)} final_url, image_url,
  city || ', ' || state || ', ' || country destination_name,
  case when place = '' then opener || ' this ' || phrase || ' experience.'
       else opener || ' this ' || phrase || ' in ' || place || '.' end description,
  case when usd_price is null then 'void' else cast(cast(round_even(usd_price, 0) as bigint) as varchar) || ' USD' end
    price,
  'void' star_rating, category
from described
"""
