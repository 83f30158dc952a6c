"""Child feeds of a listing: reviews, guest reviews, price snapshots, scores and
the quarantine of children whose listing is not imported yet.

Children are matched to known listings with equi-joins on the listing id. The
price feed is dominated by one hot listing, so every "newest per listing"
result is reduced with a partial aggregate *before* it meets the listing
table, and row-preserving joins leave the hot partition to adaptive skew-join
splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.timeparse import parse_iso_time, stay_date
from tripgrid.operators.details import FEED_CODE, resolve_listing_city
from tripgrid.operators.versions import (GEO_FIELDS, distinct_positions, latest_by_source, newest_details,
                                          source_order)

PRICE_ORPHAN = "price snapshot references an attraction not yet imported"


def known_listings(catalog: DataFrame, details: DataFrame, location_names: DataFrame) -> DataFrame:
    """(id, country_code) of every catalog id and non-NULL detail id.

    The country is that of the listing's newest detail version, else the
    stored catalog value.
    """
    fresh = resolve_listing_city(newest_details(details, GEO_FIELDS), location_names) \
        .select("id", F.col("country_code").alias("_d_cc"))
    stored = catalog.select("id", F.col("country_code").alias("_c_cc"))
    both = stored.join(fresh, "id", "full_outer")
    return both.select("id", F.coalesce("_d_cc", "_c_cc").alias("country_code"))


def review_times(reviews: DataFrame) -> DataFrame:
    return distinct_positions(reviews).select(
        "source_path", "source_pos", "date", parse_iso_time(F.col("date")).alias("review_date"))


def build_reviews(reviews: DataFrame, known: DataFrame) -> DataFrame:
    """Review rows of known listings, one per (review id, listing country)."""
    r = reviews.where(F.col("attraction").isNotNull() & F.col("id").isNotNull())
    parents = known.select(F.col("id").alias("attraction"), "country_code")
    matched = r.join(parents, "attraction", "inner")
    best = latest_by_source(matched, ["id", "country_code"],
                            ["attraction", "rating", "text", "author", "author_country_code", "language", "date"])
    lang = F.col("language")
    return best.select(
        "id", F.col("attraction").alias("property_id"), "country_code",
        F.lit(str(FEED_CODE)).alias("feed"),
        F.when(lang.isNull() | (lang == ""), F.lit("en")).otherwise(F.substring(lang, 1, 3)).alias("language_code"),
        F.coalesce(F.col("rating").cast("double"), F.lit(0.0)).alias("score"),
        F.col("text").alias("summary"),
        F.col("author").alias("reviewer_name"),
        F.col("author_country_code").alias("reviewer_country"),
        parse_iso_time(F.col("date")).alias("review_date"),
    )


def build_guest_reviews(guest: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Second-layout reviews of known listings, one per review id."""
    g = guest.where(F.col("attraction").isNotNull() & F.col("id").isNotNull())
    g = g.join(known_ids.select(F.col("id").alias("attraction")), "attraction", "left_semi")
    best = latest_by_source(g, ["id"])
    country = F.col("reviewer").getItem("country")
    return best.select(
        "id", F.col("attraction").alias("property_id"), F.lit(str(FEED_CODE)).alias("feed"),
        F.lower(F.substring(F.when(country.isNull() | (country == ""), F.lit("xx")).otherwise(country), 1, 2))
        .alias("country_code"),
        F.coalesce("language_code", F.lit("en")).alias("language_code"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
        "summary", "negative", "positive",
        F.col("reviewer").getItem("name").alias("reviewer_name"),
        "review_date", "checkin_date", "checkout_date",
    )


def stay_dates(prices: DataFrame) -> DataFrame:
    url = F.col("urls.web.detail")
    return distinct_positions(prices).select(
        "source_path", "source_pos", stay_date(url, "start_date").alias("check_in"),
        stay_date(url, "end_date").alias("check_out"))


def build_price_history(prices: DataFrame, known: DataFrame, run_ts) -> DataFrame:
    """Every distinct snapshot position of a known listing, with stay dates."""
    p = distinct_positions(prices.where(F.col("id").isNotNull()))
    parents = known.select(F.col("id").alias("property_id"), "country_code")
    matched = p.withColumnRenamed("id", "property_id").join(parents, "property_id", "inner")
    url = F.col("urls.web.detail")
    return matched.select(
        "source_path", "source_pos", "property_id",
        F.col("price.currency").alias("currency"), F.col("price.total").alias("total"),
        stay_date(url, "start_date").alias("check_in"), stay_date(url, "end_date").alias("check_out"),
        "country_code", F.lit(str(FEED_CODE)).alias("feed"), F.lit(run_ts).cast("timestamp").alias("created_at"),
    )


def price_calendar(prices: DataFrame, known_ids: DataFrame) -> DataFrame:
    """The newest and the lowest quote of each known listing for each stay start date.

    Quotes without a start date, a currency or a total are left out. The lowest total is
    that of quotes in the newest one's currency. Quotes are reduced per currency before
    they are shuffled, so a listing with very many quotes costs no more than others.
    """
    url, currency = F.col("urls.web.detail"), F.col("price.currency")
    quotes = distinct_positions(prices.where(F.col("id").isNotNull() & (currency != "") & F.col("price.total").isNotNull())).select(
        F.col("id").alias("property_id"), stay_date(url, "start_date").alias("check_in"), stay_date(url, "end_date").alias("check_out"),
        currency.alias("currency"), F.col("price.total").alias("total"), source_order().alias("order")).where("check_in IS NOT NULL")
    by_currency = quotes.groupBy("property_id", "check_in", "currency").agg(
        F.max(F.struct("order", "check_out", "total")).alias("newest"), F.min("total").alias("lowest_total"), F.count("*").alias("quotes"))
    current = by_currency.groupBy("property_id", "check_in").agg(
        F.max(F.struct("newest", "currency", "lowest_total")).alias("current"), F.sum("quotes").alias("quotes"))
    known = known_ids.select(F.col("id").alias("property_id"))
    return current.join(known, "property_id", "left_semi").select(
        "property_id", "check_in", "current.newest.check_out", "current.currency", "current.newest.total", "current.lowest_total", "quotes")


def latest_prices(prices: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Newest snapshot per known listing that has a currency and a total."""
    cur = F.col("price.currency")
    q = prices.where(F.col("id").isNotNull() & cur.isNotNull() & (cur != "") & F.col("price.total").isNotNull())
    q = q.select("id", "source_path", "source_pos", cur.alias("currency"), F.col("price.total").alias("usd_price"))
    best = latest_by_source(q, ["id"], ["currency", "usd_price"])
    return best.join(known_ids.select("id"), "id", "left_semi")


def latest_stay_dates(prices: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Newest snapshot per known listing with either stay date; both dates as text."""
    url = F.col("urls.web.detail")
    d = prices.where(F.col("id").isNotNull()).select(
        "id", "source_path", "source_pos",
        stay_date(url, "start_date").alias("ci"), stay_date(url, "end_date").alias("co"))
    d = d.where(F.col("ci").isNotNull() | F.col("co").isNotNull())
    best = latest_by_source(d, ["id"], ["ci", "co"])
    best = best.join(known_ids.select("id"), "id", "left_semi")
    return best.select("id", F.date_format("ci", "yyyy-MM-dd").alias("check_in"),
                       F.date_format("co", "yyyy-MM-dd").alias("check_out"))


def latest_price_and_dates(prices: DataFrame, known_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`latest_prices` and `latest_stay_dates` from one pass over the price feed.

    One grouped aggregate carries two `max_by`s whose ordering is NULL for rows
    that do not qualify, so each picks the newest qualifying snapshot; the
    price feed is scanned and shuffled once instead of twice.
    """
    cur, total = F.col("price.currency"), F.col("price.total")
    url = F.col("urls.web.detail")
    ci, co = stay_date(url, "start_date"), stay_date(url, "end_date")
    priced = cur.isNotNull() & (cur != "") & total.isNotNull()
    order = source_order()
    best = prices.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct(cur.alias("currency"), total.alias("usd_price")), F.when(priced, order)).alias("_p"),
        F.max_by(F.struct(ci.alias("ci"), co.alias("co")), F.when(ci.isNotNull() | co.isNotNull(), order))
        .alias("_d"))
    best = best.join(known_ids.select("id"), "id", "left_semi")
    latest = best.where(F.col("_p").isNotNull()).select("id", "_p.currency", "_p.usd_price")
    dates = best.where(F.col("_d").isNotNull()).select(
        "id", F.date_format("_d.ci", "yyyy-MM-dd").alias("check_in"),
        F.date_format("_d.co", "yyyy-MM-dd").alias("check_out"))
    return latest, dates


def latest_scores(scores: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Newest score breakdown per known listing, as JSON text."""
    s = scores.where(F.col("id").isNotNull())
    best = latest_by_source(s, ["id"], ["breakdown"]).join(known_ids.select("id"), "id", "left_semi")
    return best.select("id", F.to_json("breakdown", {"ignoreNullFields": "false"}).alias("review_scores"))


def orphan_reviews(reviews: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Review rows with a parent id that is not known (one row per position)."""
    r = distinct_positions(reviews.where(F.col("attraction").isNotNull()))
    return r.join(known_ids.select(F.col("id").alias("attraction")), "attraction", "left_anti")


def orphan_prices(prices: DataFrame, known_ids: DataFrame) -> DataFrame:
    p = distinct_positions(prices.where(F.col("id").isNotNull()))
    return p.join(known_ids.select("id"), "id", "left_anti")


def build_skips(reviews: DataFrame, prices: DataFrame, known_ids: DataFrame) -> DataFrame:
    """One skip row per listing id that children reference but is not imported.

    Price orphans take precedence, because prices load after reviews.
    """
    ids = known_ids.select("id")
    r = (reviews.where(F.col("attraction").isNotNull())
         .groupBy(F.col("attraction").alias("property_id"))
         .agg(F.max_by("id", source_order()).alias("_review_id"))
         .join(ids.select(F.col("id").alias("property_id")), "property_id", "left_anti"))
    p = (prices.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("property_id"))
         .agg(F.lit(True).alias("_priced"))
         .join(ids.select(F.col("id").alias("property_id")), "property_id", "left_anti"))
    both = r.join(p, "property_id", "full_outer")
    review_reason = F.concat(F.lit("review "), F.coalesce("_review_id", F.lit("None")),
                             F.lit(" references an attraction not yet imported"))
    return both.select(
        "property_id",
        F.when(F.col("_priced").isNotNull(), F.lit(PRICE_ORPHAN)).otherwise(review_reason).alias("reason"),
        F.lit(str(FEED_CODE)).alias("feed"),
    )
