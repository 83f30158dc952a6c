"""Advertising feed operators over the stored listing catalog.

All rules are column expressions on one pass over the catalog. The two lookups
are a left join against the market table (fixed size, broadcast by the
adaptive planner) and the price-score ladder, a sorted list in one row that each
price is looked up in by binary search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.text import VOID, number_text, strip_ws, url_component, void

CONTINENTS = ("AFR", "AS", "EUR", "NAM", "OC", "SAM")  # advertised markets; others leave both feeds
OPENERS = ("Discover", "Explore", "Enjoy", "Experience", "Book")  # picked by code-point sum mod 5
SEGMENT_BOUNDS = (200, 500, 1000, 5000)  # lower bounds of segments 2..5


def first_usable(arr: Column) -> Column:
    """First element that is non-blank after stripping, stripped; else `void`."""
    stripped = F.filter(F.transform(F.coalesce(arr, F.array().cast("array<string>")), strip_ws),
                        lambda x: x.isNotNull() & (x != ""))
    return F.coalesce(F.get(stripped, 0), F.lit(VOID))


def normalize_feed_listings(catalog: DataFrame) -> DataFrame:
    attrs = F.filter(F.transform(F.coalesce("property_attributes", F.array().cast("array<string>")), strip_ws),
                     lambda x: x.isNotNull() & (x != ""))
    return catalog.select(
        "id",
        *[void(F.col(c)).alias(c) for c in ("booking_id", "property_name", "property_slug", "city", "state")],
        F.upper(void(F.col("country_code"))).alias("country_code"),
        first_usable(F.col("activity_categories")).alias("category"),
        first_usable(F.col("images")).alias("image_url"),
        attrs.alias("property_attributes"),
        "usd_price",
    )


def market_key(c: Column) -> Column:
    return F.upper(strip_ws(c))


def market_table(market_dims: DataFrame) -> DataFrame:
    """One market row per normalized code (the smallest row wins a repeated code)."""
    m = market_dims.select(market_key(F.col("code")).alias("country_key"),
                           F.struct("name", "continent_code", "tier_dest", "region").alias("m"))
    m = m.groupBy("country_key").agg(F.min("m").alias("m"))
    return m.select("country_key",
                    void(F.col("m.name")).alias("country"),
                    void(F.col("m.continent_code")).alias("continent"),
                    void(F.col("m.tier_dest")).alias("tier"),
                    void(F.col("m.region")).alias("region"))


def market_enrichment(catalog: DataFrame, market_dims: DataFrame) -> DataFrame:
    keyed = catalog.select("id", market_key(F.col("country_code")).alias("country_key"))
    j = keyed.join(market_table(market_dims), "country_key", "left")
    return j.select("id", "country_key", *[F.coalesce(c, F.lit(VOID)).alias(c)
                                           for c in ("country", "continent", "tier", "region")])


def with_ladder(rows: DataFrame, score_ladder: DataFrame) -> DataFrame:
    """Adds `ladder`, the sorted distinct score values, to every row."""
    return rows.crossJoin(F.broadcast(score_ladder.agg(F.sort_array(F.collect_set("score")).alias("ladder"))))


def price_score_col(price: Column) -> Column:
    """Smallest `ladder` value >= price (a forward as-of lookup); NULL above the top.

    A binary search: each step moves on while the value there is still too small.
    """
    steps = F.array(*[F.lit(1 << k) for k in range(30, -1, -1)])
    below = F.aggregate(steps, F.lit(-1), lambda at, step: F.when(F.get("ladder", at + step) < price, at + step).otherwise(at))
    return F.when(price.isNotNull(), F.get("ladder", below + 1))


def price_segment_col(price: Column) -> Column:
    seg = F.when(price.isNull(), F.lit(VOID))
    for i, bound in enumerate(SEGMENT_BOUNDS):
        seg = seg.when(price < F.lit(float(bound)), F.lit(f"segments {i + 1}"))
    return seg.otherwise(F.lit(f"segments {len(SEGMENT_BOUNDS) + 1}"))


def ad_url_col(site: str) -> Column:
    slug = void(F.col("property_slug"))
    booking = F.col("booking_id")
    pid = F.when(booking.isNotNull() & (booking != ""), void(booking)).otherwise(void(F.col("id")))
    site = site.rstrip("/")
    return F.when((slug == VOID) | (pid == VOID), F.lit(VOID)).otherwise(
        F.concat(F.lit(site + "/property/"), url_component(slug), F.lit("/"), url_component(pid)))


def sitemap_url_col(site: str) -> Column:
    site = site.rstrip("/")
    return F.concat(F.lit(site + "/property/"), F.coalesce(F.col("property_slug"), F.col("id")),
                    F.lit("/"), F.col("id"))


def page_urls(catalog: DataFrame, site: str) -> DataFrame:
    return catalog.select("id", ad_url_col(site).alias("ad_url"), sitemap_url_col(site).alias("sitemap_url"))


def opener_col(booking_id: Column) -> Column:
    codes = F.aggregate(F.transform(F.split(booking_id, ""), lambda ch: F.ascii(ch).cast("long")),
                        F.lit(0).cast("long"), lambda acc, x: acc + x)
    idx = F.when(booking_id.isNull() | (booking_id == ""), F.lit(0)).otherwise(codes % 5)
    return F.element_at(F.array(*[F.lit(o) for o in OPENERS]), (idx + 1).cast("int"))


def description_col(booking_id: Column, category: Column, city: Column, country: Column) -> Column:
    phrase = F.lower(strip_ws(F.replace(category, F.lit("_"), F.lit(" "))))
    phrase = F.when(category == VOID, F.lit("experience")).otherwise(phrase)
    place = F.concat_ws(", ", F.when(city != VOID, city), F.when(country != VOID, country))
    opener = opener_col(booking_id)
    return F.when(place == "", F.concat(opener, F.lit(" this "), phrase, F.lit(" experience."))) \
            .otherwise(F.concat(opener, F.lit(" this "), phrase, F.lit(" in "), place, F.lit(".")))


def feed_listings(catalog: DataFrame, market_dims: DataFrame, score_ladder: DataFrame,
                  site: str, partner: str) -> DataFrame:
    """Every catalog listing with all feed columns (eligibility as a flag).

    One scan of the catalog and one lookup join on the market key; no
    self-joins, so the only exchange is the (usually broadcast) market table.
    """
    keyed = with_ladder(catalog.drop("country"), score_ladder).withColumn("country_key", market_key(F.col("country_code")))
    d = keyed.join(market_table(market_dims), "country_key", "left")
    for c in ("country", "continent", "tier", "region"):
        d = d.withColumn(c, F.coalesce(c, F.lit(VOID)))
    price = F.col("usd_price")
    d = (d.withColumn("n_city", void(F.col("city"))).withColumn("n_state", void(F.col("state")))
         .withColumn("category", first_usable(F.col("activity_categories")))
         .withColumn("image_url", first_usable(F.col("images")))
         .withColumn("ad_url", ad_url_col(site))
         .withColumn("score", price_score_col(price))
         .withColumn("segment", price_segment_col(price)))
    label = F.concat_ws(";", F.lit("SINGLE_PRODUCT"), F.col("n_city"), F.col("country"), F.lit(VOID),
                        F.col("segment"), number_text(price, False), number_text(F.col("score"), False),
                        F.lit(VOID), F.lit(partner), F.col("continent"), F.col("tier"), F.lit("property"),
                        F.col("region"))
    rounded = F.bround(price, 0)
    return d.select(
        "id", "booking_id", "property_name", "usd_price", "ad_url", "continent", "country", "tier", "region",
        "score", "segment", "category", "image_url",
        ((F.col("ad_url") != VOID) & F.col("continent").isin(*CONTINENTS)).alias("eligible"),
        label.alias("custom_label"),
        F.concat(F.col("ad_url"), F.lit("?origin=csv_feed&score="), number_text(F.col("score"), True))
        .alias("final_url"),
        F.concat_ws(", ", F.col("n_city"), F.col("n_state"), F.col("country")).alias("destination_name"),
        description_col(F.col("booking_id"), F.col("category"), F.col("n_city"), F.col("country"))
        .alias("description"),
        F.when(price.isNull(), F.lit(VOID)).otherwise(
            F.concat(F.format_string("%d", rounded.cast("long")), F.lit(" USD"))).alias("price"),
        F.lit(VOID).alias("star_rating"),
    )


def eligible(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("eligible"))


def page_feed_rows(rows: DataFrame) -> DataFrame:
    return eligible(rows).select("id", "continent", F.col("ad_url").alias("page_url"), "custom_label")


def remarketing_rows(rows: DataFrame) -> DataFrame:
    return eligible(rows).select(
        "id", F.col("booking_id").alias("property_id"), "property_name", "final_url", "image_url",
        "destination_name", "description", "price", "star_rating", "category")

