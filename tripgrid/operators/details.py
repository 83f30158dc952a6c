"""Listing detail operators: primary location, display name, slugs, place
lookups and the flattened listing row.

Every operator works on a DataFrame of detail records (one per version or one
per listing) and adds or projects columns; lookups are left joins against the
small dimension tables, which the adaptive planner broadcasts when their
measured size allows and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions import text
from tripgrid.functions.ids import location_id
from tripgrid.operators.versions import latest_by_source

FEED_CODE = 111
PROPERTY_TYPE = "attraction"
KIND_ORDER = ("city", "district", "landmark", "region")  # earlier kinds name a code first
MAX_IMAGES = 15


def with_primary_location(df: DataFrame) -> DataFrame:
    """Add `_loc` (struct with `loc_index` and the chosen location) per record.

    The first location of type exactly `departure`, else the first location,
    else NULL.
    """
    indexed = F.transform("locations", lambda loc, i: F.struct(i.alias("loc_index"), loc.alias("loc")))
    departures = F.filter(indexed, lambda x: x["loc"]["type"] == F.lit("departure"))
    return df.withColumn("_loc", F.coalesce(F.get(departures, 0), F.get(indexed, 0)))


def primary_location(newest: DataFrame) -> DataFrame:
    d = with_primary_location(newest)
    loc = F.col("_loc.loc")
    lat, lon = loc["coordinates"]["latitude"], loc["coordinates"]["longitude"]
    both = lat.isNotNull() & lon.isNotNull()
    return d.select(
        "id",
        F.col("_loc.loc_index").cast("int").alias("loc_index"),
        loc["address"].alias("address"),
        loc["city"].alias("city_code"),
        loc["country"].alias("country"),
        loc["post_code"].alias("post_code"),
        loc["type"].alias("loc_type"),
        F.when(both, lat).alias("latitude"),
        F.when(both, lon).alias("longitude"),
    )


def full_display_name(name_col: str = "name", id_col: str = "id"):
    """`en-us` value if the key exists, else the first entry; NULL or empty gives the id."""
    m = F.col(name_col)
    value = F.when(F.map_contains_key(m, F.lit("en-us")), F.try_element_at(m, F.lit("en-us"))) \
             .otherwise(F.get(F.map_values(m), 0))
    return F.when(value.isNull() | (value == ""), F.col(id_col)).otherwise(value)


def display_names(newest: DataFrame) -> DataFrame:
    full = full_display_name()
    return newest.select("id", F.substring(full, 1, 450).alias("property_name"), full.alias("full_name"))


def listing_slugs(names: DataFrame) -> DataFrame:
    """Slugs of `full_name` in the canonical, lake and Unicode styles."""
    n = F.col("full_name")
    return names.select("id", text.slug(n).alias("slug"), text.slug_lake(n).alias("slug_lake"),
                        text.slug_unicode(n).alias("slug_unicode"))


def resolve_location_names(location_names: DataFrame) -> DataFrame:
    """One name per (country_code, code): city before district, landmark, region;
    the smallest file position within a kind."""
    rank = F.array_position(F.array(*[F.lit(k) for k in KIND_ORDER]), F.col("kind"))
    named = location_names.where(F.col("code").isNotNull() & F.col("name").isNotNull() & (rank > 0))
    best = named.groupBy("country_code", "code").agg(
        F.min_by(F.struct("name", "kind"), F.struct(rank.alias("r"), F.col("source_pos"))).alias("w"))
    return best.select("country_code", "code", F.col("code").cast("string").alias("code_text"),
                       F.col("w.name").alias("name"), F.col("w.kind").alias("kind"))


def resolve_country_names(country_names: DataFrame) -> DataFrame:
    """Lower-cased code to name; the entry with the greatest file position wins."""
    rows = country_names.where(F.col("country_code").isNotNull() & F.col("country").isNotNull())
    return (rows.groupBy(F.lower("country_code").alias("country_code"))
            .agg(F.max_by("country", "source_pos").alias("country")))


def country_code_of(country: F.Column) -> F.Column:
    """Lower-cased location country; `xx` when NULL or empty (no trimming)."""
    return F.lower(F.when(country.isNull() | (country == ""), F.lit("xx")).otherwise(country))


def with_geo_columns(records: DataFrame, location_names: DataFrame) -> DataFrame:
    """Add `_loc`, `country_code`, `location_id` and `city` to detail records."""
    d = with_primary_location(records)
    d = d.withColumn("country_code", country_code_of(F.col("_loc.loc.country"))) \
         .withColumn("_city_code", F.col("_loc.loc.city")) \
         .withColumn("location_id", F.col("_city_code").cast("string"))
    names = resolve_location_names(location_names).select(
        F.col("country_code").alias("_n_cc"), F.col("code").alias("_n_code"), F.col("name").alias("_n_name"))
    joined = d.join(names, (d["country_code"] == names["_n_cc"]) & (d["_city_code"] == names["_n_code"]), "left")
    return joined.withColumn("city", F.substring("_n_name", 1, 250)).drop("_n_cc", "_n_code", "_n_name")


def resolve_listing_city(newest: DataFrame, location_names: DataFrame) -> DataFrame:
    return with_geo_columns(newest, location_names).select("id", "country_code", "location_id", "city")


def photo_urls() -> F.Column:
    """Non-NULL, non-empty photo URLs in order, repeats kept."""
    urls = F.transform(F.coalesce(F.col("photos"), F.array()), lambda p: p["url"])
    return F.filter(urls, lambda u: u.isNotNull() & (u != ""))


def partner_links(newest: DataFrame) -> DataFrame:
    """(id, partners_url): the whole links to a listing's page on the web and in the app, as delivered."""
    return newest.select("id", F.struct(F.col("urls.web.detail").alias("web"), F.col("urls.app.detail").alias("app")).alias("partners_url"))


def build_properties(newest: DataFrame, location_names: DataFrame, country_names: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Flatten each listing's newest record into the listing table's detail columns; ``carry`` names columns kept as they are."""
    d = with_geo_columns(newest, location_names)
    countries = resolve_country_names(country_names).select(
        F.col("country_code").alias("_c_cc"), F.col("country").alias("country"))
    d = d.join(countries, d["country_code"] == countries["_c_cc"], "left").drop("_c_cc")
    loc = F.col("_loc.loc")
    lat, lon = loc["coordinates"]["latitude"], loc["coordinates"]["longitude"]
    both = lat.isNotNull() & lon.isNotNull()
    full = full_display_name()
    urls = photo_urls()
    empty = F.array().cast("array<string>")
    score = F.coalesce(F.col("ratings.score"), F.lit(0.0))
    return d.select(
        "id", *carry,
        F.substring("id", 1, 100).alias("booking_id"),
        F.lit(FEED_CODE).cast("int").alias("feed"),
        F.lit(PROPERTY_TYPE).alias("property_type"),
        F.substring(full, 1, 450).alias("property_name"),
        text.slug(full).alias("property_slug"),
        "country_code", "country", "city", "location_id",
        F.substring(loc["address"], 1, 500).alias("display"),
        F.substring(loc["post_code"], 1, 50).alias("zip_code"),
        F.when(both, lat).alias("latitude"),
        F.when(both, lon).alias("longitude"),
        F.coalesce("categories", empty).alias("activity_categories"),
        F.coalesce("badges", empty).alias("property_attributes"),
        F.coalesce("supported_languages", empty).alias("languages"),
        F.substring(F.array_join(F.coalesce("supported_languages", empty), ","), 1, 250).alias("supported_languages"),
        F.slice(urls, 1, MAX_IMAGES).alias("images"),
        F.size(urls).cast("int").alias("uploaded_image_count"),
        score.alias("review_score"),
        score.cast("decimal(5,2)").alias("review_score_general"),
        F.coalesce(F.col("ratings.number_of_reviews"), F.lit(0)).cast("int").alias("number_of_review"),
        F.substring(F.col("urls.web.detail"), 1, 600).alias("feed_provider_url"),
    )


def build_localized(details: DataFrame, location_names: DataFrame) -> DataFrame:
    """Per-language rows from every detail version; the newest candidate per
    (listing, language, country) wins, so locales dropped later are kept."""
    d = with_geo_columns(details.where(F.col("id").isNotNull()), location_names)
    full = full_display_name()
    d = d.withColumn("_slug", text.slug(full)).withColumn("_address", F.col("_loc.loc.address"))
    entries = d.select(
        F.col("id").alias("property_id"), "country_code", "long_description", "_slug", "_address",
        "source_path", "source_pos", F.explode(F.map_entries("name")).alias("e"))
    cand = entries.select(
        "property_id", F.col("e.key").alias("language"), "country_code",
        F.col("e.value").alias("property_name"),
        F.try_element_at("long_description", F.col("e.key")).alias("property_description"),
        F.col("_slug").alias("property_slug"), F.col("_address").alias("address"),
        "source_path", "source_pos")
    best = latest_by_source(cand, ["property_id", "language", "country_code"],
                            ["property_name", "property_description", "property_slug", "address"])
    return best.select("property_id", "language", "country_code", "property_name", "property_description",
                       "property_slug", "address", F.lit(FEED_CODE).cast("int").alias("feed"),
                       F.lit(PROPERTY_TYPE).alias("property_type"))


def build_images(details: DataFrame, location_names: DataFrame) -> DataFrame:
    """One row per (listing, photo URL) across all versions; the country is that
    of the newest version holding the URL."""
    d = with_geo_columns(details.where(F.col("id").isNotNull()), location_names)
    rows = d.select(F.col("id").alias("property_id"), "country_code", "source_path", "source_pos",
                    F.explode(F.array_distinct(photo_urls())).alias("url"))
    best = latest_by_source(rows, ["property_id", "url"], ["country_code"])
    return best.select("property_id", "url", "country_code", F.lit(str(FEED_CODE)).alias("feed"),
                       F.lit(False).alias("is_deleted"))


def build_location_stubs(newest: DataFrame) -> DataFrame:
    """One location stub per listing whose primary location has both coordinates."""
    p = primary_location(newest).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return p.select(F.col("id").alias("property_id"), location_id(F.col("id")).alias("location_id"),
                    "latitude", "longitude")
