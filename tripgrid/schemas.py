"""Explicit schemas for the change feeds and stored tables.

Feeds are always read with these schemas: unknown fields are dropped and absent
fields come back NULL, whatever a drop file happens to contain.
"""

from pyspark.sql import types as T

URLS = T.StructType([
    T.StructField("app", T.StructType([T.StructField("detail", T.StringType())])),
    T.StructField("web", T.StructType([T.StructField("detail", T.StringType())])),
])

LOCATION = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("city", T.LongType()),
    T.StructField("coordinates", T.StructType([
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ])),
    T.StructField("country", T.StringType()),
    T.StructField("post_code", T.StringType()),
    T.StructField("type", T.StringType()),
])

DETAIL_RECORD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.MapType(T.StringType(), T.StringType())),
    T.StructField("long_description", T.MapType(T.StringType(), T.StringType())),
    T.StructField("locations", T.ArrayType(LOCATION)),
    T.StructField("urls", URLS),
    T.StructField("supported_languages", T.ArrayType(T.StringType())),
    T.StructField("photos", T.ArrayType(T.StructType([T.StructField("url", T.StringType())]))),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("ratings", T.StructType([
        T.StructField("score", T.DoubleType()),
        T.StructField("number_of_reviews", T.LongType()),
    ])),
    T.StructField("badges", T.ArrayType(T.StringType())),
])

REVIEW_RECORD = T.StructType([
    T.StructField("attraction", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("author_country_code", T.StringType()),
    T.StructField("rating", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("date", T.StringType()),
])

GUEST_REVIEW_RECORD = T.StructType([
    T.StructField("attraction", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("reviewer", T.MapType(T.StringType(), T.StringType())),
    T.StructField("language_code", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("summary", T.StringType()),
    T.StructField("negative", T.StringType()),
    T.StructField("positive", T.StringType()),
    T.StructField("review_date", T.StringType()),
    T.StructField("checkin_date", T.StringType()),
    T.StructField("checkout_date", T.StringType()),
])

SCORE_RECORD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("breakdown", T.MapType(T.StringType(), T.StructType([
        T.StructField("number_of_reviews", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]))),
])

PRICE_RECORD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("price", T.StructType([
        T.StructField("currency", T.StringType()),
        T.StructField("total", T.DoubleType()),
    ])),
    T.StructField("urls", URLS),
    T.StructField("free_cancellation", T.StringType()),
])

SOURCE_FIELDS = [
    T.StructField("source_path", T.StringType()),
    T.StructField("source_pos", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
]


def with_source(record: T.StructType) -> T.StructType:
    """A feed row: the record's fields plus where and when it arrived."""
    return T.StructType(list(record.fields) + SOURCE_FIELDS)


FEED_SCHEMAS = {
    "detail_feed": with_source(DETAIL_RECORD),
    "review_feed": with_source(REVIEW_RECORD),
    "guest_review_feed": with_source(GUEST_REVIEW_RECORD),
    "score_feed": with_source(SCORE_RECORD),
    "price_feed": with_source(PRICE_RECORD),
}

# Raw drop folders name their feed; each maps to the record layout it carries.
DROP_FEED_RECORDS = {
    "attraction_details": DETAIL_RECORD,
    "reviews": REVIEW_RECORD,
    "reviews_scores": SCORE_RECORD,
    "search": PRICE_RECORD,
}

CATALOG = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("booking_id", T.StringType()),
    T.StructField("property_name", T.StringType()),
    T.StructField("property_slug", T.StringType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("feed", T.IntegerType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("display", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("location_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("images", T.ArrayType(T.StringType())),
    T.StructField("activity_categories", T.ArrayType(T.StringType())),
    T.StructField("property_attributes", T.ArrayType(T.StringType())),
    T.StructField("supported_languages", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("usd_price", T.DoubleType()),
    T.StructField("review_score", T.DoubleType()),
    T.StructField("number_of_review", T.IntegerType()),
    T.StructField("check_in", T.StringType()),
    T.StructField("check_out", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("published", T.BooleanType()),
    T.StructField("is_deleted", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

CATALOG_COLUMNS = [f.name for f in CATALOG.fields]
