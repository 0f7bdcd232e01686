"""Explicit schemas of the input tables.

Passing a schema avoids an inference pass over the data and pins column types,
so a malformed file fails loudly instead of silently changing a type.
"""

from pyspark.sql.types import (DoubleType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _fields(*names_and_types):
    return [StructField(name, dtype, True) for name, dtype in names_and_types]


ATTRIBUTES_TYPE = StructType(_fields(
    ("BusinessAcceptsCreditCards", StringType()),
    ("RestaurantsPriceRange2", StringType()),
    ("WiFi", StringType()),
))

# Opening hours per weekday, such as "9:0-17:0".
HOURS_TYPE = StructType(_fields(*[(day, StringType()) for day in (
    "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")]))

BUSINESS_SCHEMA = StructType(_fields(
    ("business_id", StringType()),
    ("name", StringType()),
    ("address", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("postal_code", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("stars", DoubleType()),
    ("review_count", LongType()),
    ("is_open", LongType()),
    ("attributes", ATTRIBUTES_TYPE),
    ("categories", StringType()),
    ("hours", HOURS_TYPE),
))

# Compliment counters of a user profile, in stored column order.
COMPLIMENT_COLUMNS = [
    "compliment_hot", "compliment_more", "compliment_profile", "compliment_cute",
    "compliment_list", "compliment_note", "compliment_plain", "compliment_cool",
    "compliment_funny", "compliment_writer", "compliment_photos",
]

USERS_SCHEMA = StructType(_fields(
    ("user_id", StringType()),
    ("name", StringType()),
    ("review_count", LongType()),
    ("member_since", StringType()),
    ("useful", LongType()),
    ("funny", LongType()),
    ("cool", LongType()),
    ("elite", StringType()),
    ("fans", LongType()),
    ("average_stars", DoubleType()),
    *[(name, LongType()) for name in COMPLIMENT_COLUMNS],
))

REVIEW_SCHEMA = StructType(_fields(
    ("review_id", StringType()),
    ("user_id", StringType()),
    ("business_id", StringType()),
    ("stars", DoubleType()),
    ("useful", LongType()),
    ("funny", LongType()),
    ("cool", LongType()),
    ("text", StringType()),
    ("date", StringType()),
))

REVIEW_FEED_SCHEMA = StructType(_fields(
    ("line_no", LongType()),
    ("arrived_at", TimestampType()),
    ("value", StringType()),
))

# One JSON object of the feed carries the review columns.
FEED_RECORD_SCHEMA = REVIEW_SCHEMA

TABLE_SCHEMAS = {
    "business": BUSINESS_SCHEMA,
    "users": USERS_SCHEMA,
    "review": REVIEW_SCHEMA,
    "review_feed": REVIEW_FEED_SCHEMA,
}
