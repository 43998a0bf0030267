"""Declared schemas at every boundary: the nested feed and the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# One item of a feed event.  utc_date is read as an exact decimal so that
# fractional epoch seconds convert to microseconds without float error.
FEED_ITEM = T.StructType(
    [
        T.StructField("utc_date", T.DecimalType(20, 6)),
        T.StructField("artist_name", T.StringType()),
        T.StructField("item_type", T.StringType()),
        T.StructField("item_description", T.StringType()),
        T.StructField("album_title", T.StringType()),
        T.StructField("slug_type", T.StringType()),
        T.StructField("track_album_slug_text", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("amount_paid", T.DoubleType()),
        T.StructField("item_price", T.DoubleType()),
        T.StructField("amount_paid_usd", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("art_id", T.LongType()),
        T.StructField("releases", T.StringType()),
        T.StructField("package_image_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("amount_paid_fmt", T.StringType()),
        T.StructField("art_url", T.StringType()),
    ]
)

FEED_EVENT = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("utc_date", T.DecimalType(20, 6)),
        T.StructField("items", T.ArrayType(FEED_ITEM)),
    ]
)

# Window bounds are kept as the JSON text so that the integer check and the
# "as written" rendering both work from one parse.
FEED_DATA = T.StructType(
    [
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("data_delay_sec", T.LongType()),
        T.StructField("server_time", T.LongType()),
        T.StructField("events", T.ArrayType(FEED_EVENT)),
    ]
)

CORRUPT_FIELD = "_corrupt_payload"

FEED_PAYLOAD = T.StructType(
    [
        T.StructField("feed_data", FEED_DATA),
        T.StructField(CORRUPT_FIELD, T.StringType()),
    ]
)

# Warehouse tables: surrogate keys are bigint, money is DECIMAL(18,2).
WAREHOUSE = {
    "country": T.StructType(
        [T.StructField("country_id", T.LongType(), False), T.StructField("country_name", T.StringType(), False)]
    ),
    "artist": T.StructType(
        [T.StructField("artist_id", T.LongType(), False), T.StructField("artist_name", T.StringType(), False)]
    ),
    "genre": T.StructType(
        [T.StructField("genre_id", T.LongType(), False), T.StructField("genre_name", T.StringType(), False)]
    ),
    "type": T.StructType(
        [T.StructField("type_id", T.LongType(), False), T.StructField("type_name", T.StringType(), False)]
    ),
    "release": T.StructType(
        [
            T.StructField("release_id", T.LongType(), False),
            T.StructField("release_name", T.StringType(), False),
            T.StructField("release_date", T.DateType(), False),
            T.StructField("artist_id", T.LongType()),
            T.StructField("type_id", T.LongType()),
        ]
    ),
    "release_genre": T.StructType(
        [T.StructField("release_id", T.LongType(), False), T.StructField("genre_id", T.LongType(), False)]
    ),
    "sale": T.StructType(
        [
            T.StructField("sale_id", T.LongType(), False),
            T.StructField("sale_price", T.DecimalType(18, 2), False),
            T.StructField("sale_date", T.TimestampType(), False),
            T.StructField("country_id", T.LongType()),
            T.StructField("release_id", T.LongType()),
        ]
    ),
    "subscriber": T.StructType(
        [
            T.StructField("subscriber_id", T.LongType(), False),
            T.StructField("subscriber_email", T.StringType(), False),
            T.StructField("subscribe_alert", T.BooleanType(), False),
            T.StructField("subscribe_report", T.BooleanType(), False),
        ]
    ),
    "subscriber_genre": T.StructType(
        [T.StructField("subscriber_id", T.LongType(), False), T.StructField("genre_id", T.LongType(), False)]
    ),
}
