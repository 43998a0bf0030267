"""Feed flattening and the clean-sales transform.

Events keep their 0-based position in the file (``event_index``) and items
theirs (``item_index``); ``(file_name, event_index)`` identifies a sale
through every later step, with ``item_index`` where whole carts are read.
All steps are narrow except the page join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestrends.functions.dates import epoch_to_timestamp, parse_dmy
from salestrends.functions.money import cents
from salestrends.functions.text import normalize_url

ITEM_FIELDS = ("item_type", "item_description", "album_title", "artist_name", "country", "amount_paid_usd", "url")
SOLD_TYPES = ("a", "t")
SALE_KEYS = ("file_name", "event_index", "item_index")


def sale_keys(sales: DataFrame) -> list[str]:
    """The columns that identify a sale: its file and event, and its item if whole carts were read."""
    return [key for key in SALE_KEYS if key in sales.columns]


def feed_events(ok_feed: DataFrame) -> DataFrame:
    """``(file_name, event_index, event)`` for every event of the usable files."""
    return ok_feed.select("file_name", F.posexplode("events").alias("event_index", "event")).select(
        "file_name", F.col("event_index").cast("int"), "event"
    )


def feed_first_item(ok_feed: DataFrame) -> DataFrame:
    """One row per event with a non-empty items list, from its first item only."""
    events = feed_events(ok_feed).where(F.size("event.items") > 0)
    first = F.get(F.col("event.items"), 0)
    return events.select(
        "file_name",
        "event_index",
        epoch_to_timestamp(F.col("event.utc_date")).alias("utc_date"),
        *[first[f].alias(f) for f in ITEM_FIELDS],
    )


def feed_cart_items(ok_feed: DataFrame) -> DataFrame:
    """Every item of every event in the columns of :func:`feed_first_item`, with its ``item_index``.

    An item takes the time of its event, as a first item does.
    """
    items = feed_events(ok_feed).select(
        "file_name", "event_index", F.col("event.utc_date").alias("sold_at"), F.posexplode("event.items").alias("item_index", "item")
    )
    return items.select(
        "file_name",
        "event_index",
        F.col("item_index").cast("int"),
        epoch_to_timestamp(F.col("sold_at")).alias("utc_date"),
        *[F.col("item")[f].alias(f) for f in ITEM_FIELDS],
    )


def feed_all_items(ok_feed: DataFrame) -> DataFrame:
    """Every item of every event, with event and item positions."""
    items = feed_events(ok_feed).select(
        "file_name", "event_index", F.posexplode("event.items").alias("item_index", "item")
    )
    return items.select(
        "file_name",
        "event_index",
        F.col("item_index").cast("int"),
        epoch_to_timestamp(F.col("item.utc_date")).alias("utc_date"),
        *[F.col("item")[f].alias(f) for f in ("item_type", "item_description", "artist_name", "amount_paid_usd", "url")],
    )


def album_track_filter(items: DataFrame) -> DataFrame:
    """Keep items, of one per event or of whole carts, whose type is exactly ``a`` (album) or ``t`` (track)."""
    return items.where(F.col("item_type").isin(*SOLD_TYPES))


def release_type_decode(code: Column) -> Column:
    """``a`` -> ``album``, ``t`` -> ``track``, anything else -> null."""
    return F.when(code == "a", F.lit("album")).when(code == "t", F.lit("track"))


def sale_projection(kept: DataFrame) -> DataFrame:
    """The sale record: type code, release name, album title, artist, country,
    price, URL and the event time."""
    return kept.select(
        *sale_keys(kept),
        F.col("item_type").alias("release_type"),
        F.col("item_description").alias("release_name"),
        "album_title",
        "artist_name",
        "country",
        "amount_paid_usd",
        "url",
        F.col("utc_date").alias("sale_date"),
    )


def album_title_backfill(projected: DataFrame) -> DataFrame:
    """Albums with a null, empty or ``None`` title take the release name."""
    title = F.col("album_title")
    blank = title.isNull() | (title == "") | (title == "None")
    return projected.withColumn(
        "album_title", F.when((F.col("release_type") == "a") & blank, F.col("release_name")).otherwise(title)
    )


def clean_sales(backfilled: DataFrame, page_attrs: DataFrame) -> DataFrame:
    """Enrich sales from their page, drop undated releases, decode the type.

    ``page_attrs`` is ``(url, genres, release_date)`` keyed by absolute URL
    (see :func:`salestrends.operators.pages.page_attributes`).
    """
    return clean_enriched(enrich_with_pages(backfilled, page_attrs))


def clean_enriched(enriched: DataFrame) -> DataFrame:
    """Drop undated sales of :func:`enrich_with_pages` output and shape the record."""
    return enriched.where(F.col("release_date").isNotNull()).select(
        *sale_keys(enriched),
        release_type_decode(F.col("release_type")).alias("release_type"),
        "release_name",
        "album_title",
        "artist_name",
        "country",
        cents("amount_paid_usd").alias("amount_paid_usd"),
        "genres",
        "release_date",
        "sale_date",
        F.year("sale_date").alias("sale_year"),
        F.month("sale_date").alias("sale_month"),
    )


def enrich_with_pages(sales: DataFrame, page_attrs: DataFrame) -> DataFrame:
    """Left-join page genres and release date on the normalised URL.

    Sales without a URL or without a page keep their row with no genres and
    a null release date.
    """
    attrs = page_attrs.select(F.col("url").alias("full_url"), "genres", "release_date")
    return (
        sales.withColumn("full_url", normalize_url(F.col("url")))
        .join(attrs, "full_url", "left")
        .withColumn("genres", F.coalesce(F.col("genres"), F.array().cast("array<string>")))
    )


def parse_dmy_texts(texts: DataFrame) -> DataFrame:
    """``(text, parsed)`` for each distinct text: a ``DD-MM-YYYY`` date or null."""
    return texts.select("text").distinct().select("text", parse_dmy(F.col("text")).alias("parsed"))
