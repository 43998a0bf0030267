"""What is selling now: the freshest feed items with a player link."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salestrends.functions.text import normalize_url
from salestrends.operators.feed import SOLD_TYPES

PLAYER_BASE = "https://player.tunes.example/EmbeddedPlayer/"
# Fixed display options appended to every embedded-player link.
PLAYER_OPTIONS = "/size=large/bgcol=ffffff/linkcol=0687f5/tracklist=false/artwork=small/transparent=true/"


def freshest_items(all_items: DataFrame, page_ids: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` album/track items of each file that have a page item ID.

    ``page_ids`` is ``(url, item_id)`` keyed by absolute URL.  The per-file
    ``row_number`` with a limit is planned as a group limit, so a file with
    many items is cut down before the shuffle.
    """
    ids = page_ids.select(F.col("url").alias("full_url"), "item_id").where(F.col("item_id").isNotNull())
    candidates = (
        all_items.where(F.col("item_type").isin(*SOLD_TYPES) & F.col("url").isNotNull())
        .withColumn("full_url", normalize_url(F.col("url")))
        .join(ids, "full_url")
    )
    order = Window.partitionBy("file_name").orderBy("event_index", "item_index")
    return (
        candidates.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= k)
        .select(
            "file_name",
            F.col("position").cast("int"),
            "event_index",
            "item_index",
            "item_type",
            F.col("item_description").alias("title"),
            "full_url",
            "item_id",
        )
    )


def player_links(items: DataFrame, base: str = PLAYER_BASE) -> DataFrame:
    """Embedded-player URL (album= or track= by item type), title and page link."""
    kind = F.when(F.col("item_type") == "a", F.lit("album=")).otherwise(F.lit("track="))
    return items.select(
        "file_name",
        "position",
        F.concat(F.lit(base), kind, F.col("item_id").cast("string"), F.lit(PLAYER_OPTIONS)).alias("player_url"),
        "title",
        F.col("full_url").alias("page_url"),
    )


def newest_file(scanned: DataFrame) -> DataFrame:
    """The usable file with the latest window start (then landed_at, file_name)."""
    return (
        scanned.where(F.col("status") == "ok")
        .orderBy(F.desc_nulls_last("start_date"), F.desc("landed_at"), F.desc("file_name"))
        .limit(1)
        .select("file_name")
    )
