"""Feed and release-page jobs: parsing, flattening, extraction, clean sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestrends.functions.dates import epoch_text_to_dmy
from salestrends.functions.text import normalize_url
from salestrends.operators import dashboard, feed, pages
from salestrends.session import new_run_dir, use_utc
from salestrends.sources import feed as feed_source
from salestrends.sources.tables import Tables


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, tables_dir)


def parsed_feed(t: Tables) -> DataFrame:
    return feed_source.parse_feed(t.feed_snapshots)


def sold_items(parsed: DataFrame, whole_carts: bool) -> DataFrame:
    """The items that may become sales: every item of a cart, or the first one only."""
    usable = feed_source.ok_files(parsed)
    return feed.feed_cart_items(usable) if whole_carts else feed.feed_first_item(usable)


def backfilled_from(parsed: DataFrame, whole_carts: bool = False) -> DataFrame:
    kept = feed.album_track_filter(sold_items(parsed, whole_carts))
    return feed.album_title_backfill(feed.sale_projection(kept))


def backfilled_sales(t: Tables) -> DataFrame:
    return backfilled_from(parsed_feed(t))


def clean_sales_from(parsed: DataFrame, release_pages: DataFrame, places: DataFrame) -> DataFrame:
    """Clean sales of parsed feed files, enriched from the crawled pages."""
    return feed.clean_sales(backfilled_from(parsed), pages.page_attributes(release_pages, places))


def clean_sales_of(t: Tables) -> DataFrame:
    return clean_sales_from(parsed_feed(t), t.release_pages, t.places)


def feed_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file verdict; rejected files are also written to a quarantine table."""
    t = _tables(spark, tables_dir)
    parsed = parsed_feed(t)
    feed_source.rejected_files(parsed).write.mode("overwrite").parquet(f"{new_run_dir(spark, 'feed_scan')}/rejects")
    return feed_source.feed_scan(parsed)


def epoch_to_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return parsed_feed(t).select("file_name", "start_text", epoch_text_to_dmy(F.col("start_text")).alias("window_day"))


def feed_first_item_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return feed.feed_first_item(feed_source.ok_files(parsed_feed(t)))


def feed_all_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return feed.feed_all_items(feed_source.ok_files(parsed_feed(t)))


def album_track_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    first = feed.feed_first_item(feed_source.ok_files(parsed_feed(t)))
    return feed.album_track_filter(first).select("file_name", "event_index", "item_type")


def release_type_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    first = feed.feed_first_item(feed_source.ok_files(parsed_feed(t)))
    return first.select("file_name", "event_index", "item_type", feed.release_type_decode(F.col("item_type")).alias("release_type"))


def sale_projection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    first = feed.feed_first_item(feed_source.ok_files(parsed_feed(t)))
    return feed.sale_projection(feed.album_track_filter(first))


def album_title_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return backfilled_sales(t).select("file_name", "event_index", "release_type", "album_title")


def normalize_url_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    items = feed.feed_all_items(feed_source.ok_files(parsed_feed(t)))
    urls = items.select("url").where(F.col("url").isNotNull()).distinct()
    return urls.select("url", normalize_url(F.col("url")).alias("full_url"))


def page_genre_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_genre_tags(_tables(spark, tables_dir).release_pages)


def parse_written_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.parse_written_dates(_tables(spark, tables_dir).release_pages)


def page_release_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.latest_page_fields(_tables(spark, tables_dir).release_pages, "release_date")


def page_item_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.latest_page_fields(_tables(spark, tables_dir).release_pages, "item_id", "id_kind")


def location_gazetteer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return pages.location_gazetteer(t.places, t.countries)


def drop_location_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return pages.drop_location_tags(pages.latest_page_fields(t.release_pages, "tags"), t.places)


def genre_title_case_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    kept = pages.drop_location_tags(pages.latest_page_fields(t.release_pages, "tags"), t.places)
    return pages.genre_title_case_table(kept.select(F.explode("genres").alias("tag")))


def page_enrichment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    enriched = feed.enrich_with_pages(backfilled_sales(t), pages.page_attributes(t.release_pages, t.places))
    return enriched.select("file_name", "event_index", "full_url", "genres", "release_date")


def drop_counts(parsed: DataFrame, enriched: DataFrame, whole_carts: bool = False) -> DataFrame:
    """Events lost on the way to clean sales, by reason: ``(reason, events)``.

    With ``whole_carts`` every item that is lost counts.

    Reasons: ``no_items`` (an event of a usable file without items),
    ``not_album_or_track`` (first item of another type) and
    ``no_release_date`` (no page, or no date on it).  ``enriched`` is the
    page-enriched album/track sales.  Rejected files are counted separately
    by :func:`salestrends.sources.feed.rejected_files`.
    """
    events = feed.feed_events(feed_source.ok_files(parsed))
    no_items = events.where(F.coalesce(F.size("event.items"), F.lit(0)) <= 0).select(F.lit("no_items").alias("reason"))
    other = sold_items(parsed, whole_carts).where(~F.coalesce(F.col("item_type").isin(*feed.SOLD_TYPES), F.lit(False))).select(
        F.lit("not_album_or_track").alias("reason")
    )
    undated = enriched.where(F.col("release_date").isNull()).select(F.lit("no_release_date").alias("reason"))
    return no_items.unionByName(other).unionByName(undated).groupBy("reason").agg(F.count(F.lit(1)).alias("events"))


def clean_sales_counted(parsed: DataFrame, page_attrs: DataFrame, whole_carts: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(clean sales, drop counts)`` from one pass over the feed and the pages' attributes.

    ``parsed`` is read more than once, so it should be checkpointed; the
    page-enriched sales are.
    """
    enriched = feed.enrich_with_pages(backfilled_from(parsed, whole_carts), page_attrs).checkpoint()
    return feed.clean_enriched(enriched), drop_counts(parsed, enriched, whole_carts)


def clean_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sales; the counts of dropped events are written next to the run."""
    t = _tables(spark, tables_dir)
    clean, dropped = clean_sales_counted(parsed_feed(t).checkpoint(), pages.page_attributes(t.release_pages, t.places))
    dropped.write.mode("overwrite").parquet(f"{new_run_dir(spark, 'clean_sales')}/dropped")
    return clean


def freshest_items_of(t: Tables) -> DataFrame:
    items = feed.feed_all_items(feed_source.ok_files(parsed_feed(t)))
    return dashboard.freshest_items(items, pages.latest_page_fields(t.release_pages))


def freshest_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return freshest_items_of(_tables(spark, tables_dir))


def player_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.player_links(freshest_items_of(_tables(spark, tables_dir)))


def freshest_players_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    newest = dashboard.newest_file(parsed_feed(t))
    links = dashboard.player_links(freshest_items_of(t)).join(newest, "file_name", "left_semi")
    return links.select("position", "player_url", "title", "page_url")
