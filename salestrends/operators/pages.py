"""Release-page extraction: tags, release date and item ID, per URL.

Fields are extracted row by row right after the scan, so the HTML itself
never crosses a shuffle; only the small extracted fields are grouped by URL
to keep the latest successful fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestrends.functions.dates import parse_written_date, released_text
from salestrends.functions.html import comment_item_id, meta_description, tag_texts
from salestrends.functions.text import genre_title_case


def fetched_pages(release_pages: DataFrame) -> DataFrame:
    """Successful fetches (status 200)."""
    return release_pages.where(F.col("status") == 200)


def page_genre_tags(release_pages: DataFrame) -> DataFrame:
    """``(url, fetched_at, tags)`` for each successful fetch with HTML."""
    pages = fetched_pages(release_pages).where(F.col("html").isNotNull())
    return pages.select("url", "fetched_at", tag_texts(F.col("html")).alias("tags"))


def parse_written_dates(release_pages: DataFrame) -> DataFrame:
    """Every successful fetch whose description has a ``released D Month YYYY``."""
    pages = fetched_pages(release_pages)
    text = released_text(meta_description(F.col("html")))
    return (
        pages.select("url", "fetched_at", text.alias("date_text"))
        .where(F.col("date_text").isNotNull())
        .select("url", "fetched_at", "date_text", parse_written_date(F.col("date_text")).alias("parsed"))
    )


PAGE_FIELDS = ("tags", "release_date", "item_id", "id_kind")


def page_fields(release_pages: DataFrame) -> DataFrame:
    """Per successful fetch: tags, release date and comment item ID."""
    html = F.col("html")
    item_id, id_kind = comment_item_id(html)
    return fetched_pages(release_pages).select(
        "url",
        "fetched_at",
        F.coalesce(tag_texts(html), F.array().cast("array<string>")).alias("tags"),
        parse_written_date(released_text(meta_description(html))).alias("release_date"),
        item_id.alias("item_id"),
        id_kind.alias("id_kind"),
    )


def latest_page_fields(release_pages: DataFrame, *wanted: str) -> DataFrame:
    """The ``wanted`` fields (all by default) of each URL's latest successful fetch.

    Only the wanted fields are extracted.
    """
    return latest_fields(page_fields(release_pages), *wanted)


def latest_fields(fields: DataFrame, *wanted: str) -> DataFrame:
    """The latest row of each URL among the fields of single fetches.

    Rows equal in (url, fetched_at) are copies, so ``max_by`` is exact.
    """
    latest = F.max_by(F.struct(*(wanted or PAGE_FIELDS)), F.col("fetched_at"))
    return fields.groupBy("url").agg(latest.alias("p")).select("url", "p.*")


def place_names(places: DataFrame) -> DataFrame:
    """Distinct gazetteer names used to recognise place tags."""
    return places.select(F.col("name").alias("place")).where(F.col("place").isNotNull()).distinct()


def location_gazetteer(places: DataFrame, countries: DataFrame) -> DataFrame:
    """Lower-cased set of place names and country names."""
    names = places.select(F.lower("name").alias("name")).unionByName(
        countries.select(F.lower("country_name").alias("name"))
    )
    return names.where(F.col("name").isNotNull()).distinct()


def drop_location_tags(latest: DataFrame, places: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove tags naming a place; de-duplicate and sort the rest.

    ``latest`` is one row per URL; ``carry`` names further columns of it to
    keep.  Tags are exploded, matched against the gazetteer (a fixed, small
    table that Catalyst broadcasts) and regrouped by URL; the grouping reuses
    the URL partitioning that ``latest`` already has.
    """
    exploded = latest.select("url", *carry, F.explode_outer("tags").alias("tag"))
    places_flag = place_names(places).withColumn("is_place", F.lit(True))
    flagged = exploded.join(places_flag, F.lower(F.col("tag")) == F.col("place"), "left")
    kept = F.when(F.col("is_place").isNull(), F.col("tag"))
    return flagged.groupBy("url").agg(
        F.array_sort(F.array_distinct(F.collect_list(kept))).alias("genres"),
        F.count_if(F.col("is_place").isNotNull()).cast("int").alias("removed"),
        *[F.first(c).alias(c) for c in carry],
    )


def page_attributes(release_pages: DataFrame, places: DataFrame) -> DataFrame:
    """``(url, genres, release_date, item_id, id_kind)`` per URL, places removed."""
    return attributes_of(page_fields(release_pages), places)


def attributes_of(fields: DataFrame, places: DataFrame) -> DataFrame:
    """:func:`page_attributes` from fields that were extracted before."""
    return drop_location_tags(latest_fields(fields), places, carry=("release_date", "item_id", "id_kind"))


def genre_title_case_table(tags: DataFrame) -> DataFrame:
    """``(tag, genre_name)`` for every distinct tag text."""
    return tags.select("tag").where(F.col("tag").isNotNull()).distinct().select(
        "tag", genre_title_case(F.col("tag")).alias("genre_name")
    )
