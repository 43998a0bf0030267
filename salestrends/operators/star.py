"""Joins between the sale fact and its dimensions.

Dimension-to-dimension joins (release to artist, bridge to genre) run first,
so that the large fact table is joined once per query.  Join strategy is
left to Catalyst: small dimensions fall under the broadcast size threshold
and are broadcast, larger ones are shuffled, and adaptive execution splits
a hot release key when a sort-merge join is chosen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Artist names that denote compilations; they never lead an artist leaderboard.
COMPILATION_ARTISTS = ("Various Artists", "Various")

# The release types the store sells digitally, by type_id.
RELEASE_TYPES = {1: "album", 2: "track"}


def type_name(type_id: Column) -> Column:
    """``album`` for 1, ``track`` for 2, null for anything else."""
    out = None
    for tid, name in RELEASE_TYPES.items():
        out = F.when(type_id == tid, F.lit(name)) if out is None else out.when(type_id == tid, F.lit(name))
    return out


def release_artists(releases: DataFrame, artists: DataFrame, exclude_compilations: bool = False) -> DataFrame:
    """``(release_id, artist_name)`` for releases whose artist resolves."""
    rel = releases.select("release_id", "artist_id")
    art = artists.select("artist_id", "artist_name")
    if exclude_compilations:
        art = art.where(~F.col("artist_name").isin(*COMPILATION_ARTISTS))
    return rel.join(art, "artist_id").select("release_id", "artist_name")


def release_genre_names(release_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """``(release_id, genre_name)`` for every bridge pair whose genre resolves."""
    return release_genres.select("release_id", "genre_id").join(
        genres.select("genre_id", "genre_name"), "genre_id"
    ).select("release_id", "genre_name")


def exclude_compilations(sale: DataFrame, releases: DataFrame, artists: DataFrame) -> DataFrame:
    """Sales eligible for artist leaderboards, with their artist name."""
    eligible = release_artists(releases, artists, exclude_compilations=True)
    return sale.select("sale_id", "release_id").join(eligible, "release_id").select("sale_id", "artist_name")


def sale_star_join(sale: DataFrame, releases: DataFrame, artists: DataFrame, countries: DataFrame) -> DataFrame:
    """Each sale with release, artist, type and country attributes (inner joins)."""
    rel = (
        releases.where(F.col("type_id").isin(*RELEASE_TYPES))
        .select("release_id", "release_name", "release_date", "artist_id", type_name(F.col("type_id")).alias("type_name"))
        .join(artists.select("artist_id", "artist_name"), "artist_id")
    )
    return (
        sale.select("sale_id", "sale_price", "sale_date", "release_id", "country_id")
        .join(rel, "release_id")
        .join(countries.select("country_id", "country_name"), "country_id")
        .select("sale_id", "sale_price", "sale_date", "release_name", "release_date", "artist_name", "type_name", "country_name")
    )


def sale_genre_join(sale: DataFrame, release_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Fan each sale out to every genre of its release; untagged sales vanish."""
    return (
        sale.select("sale_id", "sale_price", "sale_date", "release_id")
        .join(release_genre_names(release_genres, genres), "release_id")
        .select("sale_id", "genre_name", "sale_price", "sale_date")
    )


def sales_of_type(sale: DataFrame, releases: DataFrame) -> DataFrame:
    """Album and track sales, by the type of the sold release."""
    rel = releases.where(F.col("type_id").isin(*RELEASE_TYPES)).select(
        "release_id", type_name(F.col("type_id")).alias("type_name")
    )
    return sale.select("sale_id", "release_id").join(rel, "release_id").select("sale_id", "type_name")
