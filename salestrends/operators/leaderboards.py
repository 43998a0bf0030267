"""Leaderboards: rank names by revenue or units per day or over a range.

Ranking is ``revenue`` (or ``units``) descending, then name ascending by code
point, with distinct consecutive ranks.  Per-day boards use ``row_number``
partitioned by day, which Spark plans with a group limit before the shuffle;
range boards are a global top-k (``TakeOrderedAndProject``), never a window
over an unpartitioned fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salestrends.functions.money import amount, price_cents
from salestrends.operators.aggregates import day_facts
from salestrends.operators.keys import rank_in_groups
from salestrends.operators.periods import in_range
from salestrends.operators.star import release_artists, release_genre_names


def rank_by(scored: DataFrame, by: list[str], metric: str, k: int | None, name: str = "name") -> DataFrame:
    """Add ``rank`` within each ``by`` group; keep ranks ``<= k`` when given."""
    order = [F.desc(metric), F.asc(name)]
    if not by:
        top = scored.orderBy(*order)
        if k is not None:
            top = top.limit(k)
        # At most k rows reach this window, so one partition is fine.
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


def _board(named: DataFrame, by: list[str], metric: str, k: int | None) -> DataFrame:
    """Sum the metric per name and rank; revenue is ranked on whole cents."""
    if metric == "revenue":
        scored = named.groupBy(*by, "name").agg(F.sum("cents").alias("cents"))
        return rank_by(scored, by, "cents", k).withColumn("revenue", amount("cents"))
    scored = named.groupBy(*by, "name").agg(F.sum(metric).cast("bigint").alias(metric))
    return rank_by(scored, by, metric, k)


# Name attachers: turn (period..., release_id | country_id, units, cents)
# facts into (period..., name, units, cents).


def genre_named(facts: DataFrame, release_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Each release's facts counted in full for every genre of the release."""
    return facts.join(release_genre_names(release_genres, genres), "release_id").withColumnRenamed("genre_name", "name")


def artist_named(facts: DataFrame, releases: DataFrame, artists: DataFrame) -> DataFrame:
    """Facts by artist name, compilations excluded; same-named artists merge."""
    return facts.join(release_artists(releases, artists, exclude_compilations=True), "release_id").withColumnRenamed(
        "artist_name", "name"
    )


def country_named(facts: DataFrame, countries: DataFrame) -> DataFrame:
    return facts.join(countries.select("country_id", F.col("country_name").alias("name")), "country_id")


def release_named(facts: DataFrame, releases: DataFrame, type_id: int) -> DataFrame:
    """Facts by release title of one type; equal titles of different artists merge."""
    rel = releases.where(F.col("type_id") == type_id).select("release_id", F.col("release_name").alias("name"))
    return facts.join(rel, "release_id")


def top_per_day(named: DataFrame, k: int | None = 5, metric: str = "revenue") -> DataFrame:
    """``(sale_day, rank, name, metric)`` for the top ``k`` names of each day."""
    return _board(named, ["sale_day"], metric, k).select("sale_day", F.col("rank").cast("int"), "name", metric)


def top_overall(named: DataFrame, k: int | None = 5, metric: str = "revenue") -> DataFrame:
    """``(rank, name, metric)`` over all rows given (one period)."""
    return _board(named, [], metric, k).select(F.col("rank").cast("int"), "name", metric)


def top_genres_day(sale, release_genres, genres, k=5):
    return top_per_day(genre_named(day_facts(sale, "release_id"), release_genres, genres), k)


def top_artists_day(sale, releases, artists, k=5):
    return top_per_day(artist_named(day_facts(sale, "release_id"), releases, artists), k)


def top_countries_day(sale, countries, k=5):
    return top_per_day(country_named(day_facts(sale, "country_id"), countries), k)


def top_album_day(sale, releases, k=1):
    return top_per_day(release_named(day_facts(sale, "release_id"), releases, 1), k)


def top_track_day(sale, releases, k=1):
    return top_per_day(release_named(day_facts(sale, "release_id"), releases, 2), k)


def leaderboard_rank(sale, releases, artists):
    """Full per-day artist ranking by revenue, for charts; one day's artists may fill many tasks."""
    named = artist_named(day_facts(sale, "release_id"), releases, artists)
    scored = named.groupBy("sale_day", "name").agg(F.sum("cents").alias("cents"))
    ranked = rank_in_groups(scored, ["sale_day"], [F.desc("cents"), F.asc("name")], "rank")
    return ranked.select("sale_day", "name", amount("cents").alias("revenue"), F.col("rank").cast("int"))


def top_genres_hour(sale, release_genres, genres, k=5):
    """The ``k`` genres with most sales in each clock hour."""
    hour = F.date_trunc("hour", F.col("sale_date")).alias("hour_start")
    facts = sale.select(hour, "release_id").groupBy("hour_start", "release_id").agg(F.count(F.lit(1)).alias("units"))
    board = _board(genre_named(facts, release_genres, genres), ["hour_start"], "units", k)
    return board.select("hour_start", F.col("rank").cast("int"), "name", "units")


def _range_facts(sale: DataFrame, start, end, key: str) -> DataFrame:
    return (
        sale.where(in_range(F.col("sale_date"), start, end))
        .select(key, price_cents("sale_price").alias("price"))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("cents"))
    )


def top_countries_range(sale, countries, start, end=None, k=5):
    return top_overall(country_named(_range_facts(sale, start, end, "country_id"), countries), k)


def top_genres_range(sale, release_genres, genres, start, end=None, k=5):
    return top_overall(genre_named(_range_facts(sale, start, end, "release_id"), release_genres, genres), k)


def top_artists_units_range(sale, releases, artists, start, end=None, k=5):
    return top_overall(artist_named(_range_facts(sale, start, end, "release_id"), releases, artists), k, metric="units")
