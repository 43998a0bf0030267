"""Warehouse analytics jobs: each reads a table folder and returns a DataFrame.

The parameters default to one example day, one week and one evaluation
instant of the dashboard; callers pass their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestrends.functions.money import price_cents
from salestrends.functions.timeparams import check_range
from salestrends.operators import aggregates, leaderboards, periods, star, trends
from salestrends.operators.aggregates import day_facts
from salestrends.session import new_run_dir, use_utc
from salestrends.sources.tables import Tables

EXAMPLE_DAY = "2025-06-15"
EXAMPLE_RANGE = ("2025-06-08", "2025-06-14")
EXAMPLE_AS_OF = "2025-06-20 12:00:00"


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, tables_dir)


def exclude_compilations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return star.exclude_compilations(t.sale, t.releases, t.artists)


def sales_in_period_job(
    spark: SparkSession,
    tables_dir: str,
    day=EXAMPLE_DAY,
    range_start=EXAMPLE_RANGE[0],
    range_end=EXAMPLE_RANGE[1],
    as_of=EXAMPLE_AS_OF,
    period_minutes: int = 2880,
    interval_minutes: int = 60,
) -> DataFrame:
    t = _tables(spark, tables_dir)
    return periods.sales_in_period(t.sale, day, range_start, range_end, as_of, period_minutes, interval_minutes)


def sale_star_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return star.sale_star_join(t.sale, t.releases, t.artists, t.countries)


def sale_genre_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return star.sale_genre_join(t.sale, t.release_genres, t.genres)


def sales_of_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return star.sales_of_type(t.sale, t.releases)


def sale_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.sale_calendar(_tables(spark, tables_dir).sale)


def daily_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.daily_totals(day_facts(_tables(spark, tables_dir).sale))


def revenue_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.revenue_by_hour(_tables(spark, tables_dir).sale)


def units_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.units_by_hour(_tables(spark, tables_dir).sale)


def release_type_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.release_type_counts(_tables(spark, tables_dir).releases)


def top_genres_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return leaderboards.top_genres_day(t.sale, t.release_genres, t.genres)


def top_artists_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return leaderboards.top_artists_day(t.sale, t.releases, t.artists)


def top_countries_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return leaderboards.top_countries_day(t.sale, t.countries)


def top_album_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return leaderboards.top_album_day(t.sale, t.releases)


def top_track_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return leaderboards.top_track_day(t.sale, t.releases)


def top_countries_range_job(spark: SparkSession, tables_dir: str, start=EXAMPLE_RANGE[0], end=EXAMPLE_RANGE[1]) -> DataFrame:
    t = _tables(spark, tables_dir)
    return leaderboards.top_countries_range(t.sale, t.countries, start, end)


def top_genres_range_job(spark: SparkSession, tables_dir: str, start=EXAMPLE_RANGE[0], end=EXAMPLE_RANGE[1]) -> DataFrame:
    t = _tables(spark, tables_dir)
    return leaderboards.top_genres_range(t.sale, t.release_genres, t.genres, start, end)


def top_artists_units_range_job(
    spark: SparkSession, tables_dir: str, start=EXAMPLE_RANGE[0], end=EXAMPLE_RANGE[1]
) -> DataFrame:
    t = _tables(spark, tables_dir)
    return leaderboards.top_artists_units_range(t.sale, t.releases, t.artists, start, end)


def leaderboard_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return leaderboards.leaderboard_rank(t.sale, t.releases, t.artists)


def persist_hourly_rollup(sale: DataFrame, path: str) -> None:
    """Write the shared hourly rollup, partitioned by UTC day, for later jobs."""
    rollup = aggregates.hourly_sales_rollup(sale).withColumn("sale_day", F.to_date("hour_start"))
    rollup.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("sale_day").parquet(path)


def hourly_sales_rollup_job(spark: SparkSession, tables_dir: str, rollup_dir: str | None = None) -> DataFrame:
    """Build and persist the hourly rollup, then serve it from storage."""
    t = _tables(spark, tables_dir)
    path = rollup_dir or f"{new_run_dir(spark, 'hourly_sales_rollup')}/rollup"
    persist_hourly_rollup(t.sale, path)
    return aggregates.rollup_amounts(spark.read.parquet(path))


def units_by_hour_range_job(
    spark: SparkSession, tables_dir: str, start=EXAMPLE_RANGE[0], end=EXAMPLE_RANGE[1]
) -> DataFrame:
    """Sales per clock hour within ``[start 00:00, end + 1 day 00:00)``: the
    dashboard's sales-over-time series for a chosen date range."""
    t = _tables(spark, tables_dir)
    return aggregates.units_by_hour(t.sale.where(periods.in_range(F.col("sale_date"), start, end)))


def top_genres_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return leaderboards.top_genres_hour(t.sale, t.release_genres, t.genres)


def genre_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return trends.genre_forecast(trends.release_units(t.sale).checkpoint(), t.release_genres, t.genres)


def rising_artists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return trends.rising_artists(trends.release_units(t.sale).checkpoint(), t.releases, t.artists)


TRENDS_RANGE = ("2025-06-01", "2025-06-26")


def trends_page_job(spark: SparkSession, tables_dir: str, start=TRENDS_RANGE[0], end=TRENDS_RANGE[1]) -> DataFrame:
    """The rows of all charts of the trends page for whole days from ``start`` to ``end``.

    The sales of the range are summed once by hour, release and country; every
    chart but the release types is drawn from those sums.
    """
    t = _tables(spark, tables_dir)
    first, last = check_range(start, end)
    keys = [F.date_trunc("hour", F.col("sale_date")).alias("hour_start"), F.col("release_id"), F.col("country_id")]
    sales = t.sale.where(periods.in_range(F.col("sale_date"), first, last))
    sums = sales.select(*keys, price_cents("sale_price").alias("price")).groupBy("hour_start", "release_id", "country_id")
    facts = sums.agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("cents")).checkpoint()
    hours = facts.groupBy("hour_start").agg(F.sum("units").alias("units"))
    types = aggregates.release_type_counts(t.releases)

    def chart(name: str, rows: DataFrame, position: Column, label: Column, value: str) -> DataFrame:
        return rows.select(
            F.lit(name).alias("chart"), position.cast("int").alias("position"), label.alias("label"),
            F.col(value).cast("decimal(38,2)").alias("value"),
        )

    boards = {
        "top_artists": (leaderboards.artist_named(facts, t.releases, t.artists), "units"),
        "top_genres": (leaderboards.genre_named(facts, t.release_genres, t.genres), "revenue"),
        "top_countries": (leaderboards.country_named(facts, t.countries), "revenue"),
    }
    charts = [
        chart(name, leaderboards.top_overall(named, metric=metric), F.col("rank"), F.col("name"), metric)
        for name, (named, metric) in boards.items()
    ]
    # These windows hold one row for each hour of the range, and one for each type.
    clock = F.date_format("hour_start", "yyyy-MM-dd HH:mm")
    charts.append(chart("sales_per_hour", hours, F.row_number().over(Window.orderBy("hour_start")), clock, "units"))
    charts.append(chart("release_types", types, F.row_number().over(Window.orderBy("type_name")), F.col("type_name"), "releases"))
    return reduce(DataFrame.unionByName, charts)
