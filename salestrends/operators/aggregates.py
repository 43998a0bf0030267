"""Sale aggregates: calendar fields, day and hour series, the hourly rollup.

Every sum is over whole cents (``BIGINT``), and every aggregate is a partial plus
final hash aggregate, so a hot release or country is combined map-side
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salestrends.functions.money import amount, price_cents, zero_total
from salestrends.operators.star import RELEASE_TYPES


def sale_day(ts: Column | str = "sale_date") -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(col)


def sale_calendar(sale: DataFrame) -> DataFrame:
    """Day, year, month and hour of each sale, in UTC."""
    day = sale_day()
    return sale.select(
        "sale_id",
        day.alias("sale_day"),
        F.year(day).alias("sale_year"),
        F.month(day).alias("sale_month"),
        F.hour("sale_date").alias("sale_hour"),
    )


def hourly_sales_rollup(sale: DataFrame) -> DataFrame:
    """Units, revenue and on-the-hour count by (hour, release, country).

    This is the shared aggregate for reports, leaderboards and alerts: it is
    orders of magnitude smaller than the fact table and keeps enough detail
    (the on-the-hour count) for closed alert windows.
    """
    hour_start = F.date_trunc("hour", F.col("sale_date"))
    return (
        sale.select(hour_start.alias("hour_start"), "release_id", "country_id", "sale_date", price_cents("sale_price").alias("price"))
        .groupBy("hour_start", "release_id", "country_id")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.sum("price").alias("cents"),
            F.count_if(F.col("sale_date") == F.col("hour_start")).alias("on_the_hour"),
        )
    )


def rollup_amounts(rollup: DataFrame) -> DataFrame:
    """The rollup with revenue as an amount, for publishing."""
    return rollup.select(
        "hour_start", "release_id", "country_id", "units", amount("cents").alias("revenue"), "on_the_hour"
    )


def day_facts(sale: DataFrame, *keys: str) -> DataFrame:
    """Units and cents by ``sale_day`` and the given keys, straight from sales."""
    return (
        sale.select(sale_day().alias("sale_day"), *keys, price_cents("sale_price").alias("price"))
        .groupBy("sale_day", *keys)
        .agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("cents"))
    )


def report_facts(sale: DataFrame) -> DataFrame:
    """Units and cents by day and release, by day and country, and by day and hour.

    One scan of the sales makes all three groupings, marked by ``facet``
    (``release_id``, ``country_id`` or ``hour``).  Each grows with the days
    and one dimension only, so the result stays far smaller than the sales.
    """
    facets = {0b011: "release_id", 0b101: "country_id", 0b110: "hour"}
    keys = list(facets.values())
    return (
        sale.where(F.col("sale_date").isNotNull())
        .select(
            sale_day().alias("sale_day"),
            "release_id",
            "country_id",
            F.hour("sale_date").alias("hour"),
            price_cents("sale_price").alias("price"),
        )
        .groupingSets([["sale_day", key] for key in keys], "sale_day", *keys)
        .agg(F.grouping_id().alias("grouping"), F.count(F.lit(1)).alias("units"), F.sum("price").alias("cents"))
        .withColumn("facet", F.coalesce(*[F.when(F.col("grouping") == bits, F.lit(key)) for bits, key in facets.items()]))
        .drop("grouping")
    )


def facts_by(facts: DataFrame, facet: str) -> DataFrame:
    """``(sale_day, <facet>, units, cents)`` of :func:`report_facts`."""
    return facts.where(F.col("facet") == facet).select("sale_day", facet, "units", "cents")


def day_facts_of(facts: DataFrame) -> DataFrame:
    """``(sale_day, units, cents)`` of :func:`report_facts`."""
    return facts_by(facts, "hour").groupBy("sale_day").agg(F.sum("units").alias("units"), F.sum("cents").alias("cents"))


def daily_totals(day_totals: DataFrame) -> DataFrame:
    """Transactions and revenue for every day between the first and last sale day.

    ``day_totals`` is ``(sale_day, units, cents)`` for days with sales;
    empty days get 0 and 0.00.  Each day also stands for the empty days up to
    the next one.  The window holds one row per calendar day, not sales.
    """
    following = F.lead("sale_day").over(Window.orderBy("sale_day"))
    until = F.coalesce(F.date_sub(following, 1), F.col("sale_day"))
    days = (
        day_totals.where(F.col("sale_day").isNotNull())
        .select("sale_day", "units", "cents", until.alias("until"))
        .select(F.explode(F.sequence("sale_day", "until")).alias("day"), "sale_day", "units", "cents")
    )
    sold = F.col("day") == F.col("sale_day")
    return days.select(
        F.col("day").alias("sale_day"),
        F.when(sold, F.col("units")).otherwise(F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(F.when(sold, amount("cents")), zero_total()).alias("revenue"),
    )


def revenue_by_hour(sale: DataFrame) -> DataFrame:
    """Revenue by (sale_day, hour of day); hours without sales are absent."""
    return (
        sale.select(sale_day().alias("sale_day"), F.hour("sale_date").alias("hour"), price_cents("sale_price").alias("price"))
        .groupBy("sale_day", "hour")
        .agg(amount(F.sum("price")).alias("revenue"))
    )


def units_by_hour(sale: DataFrame) -> DataFrame:
    """Sale count per clock hour; a sale exactly on the hour starts that hour."""
    return (
        sale.select(F.date_trunc("hour", F.col("sale_date")).alias("hour_start"))
        .groupBy("hour_start")
        .agg(F.count(F.lit(1)).alias("units"))
    )


def release_type_counts(releases: DataFrame) -> DataFrame:
    """Number of releases of each type; a type without releases gives 0."""
    spark = releases.sparkSession
    types = spark.createDataFrame(list(RELEASE_TYPES.items()), "type_id bigint, type_name string")
    counts = releases.where(F.col("type_id").isin(*RELEASE_TYPES)).groupBy("type_id").agg(F.count(F.lit(1)).alias("releases"))
    return types.join(counts, "type_id", "left").select(
        "type_name", F.coalesce("releases", F.lit(0)).cast("bigint").alias("releases")
    )
