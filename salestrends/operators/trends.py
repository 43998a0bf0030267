"""Where sales are heading: a forecast for each genre, and artists on the rise.

Both start from units by day and release, which stay far smaller than the
sales, and copy each day's units to the few days that look back at it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestrends.operators.aggregates import sale_day
from salestrends.operators.star import release_artists, release_genre_names

# Days after which a day's sales count half as much in a forecast.
HALF_LIFE = 2.0


def release_units(sale: DataFrame) -> DataFrame:
    """``(sale_day, release_id, units)`` of all dated sales."""
    dated = sale.where(F.col("sale_date").isNotNull()).select(sale_day().alias("sale_day"), "release_id")
    return dated.groupBy("sale_day", "release_id").agg(F.count(F.lit(1)).alias("units"))


def genre_forecast(
    units: DataFrame, release_genres: DataFrame, genres: DataFrame, past_days: int = 7, half_life: float = HALF_LIFE
) -> DataFrame:
    """Expected units of each genre on the day after the last sale, and on the ``past_days`` days before it.

    ``units`` is :func:`release_units`, read more than once.  A forecast is the
    mean of a genre's earlier days, of which a day weighs half as much as one
    ``half_life`` days later.  Days on which the shop sold nothing at all say
    nothing about demand and are left out.  The forecasts of past days use only
    what was sold before them, so ``actual_units`` beside them shows how good
    the method is.
    """
    last = units.select(F.max("sale_day")).scalar()
    ahead = F.sequence(F.greatest(F.date_sub(last, past_days - 1), F.date_add("sale_day", 1)), F.date_add(last, 1))
    weight = F.pow(F.lit(0.5), F.date_diff("forecast_day", "sale_day") / F.lit(half_life))
    open_days = units.select("sale_day").distinct().withColumn("forecast_day", F.explode(ahead))
    weights = open_days.groupBy("forecast_day").agg(F.sum(weight).alias("weight"))
    sold = (
        units.join(release_genre_names(release_genres, genres), "release_id")
        .groupBy("sale_day", "genre_name")
        .agg(F.sum("units").alias("units"))
    )
    seen = sold.withColumn("forecast_day", F.explode(ahead)).groupBy("forecast_day", "genre_name")
    expected = seen.agg(F.sum(weight * F.col("units")).alias("weighted")).join(weights, "forecast_day")
    actual = sold.select(F.col("sale_day").alias("forecast_day"), "genre_name", "units")
    return expected.join(actual, ["forecast_day", "genre_name"], "left").select(
        "forecast_day",
        "genre_name",
        # After a gap of years all weights may be too small to tell from zero.
        F.coalesce(F.try_divide("weighted", "weight"), F.lit(0.0)).alias("forecast_units"),
        F.when(F.col("forecast_day") <= last, F.coalesce("units", F.lit(0))).cast("bigint").alias("actual_units"),
    )


def rising_artists(units: DataFrame, releases: DataFrame, artists: DataFrame, span_days: int = 2) -> DataFrame:
    """For each day, every artist's units in the ``span_days`` days up to it against as many days before those.

    ``units`` is :func:`release_units`, read more than once.  The first day is
    the first with a whole earlier span.  Artists without recent sales have no
    row; the growth of those without earlier ones is null.  Compilations do not count.
    """
    first, last = units.select(F.min("sale_day")).scalar(), units.select(F.max("sale_day")).scalar()
    age = F.date_diff("day", "sale_day")
    reach = F.sequence(F.lit(0), F.lit(2 * span_days - 1))
    sums = (
        units.join(release_artists(releases, artists, exclude_compilations=True), "release_id")
        .groupBy("sale_day", "artist_name")
        .agg(F.sum("units").alias("units"))
        .withColumn("day", F.explode(F.transform(reach, lambda days: F.date_add("sale_day", days))))
        .where(F.col("day").between(F.date_add(first, 2 * span_days - 1), last))
        .groupBy(F.col("day"), "artist_name")
        .agg(
            F.coalesce(F.sum(F.when(age < span_days, F.col("units"))), F.lit(0)).alias("recent_units"),
            F.coalesce(F.sum(F.when(age >= span_days, F.col("units"))), F.lit(0)).alias("earlier_units"),
        )
    )
    growth = F.try_divide(100.0 * (F.col("recent_units") - F.col("earlier_units")), F.col("earlier_units"))
    return sums.where("recent_units > 0").select(
        F.col("day").alias("sale_day"), "artist_name", "recent_units", "earlier_units", growth.alias("growth_pct")
    )
