"""Upkeep after late feed files: which sales came late, and which archived reports they change."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestrends.operators.reports import daily_report, with_day_over_day
from salestrends.plans.ingest import ingest_snapshots
from salestrends.plans.reporting import archived_report_rows, shared_facts
from salestrends.session import new_run_dir, use_utc
from salestrends.sources import archive
from salestrends.sources.tables import Tables, read_if_written
from salestrends.sources.warehouse import Warehouse

REPORT_CLOSES = dt.timedelta(hours=33)
ALERT_CLOSES = dt.timedelta(minutes=15)


def running_maximum(arrivals: DataFrame, arrived: str, value: str) -> DataFrame:
    """``arrived`` and ``before``: the largest ``value`` of all strictly earlier arrivals.

    ``arrivals`` has one row for each time of arrival.  They are put in order
    over many tasks; each takes up the maximum of all tasks before it.
    """
    ordered = arrivals.repartitionByRange(arrived).withColumn("part", F.spark_partition_id()).checkpoint()
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("part").agg(F.max(value).alias("highest"))
    # One row for each partition.
    carried = parts.select("part", F.max("highest").over(earlier.orderBy("part")).alias("carried"))
    own = F.max(value).over(earlier.partitionBy("part").orderBy(arrived))
    return ordered.withColumn("own", own).join(carried, "part").select(arrived, F.greatest("own", "carried").alias("before"))


def late_sales(loaded: DataFrame, known: DataFrame, report_closes=REPORT_CLOSES, alert_closes=ALERT_CLOSES) -> DataFrame:
    """Per day of sale, the loaded sales and those whose report day or alert tick had closed before they arrived.

    ``loaded`` has ``sale_date`` and ``landed_at``; the ``known`` sales were
    there before.  A day closes with a sale ``report_closes`` after its start, a
    tick (the first full hour from a sale on) with one ``alert_closes`` after it.
    """
    start = known.select(F.max("sale_date")).scalar()
    arrivals = loaded.groupBy("landed_at").agg(F.max("sale_date").alias("latest"))
    before = running_maximum(arrivals, "landed_at", "latest")
    reached = before.select("landed_at", F.greatest("before", start).alias("reached"))
    hour = F.date_trunc("hour", F.col("sale_date"))
    tick = F.when(hour == F.col("sale_date"), hour).otherwise(hour + dt.timedelta(hours=1))
    day = F.to_date("sale_date")
    return (
        loaded.join(reached, "landed_at")
        .groupBy(day.alias("sale_day"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.count_if(F.col("reached") >= day.cast("timestamp") + report_closes).alias("late_for_report"),
            F.count_if(F.col("reached") >= tick + alert_closes).alias("late_for_alerts"),
        )
    )


def late_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed feed and count what came after its report day or alert tick had closed."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    warehouse = Warehouse(spark, f"{new_run_dir(spark, 'late_sales')}/warehouse", base=tables_dir)
    appended = ingest_snapshots(t.feed_snapshots, t.release_pages, t.places, warehouse, "backfill")
    loaded = appended.select("file_name", "sale_date").join(t.feed_snapshots.select("file_name", "landed_at"), "file_name")
    return late_sales(loaded.checkpoint(), t.sale)


def report_catch_up(spark: SparkSession, t: Tables, warehouse: Warehouse, archive_dir: str, batch_id: str) -> DataFrame:
    """Load the files not loaded yet as batch ``batch_id``, then report the days that this changes or that lack a report.

    Those are the days that gained sales, the day after each, whose
    percentages compare with it, and days without an archived report.  Returns
    the new reports with the totals that the archive held before.  The files
    are noted as loaded last, so that a run that was stopped is repeated whole.
    """
    noted = f"{warehouse.root}/loaded_files"
    done, files = read_if_written(spark, noted), t.feed_snapshots
    if done is not None:
        files = files.join(done, "file_name", "left_anti")
    files = files.checkpoint()
    gained = spark.createDataFrame([], "report_date date")
    if not files.isEmpty():
        appended = ingest_snapshots(files, t.release_pages, t.places, warehouse, batch_id)
        gained = appended.select(F.to_date("sale_date").alias("report_date")).distinct()
    sale = warehouse.table("sale")
    span = sale.agg(F.to_date(F.min("sale_date")).alias("first"), F.to_date(F.max("sale_date")).alias("last"))
    every = span.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("report_date"))
    held = archive.read_reports(spark, archive_dir).select(
        "report_date", F.col("total_transactions").alias("archived_transactions"), F.col("total_sales").alias("archived_sales")
    )
    next_days = gained.select(F.date_add("report_date", 1).alias("report_date"))
    changed = gained.unionByName(next_days).unionByName(every.join(held, "report_date", "left_anti")).distinct()
    # The totals before are kept, since the new reports replace them.
    days = every.join(changed, "report_date", "left_semi").join(held, "report_date", "left").checkpoint()
    read = days.select("report_date").unionByName(days.select(F.date_sub("report_date", 1).alias("report_date"))).distinct()
    wanted = sale.withColumn("report_date", F.to_date("sale_date")).join(read, "report_date", "left_semi").drop("report_date")
    names = {"releases": "release", "artists": "artist", "countries": "country", "release_genres": "release_genre", "genres": "genre"}
    dims = SimpleNamespace(**{name: warehouse.table(table) for name, table in names.items()})
    report = daily_report(shared_facts(wanted), dims.releases, dims.artists, dims.countries, dims.release_genres, dims.genres, read)
    rows = with_day_over_day(report, "total_transactions", "total_sales").join(days.select("report_date"), "report_date", "left_semi")
    rows = rows.checkpoint()
    archive.write_reports(rows, archive_dir)
    files.select("file_name").write.mode("append").parquet(noted)
    return days.join(rows, "report_date").select(
        "report_date", "archived_transactions", "archived_sales", "total_transactions", "total_sales", "top_genres",
        "top_artists", "revenue_change_pct", "transactions_change_pct",
    )


def report_catch_up_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the reports of the given sales, then catch up with the landed feed."""
    use_utc(spark)
    t, run = Tables(spark, tables_dir), new_run_dir(spark, "report_catch_up")
    archive.write_reports(archived_report_rows(t, t.sale), f"{run}/archive")
    return report_catch_up(spark, t, Warehouse(spark, f"{run}/warehouse", base=tables_dir), f"{run}/archive", "catch-up")
