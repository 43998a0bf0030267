"""Surrogate keys for new rows: consecutive, unique and above existing ones.

Rows are range-partitioned on a deterministic order, numbered within each
partition, and shifted by the row count of all earlier partitions (a table
with one row per partition).  No step gathers the rows into one task, and
the numbering is frozen with a reliable checkpoint so that recomputing a
lost partition cannot renumber rows already written elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_id(existing: DataFrame, id_col: str) -> Column:
    """``max(id) + 1`` of an existing table as a one-row aggregate column source."""
    return F.coalesce(F.max(id_col), F.lit(0)) + F.lit(1)


def assign_ids(rows: DataFrame, order: list[str], id_col: str, existing: DataFrame, existing_id: str) -> DataFrame:
    """Add ``id_col`` numbering ``rows`` by ``order`` from ``max(existing) + 1``.

    ``order`` must identify a row uniquely so the numbering is reproducible.
    """
    start = existing.select(next_id(existing, existing_id)).scalar()
    ranged = rows.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id())
    numbered = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    ).checkpoint()
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a cumulative sum over this tiny table is cheap.
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    # Frozen as well: the start is read from ``existing``, which the caller
    # is about to extend with these very rows.
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, (start + F.col("_offset") + F.col("_local") - 1).cast("bigint"))
        .drop("_pid", "_local", "_offset")
        .checkpoint()
    )


def rank_in_groups(rows: DataFrame, by: list[str], order: list[Column], rank_col: str) -> DataFrame:
    """Add ``rank_col``, numbering the rows of each ``by`` group by ``order`` from 1.

    A group may fill many tasks: rows are range-partitioned by group and order
    and numbered within each partition; a group's later partitions go on from
    the number of its rows in earlier ones.  ``by`` columns must not be null.
    """
    ranged = rows.repartitionByRange(*by, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    numbered = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", *by).orderBy(*order)))
    sizes = ranged.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_n"))
    # One row for each group and partition that holds some of it.
    earlier = F.sum("_n").over(Window.partitionBy(*by).orderBy("_pid")) - F.col("_n")
    return (
        numbered.join(sizes.select("_pid", *by, earlier.alias("_offset")), ["_pid", *by])
        .withColumn(rank_col, F.col("_offset") + F.col("_local"))
        .drop("_pid", "_local", "_offset")
    )
