"""Dealing documents into equal shards in random order: a two-pass external shuffle.

The first pass scatters rows into buckets by a seeded hash, so that each
bucket is small enough for one task's memory whatever the sources, copies or
keys in it.  The second pass puts each bucket into random order (Spark's
``shuffle`` of an array is a Fisher-Yates shuffle) and writes it.  The buckets
one after another are then one random order of all rows, and dealing that
order out in turn gives shards whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestrends.session import new_run_dir
from salestrends.sources.tables import read_table

BUCKET_BYTES = 16 << 20


def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text, none for a null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")


def by_row(a: Column, b: Column) -> Column:
    return F.when(a.row < b.row, -1).when(a.row > b.row, 1).otherwise(0)


def shuffle_into_shards(
    docs: DataFrame, shards: int, folder: str, seed: int = 17, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """All rows of ``docs`` in random order, dealt into ``shards`` shards.

    Writes the shuffled buckets below ``folder`` (a new folder that all
    executors share) and returns the rows read back, with ``shard`` (from 0)
    and ``slot`` (the row's place in its shard, gapless from 0), which replace
    columns of those names.  ``docs`` must be read from storage, so that a task
    run again sees its rows in the same order.  Repeated rows, null ids and
    null texts are rows like any other; an empty table gives an empty result.
    """
    total = docs.agg(F.sum(text_bytes() + 1)).first()[0] or 0
    buckets = total // bucket_bytes + 1
    scattered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(buckets))
    )
    shuffled = (
        scattered.groupBy("bucket")
        .agg(F.collect_list(F.struct("row", "doc")).alias("rows"))
        # A fixed order of buckets and rows makes a repeated task draw the same order.
        .sortWithinPartitions("bucket")
        .select("bucket", F.posexplode(F.shuffle(F.array_sort("rows", by_row), seed)).alias("place", "item"))
        .select("bucket", "place", "item.doc")
    )
    shuffled.write.parquet(f"{folder}/buckets")
    stored = docs.sparkSession.read.parquet(f"{folder}/buckets")
    before = (
        stored.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("bucket", (F.sum("rows").over(Window.orderBy("bucket")) - F.col("rows")).alias("before"))
    )
    order = F.col("before") + F.col("place")
    kept = [f"doc.`{c}`" for c in docs.columns if c not in ("shard", "slot")]
    # One row for each bucket, some ten bytes for 16 MB of text, so that the texts stay where they are.
    return stored.join(F.broadcast(before), "bucket").select(
        *kept,
        F.pmod(order, F.lit(shards)).cast("int").alias("shard"),
        F.floor(order / F.lit(shards)).cast("bigint").alias("slot"),
    )


def shard_documents_job(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Where each document went: shard and slot, with its size and the checksum of its text.

    Size is the text's UTF-8 bytes plus one; a null text has the checksum of
    an empty one.  Shards hold equal row counts (law ``rows``), so a larger
    number of shards deals all rows anew and ``grown_shard`` is null.
    """
    docs = read_table(spark, tables_dir, "documents")
    placed = shuffle_into_shards(docs, shards, new_run_dir(spark, "shards"))
    return placed.select(
        "doc_id",
        (text_bytes() + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
