"""Mixing document sources to target weights by capped water-filling.

Each source should hold a share of the mix in proportion to its weight, but a
source must not be repeated more than a few times.  Sources whose share would
exceed that are clamped at their cap and the excess is shared out again among
the others by weight, until no source is above its cap.  A document is then
taken a whole number of times: every document of a source as often as the
target divides into whole repetitions, and a random part of them once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestrends.operators.keys import assign_ids
from salestrends.sources.tables import read_table

SPACE = " \t\n\x0b\x0c\r"
# Ranks of documents are 63-bit hashes; their leading bits make the bins.
RANK_MASK = (1 << 63) - 1
BIN_SHIFT = 51
# Tables of up to so many sources are broadcast, larger ones joined by shuffle.
BROADCAST_SOURCES = 100_000


def word_count(text: str = "text") -> Column:
    """Runs of anything but ASCII white space; none in a null text."""
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))).cast("bigint")


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """The sources of ``docs`` in code point order, null last, weighted by a repeating cycle."""
    sources = docs.select("source").distinct().withColumn("missing", F.col("source").isNull())
    none_yet = sources.sparkSession.createDataFrame([], "place bigint")
    placed = assign_ids(sources, ["missing", "source"], "place", none_yet, "place")
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return placed.select("source", F.get(weights, F.pmod(F.col("place") - 1, F.lit(len(cycle))).cast("int")).alias("weight"))


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight``: shares of ``total`` under the caps.

    One small aggregate a round reaches the driver: the caps of the clamped
    sources and the weight of the rest.  A source once clamped stays so.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        over = cap <= F.col("weight") * F.lit(level)
        held, free, count = sources.agg(
            F.sum(F.when(over, cap).otherwise(0.0)), F.sum(F.when(over, 0.0).otherwise(F.col("weight"))), F.count_if(over)
        ).first()
        if count == clamped or not free:
            return sources.withColumn("target", F.when(over, cap).otherwise(F.col("weight") * F.lit(level)))
        level, clamped = (total - held) / free, count


def mix_sources(
    docs: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: float = 3.0, seed: int = 23
) -> DataFrame:
    """How often the mix takes each document: all rows of ``docs`` with ``repeats``.

    ``weights`` has one row for each ``source`` (null is a source) with a
    positive ``weight``; the mix is ``share`` of all words long.  Also adds
    ``size`` (the document's words), ``source_size`` and ``target``; columns of
    these names are replaced.  Documents are taken in the order of a seeded
    hash of id and text, up to the one that brings the source nearest to its
    target, so a rerun takes the same ones and rows equal in both stay together.
    Documents without words, an empty table and sources without words are
    kept with a target of zero where nothing is to be shared.
    """
    added = ("size", "source_size", "target", "repeats")
    rank = F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND(F.lit(RANK_MASK))
    measured = docs.select("source", word_count().alias("size"), rank.alias("rank")).checkpoint()
    bins = measured.groupBy("source", F.shiftright("rank", BIN_SHIFT).alias("bin")).agg(F.sum("size").alias("words")).checkpoint()
    sizes = bins.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = sizes.join(weights.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    total = bins.agg(F.sum("words")).first()[0] or 0
    plan = water_fill(sources.checkpoint(), total * share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = plan.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = plan.join(last_ranks(measured, bins, plan), F.col("source").eqNullSafe(F.col("cut_source")), "left")
    plan = plan.select(F.col("source").alias("name"), "source_size", "target", "whole", "cut").checkpoint()
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    once_more = F.when(F.col("rank") <= F.col("cut"), 1).otherwise(0)
    return (
        docs.select(F.struct("*").alias("doc"), F.col("source").alias("of"), word_count().alias("size"), rank.alias("rank"))
        .join(plan, F.col("of").eqNullSafe(F.col("name")))
        .select(
            *[f"doc.`{c}`" for c in docs.columns if c not in added],
            "size",
            "source_size",
            "target",
            (F.col("whole") + once_more).cast("int").alias("repeats"),
        )
    )


def last_ranks(measured: DataFrame, bins: DataFrame, plan: DataFrame) -> DataFrame:
    """The highest rank of each source that is taken once more (``cut_source``, ``cut``).

    Bins of ranks are summed first, so only the rows of the one bin in which a
    source reaches its rest are put in order.
    """
    by_bin = Window.partitionBy("source").orderBy("bin")
    reached = (
        bins.withColumn("upto", F.sum("words").over(by_bin))
        .join(plan.where("rest > 0").select(F.col("source").alias("name"), "rest"), F.col("source").eqNullSafe(F.col("name")))
        .where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("words") < F.col("rest")))
        .select("name", F.col("bin").alias("last_bin"), (F.col("upto") - F.col("words")).alias("before"), "rest")
    )
    inside = (
        measured.join(
            reached, F.col("source").eqNullSafe(F.col("name")) & (F.shiftright("rank", BIN_SHIFT) == F.col("last_bin"))
        )
        .groupBy("source", "last_bin", "before", "rest", "rank")
        .agg(F.sum("size").alias("words"))
        .withColumn("upto", F.col("before") + F.sum("words").over(Window.partitionBy("source").orderBy("rank")))
    )
    nearer = F.col("upto") - F.col("words") / 2 <= F.col("rest")
    below = F.shiftleft("last_bin", BIN_SHIFT) - 1
    return inside.groupBy(F.col("source").alias("cut_source")).agg(
        F.coalesce(F.max(F.when(nearer, F.col("rank"))), F.first(below)).alias("cut")
    )


def mix_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all documents takes from each of them.

    Sources in code point order weigh 1, 2, 3, repeating, and none is taken
    more than three times over.
    """
    docs = read_table(spark, tables_dir, "documents")
    mixed = mix_sources(docs, cycled_weights(docs))
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
