"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (``a``, ``b``).

    Returns ``node`` and ``root`` for every linked node but the roots.  Works
    in alternating passes: every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows, until nothing moves.  The
    number of passes grows with the logarithm of the graph's size, each pass is
    two aggregations by node that combine before the shuffle, and its result
    is checkpointed.
    """
    stars = _oriented(links).checkpoint()
    state = _state(stars)
    while True:
        stars = _smaller_side(_larger_side(stars)).checkpoint()
        before, state = state, _state(stars)
        if state == before:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _oriented(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def _larger_side(stars: DataFrame) -> DataFrame:
    both = stars.select(F.explode(F.create_map("high", "low", "low", "high")).alias("node", "other"))
    least = both.groupBy("node").agg(F.least(F.first("node"), F.min("other")).alias("least"))
    moved = both.where("other > node").join(least, "node")
    return moved.select(F.col("other").alias("a"), F.col("least").alias("b"))


def _smaller_side(links: DataFrame) -> DataFrame:
    stars = _oriented(links)
    least = stars.groupBy("high").agg(F.min("low").alias("least"))
    moved = stars.join(least, "high")
    return _oriented(
        moved.select(F.col("low").alias("a"), F.col("least").alias("b")).union(
            least.select(F.col("high").alias("a"), F.col("least").alias("b"))
        )
    )
