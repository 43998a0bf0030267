"""Nearest neighbours by inner product, with hash-prefix forests.

Vectors are dealt into shards of a bounded size, and queries into blocks.
Each pair of shard and block meets in one task, which builds the shard's
forest, gathers each query's candidates from it and ranks them by their exact
inner product.  The best of every shard are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestrends.llm.forest import PrefixForest
from salestrends.sources.tables import read_table

SHARD_ROWS = 16_384
TREES = 96
# Entries that the trees' candidates amount to, against the shard's vectors.
# Neighbours that hardly stand out from the rest, as among random vectors, need
# this many for a recall of 0.95 and more; closer ones are found with far fewer.
SEARCHED = 0.75
FOUND = "query_id bigint, query_key bigint, vec_id bigint, score double"
FOUND_SCHEMA = pa.schema([("query_id", pa.int64()), ("query_key", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def usable(vector: Column) -> Column:
    """A vector that is not null or zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    joined = column.combine_chunks()
    return joined.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(joined), -1)


def best_of_shard(table: pa.Table, k: int, trees: int, searched: float) -> pa.Table:
    """The ``k`` nearest vectors of a shard for each query of a block."""
    is_query = table.column("is_query").to_numpy()
    ids, vectors = table.column("vec_id").to_numpy(), matrix(table.column("vector"))
    keys = table.column("query_key").to_numpy()[is_query]
    own_ids, queries = ids[is_query], vectors[is_query]
    ids, vectors = ids[~is_query], vectors[~is_query]
    if not len(ids) or not len(queries):
        return FOUND_SCHEMA.empty_table()
    narrow = vectors.astype("f4")
    wanted = max(int(searched * len(ids)), 2 * k * trees)
    out = []
    for n, near in enumerate(PrefixForest(vectors, trees, seed=11).candidates(queries, wanted)):
        near = near[ids[near] != own_ids[n]]
        rough = narrow[near] @ queries[n].astype("f4")
        if len(near) > k:
            # Rounding may misplace the last by this much; ties all stay.
            slack = 1e-5 * max(float(np.abs(rough).max()), 1e-30)
            near = near[rough >= np.partition(rough, len(rough) - k)[len(rough) - k] - slack]
        scores = np.einsum("ij,j->i", vectors[near], queries[n])
        best = np.lexsort((ids[near], -scores))[:k]
        out.append((np.full(len(best), own_ids[n]), np.full(len(best), keys[n]), ids[near][best], scores[best]))
    return pa.Table.from_arrays([np.concatenate(part) for part in zip(*out, strict=True)], schema=FOUND_SCHEMA)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    trees: int = TREES,
    searched: float = SEARCHED,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query by inner product, found approximately.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores
    rank by id.  A query never finds rows of its own id.  Rows without an id
    and vectors that are null, zero or not finite take no part; rows that
    repeat id and vector count once; vectors only meet others of their length.
    """
    key = F.xxhash64("vec_id", "embedding")

    def clean(rows: DataFrame) -> DataFrame:
        kept = rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        return kept.select(F.col("vec_id").cast("bigint"), "embedding", key.alias("query_key")).distinct()

    vectors, queries = clean(vectors), clean(queries)
    shards, blocks = (rows.count() // shard_rows + 1 for rows in (vectors, queries))

    def dealt(rows: DataFrame, own: str, own_parts: int, other: str, other_parts: int, is_query: bool) -> DataFrame:
        return rows.select(
            F.size("embedding").alias("length"),
            F.pmod(F.col("query_key"), F.lit(own_parts)).cast("bigint").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)).cast("array<bigint>")).alias(other),
            F.lit(is_query).alias("is_query"),
            "vec_id",
            "query_key",
            F.col("embedding").alias("vector"),
        )

    met = dealt(vectors, "shard", shards, "block", blocks, False).unionByName(
        dealt(queries, "block", blocks, "shard", shards, True)
    )
    found = met.groupBy("length", "shard", "block").applyInArrow(lambda t: best_of_shard(t, k, trees, searched), FOUND)
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, tables_dir: str, every: int = 20) -> DataFrame:
    """The 20 nearest vectors of each vector whose id is divisible by ``every``."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % every == 0))
