"""From raw documents to shuffled training shards, stage by stage.

Every stage takes the documents that the one before it kept and returns the
ones it keeps, with all their columns.  ``run`` writes each stage's result to
the shared folder before the next one reads it, so a lost executor never costs
more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestrends.llm.columns import put_back, set_aside
from salestrends.llm.contamination import find_passages
from salestrends.llm.mixing import cycled_weights, mix_sources
from salestrends.llm.quality import fit_quality, score_quality
from salestrends.llm.sharding import shuffle_into_shards
from salestrends.llm.simhash import drop_near_duplicates
from salestrends.session import new_run_dir
from salestrends.sources.tables import read_table

LEAST_QUALITY = 0.3
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARDS = 8


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    used = ["doc_id", "text"]
    scored = score_quality(set_aside(docs, used), fit_quality(docs, read_table(spark, tables_dir, "labels")))
    return put_back(scored.where(F.col("quality_score") >= LEAST_QUALITY), docs.columns, used)


def keep_first_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_DISTANCE)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    used = ["doc_id", "text"]
    found = find_passages(set_aside(docs, used), read_table(spark, tables_dir, "benchmark"))
    return put_back(found.where(F.size("hit_spans") == 0), docs.columns, used)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents until each source has its share."""
    used = ["doc_id", "text", "source"]
    mixed = mix_sources(set_aside(docs, used), cycled_weights(docs))
    taken = mixed.where("repeats > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "repeats")))
    return put_back(taken, docs.columns, used)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put all documents in random order and deal them into shards; adds ``shard`` and ``slot``."""
    return shuffle_into_shards(docs, SHARDS, new_run_dir(spark, "shards"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_first_copies),
    ("contamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
