"""Phrases whose words occur together far more often than apart.

Every word of a text starts a run of up to four words.  Tasks count these runs
and write them as sorted streams; merged in prefix order, the runs that begin
with a phrase lie side by side, so one pass over the order yields the counts of
phrases of every length.  The frequent phrases are kept in two orders: by their
first words and by their last.  Merge joins in step with these orders find the
counts of a phrase's left and right parts and of its extensions.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestrends.llm.tokens import byte_batches
from salestrends.llm.words import texts
from salestrends.session import new_run_dir
from salestrends.sources.tables import read_table

LONGEST = 4
# Text that a task sorts at once.
RUN_BYTES = 6 << 20
# Between pieces of a text: no word holds a full stop.
BREAK = b"."
_PIECES = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + b",;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 9 + b" "
)


def runs_of(words: list[bytes], lang: bytes) -> pa.RecordBatch:
    """The distinct runs that start at each word and end after four or at a break, sorted, with counts.

    A run is written as language, newline, and its words with a space after
    each, so the runs that begin with a phrase are those that begin with its bytes.
    """
    encoded = pa.array(words, pa.binary()).dictionary_encode()
    known = encoded.dictionary.to_pylist()
    order = sorted(range(len(known)), key=known.__getitem__)
    rank = np.empty(len(known), np.int64)
    rank[order] = np.arange(1, len(known) + 1)
    if BREAK in known:
        rank[known.index(BREAK)] = 0
    numbers = np.concatenate([rank[encoded.indices.to_numpy()], np.zeros(LONGEST - 1, np.int64)])
    starts = np.flatnonzero(numbers)
    parts = [numbers[starts]]
    for step in range(1, LONGEST):
        parts.append(np.where(parts[-1] > 0, numbers[starts + step], 0))
    high, low = parts[0] << 32 | parts[1], parts[2] << 32 | parts[3]
    by = np.lexsort([low, high])
    high, low = high[by], low[by]
    new = np.flatnonzero(np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])[: len(by)])
    spaced = pa.array([b"", *(known[n] + b" " for n in order)], pa.binary())
    columns = [spaced.take(pa.array(part[by[new]])) for part in parts]
    keys = pc.binary_join_element_wise(pa.scalar(lang + b"\n", pa.binary()), *columns, b"")
    return pa.RecordBatch.from_arrays([keys, pa.array(np.diff(np.append(new, len(by))))], ["run", "n"])


def counted_runs(docs: DataFrame) -> DataFrame:
    """``lang``, ``run`` and ``n``: sorted streams of the runs of all texts, the same run once in each."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            own = sorted(zip(langs, texts(batch), strict=True), key=lambda x: x[0])
            for lang, rows in itertools.groupby(own, key=lambda x: x[0]):
                for part in byte_batches((raw for _, raw in rows), RUN_BYTES):
                    words = BREAK.join(part).translate(_PIECES).replace(BREAK, b" . ").split()
                    found = runs_of(words, lang.encode())
                    if found.num_rows:
                        yield found.add_column(0, "lang", pa.array([lang] * found.num_rows))

    # Language names are written so that none holds a newline.
    lang = F.url_encode(F.coalesce(F.col("lang"), F.lit("und")))
    return docs.select(lang.alias("lang"), "text").mapInArrow(count, "lang string, run binary, n bigint")


def phrase_counts(runs: DataFrame, least: int) -> DataFrame:
    """``phrase`` (binary, as a run is written) and ``n`` for all phrases with ``n >= least``.

    ``runs`` are put in one order over all tasks.  A phrase whose runs begin
    and end within a batch is whole there; those at its edges are added up.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from starts(batch.column("run"), batch.column("n").to_numpy())

    def starts(runs: pa.Array, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        # A run ends with a space, after which splitting finds one more, empty word.
        words = pc.split_pattern(runs, b" ")
        ends = words.offsets.to_numpy()
        sizes = np.diff(ends) - 1
        numbers = words.values.dictionary_encode().indices.to_numpy()
        same = np.ones(len(n) - 1, bool)
        for length in range(1, LONGEST + 1):
            there = sizes >= length
            word = np.where(there, numbers[np.minimum(ends[:-1] + length - 1, len(numbers) - 1)], -1)
            same &= word[1:] == word[:-1]
            first = np.flatnonzero(np.concatenate([[True], ~same]))
            sums = np.add.reduceat(n, first)
            wanted = sums >= least
            wanted[[0, -1]] = True
            wanted &= there[first]
            firsts = runs.take(pa.array(first[wanted])).to_pylist()
            phrases = [b" ".join(run.split(b" ")[:length]) + b" " for run in firsts]
            yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.binary()), pa.array(sums[wanted])], ["phrase", "n"])

    ordered = runs.select("run", "n").repartitionByRange("run").sortWithinPartitions("run")
    found = ordered.mapInArrow(count, "phrase binary, n bigint")
    return found.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def exact(column: str) -> Column:
    """A count as a decimal, so that products with it may pass 64 bits."""
    return F.col(column).cast("decimal(20,0)")


def scored_phrases(counts: DataFrame, share: int) -> DataFrame:
    """``lang``, ``words``, ``a``, ``l``, ``r`` and ``score`` of all phrases that no longer one stands for.

    ``counts`` has ``lang``, ``words`` and ``n`` for phrases of every length.  A
    phrase is dropped if one more word before or after it leaves ``share``
    percent of its count; longer extensions cannot leave more than that one.
    """
    size = F.size("words")
    several = counts.where(size > 1)
    by_first = counts.select("lang", F.col("words").alias("first"), F.col("n").alias("l")).hint("merge")
    by_last = counts.select("lang", F.col("words").alias("rest"), F.col("n").alias("r")).hint("merge")
    cuts = several.select("lang", "words", "n", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*", F.slice("words", F.lit(1), F.col("k")).alias("first"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("rest")
    )
    both = cuts.join(by_first, ["lang", "first"]).join(by_last, ["lang", "rest"])
    # The quotient of decimals is a whole number: nothing is rounded.
    both = both.withColumn("a", exact("n")).withColumn("parts", exact("l") + exact("r"))
    cut = F.struct(F.expr("2000000BD * a div parts").alias("score"), "k", "l", "r")
    best = both.groupBy("lang", "words", "n").agg(F.min(cut).alias("cut"))
    inner = F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))
    longer = several.where(size > 2).select("lang", F.col("n").alias("extended"), F.explode(inner).alias("words"))
    longer = longer.groupBy("lang", "words").agg(F.max("extended").alias("extended")).hint("merge")
    kept = best.join(longer, ["lang", "words"], "left").where(
        F.col("extended").isNull() | (exact("extended") * 100 < exact("n") * share)
    )
    return kept.select("lang", "words", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, folder: str, least: int = 30, share: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, by how much they are more than their parts.

    Pieces of text between punctuation or line ends are searched apart; A-Z
    count as a-z.  A phrase counts if it occurs ``least`` times.  Its score is a
    million times the share it has of its two parts' occurrences, for the
    weakest way to cut it in two.  Texts without a language are in ``und``;
    null and empty texts have no words, repeated rows count each time, and an
    empty table gives no rows.  A task needs memory for its longest text.
    ``folder`` is a new folder that all executors share.
    """
    spark = docs.sparkSession
    # This format writes what a sorted value adds to the one before it.
    streams = counted_runs(docs).write.option("parquet.writer.version", "PARQUET_2_0")
    streams.option("compression", "zstd").parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    totals = runs.groupBy("lang").agg(F.sum("n").alias("total"))
    found = phrase_counts(runs, least)
    parts = found.select(F.split(F.col("phrase").cast("string"), "\n", 2).alias("parts"), "n")
    words = F.split(F.rtrim(F.get("parts", F.lit(1))), " ")
    parts.select(F.get("parts", F.lit(0)).alias("lang"), words.alias("words"), "n").write.parquet(f"{folder}/phrases")
    scored = scored_phrases(spark.read.parquet(f"{folder}/phrases"), share)
    named = scored.select("lang", F.array_join("words", " ").alias("phrase"), "a", "l", "r", "score")
    # With a limit on the rank, each task passes on no more than its own best of a language.
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        F.url_decode("lang").alias("lang"), F.col("rank").cast("bigint"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"
    )


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"), new_run_dir(spark, "phrases"))
