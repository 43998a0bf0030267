"""Token counts of whole texts, without keeping the tokens.

Texts are cut at spaces, where the tokenizer always begins a new token, and
the pieces of a batch are encoded together.  A piece is encoded once and its
count remembered, since most words of a text have been seen before.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salestrends.llm.words import texts
from salestrends.sources.tables import read_table

# Bytes of text that are encoded together.
BATCH_BYTES = 4 << 20
# Pieces that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000


def byte_batches(raw_texts: Iterable[bytes], batch_bytes: int) -> Iterator[list[bytes]]:
    """Texts in batches of about equal bytes."""
    batch, size = [], 0
    for raw in raw_texts:
        if batch and size + len(raw) > batch_bytes:
            yield batch
            batch, size = [], 0
        batch.append(raw)
        size += len(raw)
    if batch:
        yield batch


class PieceCounts:
    """Counts tokens of texts from the counts of their pieces between spaces."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def of(self, batch: list[bytes]) -> list[int]:
        pieces = [raw.decode("utf-8", "replace").split(" ") for raw in batch]
        new = [piece for piece in set().union(*pieces) if piece not in self.known]
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update(zip(new, map(len, encoded), strict=True))
        counts = [sum(map(self.known.__getitem__, words)) for words in pieces]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        return counts


@lru_cache(maxsize=1)
def piece_counts(definition: str) -> PieceCounts:
    """One for each worker process, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceCounts(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """All rows of ``docs`` with ``n_tokens``, which replaces a column of that name.

    ``tokenizer_file`` is a definition of the tokenizers library that drops
    white space, so that no token reaches across a space.  It is read where
    the job is started and sent along with it.  No tokens are added at the
    ends; strings of special tokens inside a text count as the library counts
    them.  Null and empty texts have no tokens.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    source = docs.drop("n_tokens")
    names = source.columns

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counts(definition)
        for batch in batches:
            counts = [n for part in byte_batches(texts(batch), batch_bytes) for n in counter.of(part)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(counts, pa.int64())], [*names, "n_tokens"])

    return source.mapInArrow(count, source.withColumn("n_tokens", F.lit(None).cast("bigint")).schema)


def token_counts_job(
    spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None, limit: int = 2048
) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, path)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
