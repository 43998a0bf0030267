"""Passages of benchmark items inside documents: an exact, prefix-filtered set join.

An item's windows are its runs of ten words (or the whole of a shorter item).
A document can only hold a window if it holds every word of it, so one word is
enough to find all candidates: words are ordered by how often the documents
use them, and each window is filed under its rarest.  Where a document uses
such a word, the word's place in the window says where the window would have
to begin and end; if that lies inside the document, the words are compared.

The windows travel to the documents, which are never shuffled.  Items are
worked through in blocks of a bounded number of words, so a benchmark
collection of any size fits.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from salestrends.llm.words import plain_words, texts
from salestrends.session import work_root
from salestrends.sources.tables import read_table

WINDOW_WORDS = 10
# Bytes of item texts that are sent to the documents at once.
BLOCK_BYTES = 16 << 20
ADDED = {"n_words": "bigint", "hit_spans": "array<struct<start:bigint,end:bigint>>", "item_ids": "array<string>"}

# Rarest word -> (its place, window length) -> window -> ids of the items that have it.
Probes = dict[bytes, dict[tuple[int, int], dict[tuple[bytes, ...], set[str]]]]


def window_probes(items: list[Row], uses: dict[bytes, int], window_words: int) -> Probes:
    """File each item's windows under their rarest word."""
    probes: Probes = {}
    for item in items:
        words = tuple(plain_words((item.text or "").encode()))
        width = min(window_words, len(words))
        for start in range(len(words) - width + 1 if words else 0):
            window = words[start : start + width]
            place, rarest = min(enumerate(window), key=lambda x: (uses.get(x[1], 0), x[1]))
            windows = probes.setdefault(rarest, {}).setdefault((place, width), {})
            windows.setdefault(window, set()).update([] if item.item_id is None else [str(item.item_id)])
    return probes


def spans_of(words: list[bytes], probes: Probes) -> tuple[list[tuple[int, int]], set[str]]:
    """The word ranges of a document that windows cover, merged, and the items they belong to."""
    found, items = [], set()
    for at in [i for i, word in enumerate(words) if word in probes]:
        for (place, width), windows in probes[words[at]].items():
            start, end = at - place, at - place + width
            if start >= 0 and end <= len(words) and (ids := windows.get(tuple(words[start:end]))) is not None:
                found.append((start, end))
                items |= ids
    return merged(found), items


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def word_uses(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often all documents use each word of a bounded vocabulary."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: Counter = Counter()
        for batch in batches:
            for raw in texts(batch):
                uses.update(filter(vocabulary.__contains__, plain_words(raw)))
        yield pa.RecordBatch.from_arrays([pa.array(uses, pa.binary()), pa.array(uses.values(), pa.int64())], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(word): n for word, n in counts.collect()}


def item_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """The items in blocks of about ``block_bytes`` of text."""
    items = items.select("item_id", "text").distinct()
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()


def find_passages(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """All rows of ``docs`` with the words that windows of ``items`` cover.

    Adds ``n_words``, ``hit_spans`` (ranges of covered word numbers, from 0, end
    excluded, apart from each other) and ``item_ids`` (as sorted strings), which
    replace columns of those names.  Null and empty texts have no words; items
    without words have no windows, and items without an id cover words but are
    not listed.  Repeated items count once.  Without items nothing is covered.
    """
    work_root(docs.sparkSession)
    source = docs.drop(*ADDED)
    names = source.columns
    found = source.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in ADDED.items()])
    for n, block in enumerate(item_blocks(items, block_bytes)):
        vocabulary = {word for item in block for word in plain_words((item.text or "").encode())}
        probes = docs.sparkSession.sparkContext.broadcast(window_probes(block, word_uses(docs, vocabulary), window_words))

        def mark(batches: Iterable[pa.RecordBatch], probes=probes) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_words, spans, ids = [], [], []
                before = zip(batch.column("hit_spans").to_pylist(), batch.column("item_ids").to_pylist(), strict=True)
                for raw, (old_spans, old_ids) in zip(texts(batch), before, strict=True):
                    words = plain_words(raw)
                    now, items = spans_of(words, probes.value)
                    n_words.append(len(words))
                    spans.append(merged([*now, *((s["start"], s["end"]) for s in old_spans or [])]))
                    ids.append(sorted(items.union(old_ids or [])))
                added = [
                    pa.array(n_words, pa.int64()),
                    pa.array(
                        [[{"start": s, "end": e} for s, e in x] for x in spans],
                        pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
                    ),
                    pa.array(ids, pa.list_(pa.string())),
                ]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *added], [*names, *ADDED])

        # A checkpoint between blocks keeps one block at a time in a worker's memory.
        found = (found.checkpoint() if n else found).mapInArrow(mark, found.schema)
    return found


def benchmark_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of benchmark items, and of which.

    ``items_sha256`` identifies the set of items: the checksum of their ids,
    sorted as strings and joined by commas.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    covered = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s.end - s.start)
    return found.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (covered > 0).alias("contaminated"),
    )
