"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; documents link if theirs differ in a few bits at
most.  Equal fingerprints are one node from the start, however many copies a
text has.  The fingerprints are dealt into shards that hold every possible
link: cut into two blocks more than bits may differ, two fingerprints that
link agree in at least two whole blocks.  Each shard builds a BK-tree of its
members and looks each of them up along the edges that the radius allows.
The shards reach the tasks by shuffle, not through the driver, so neither
side has a size limit; a shard with very many members, as a template with
changing words makes, is cut into parts, and each two parts are searched in
a shard of their own.  A shard passes on only the links that hold its groups
together, at most one for each member.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestrends.llm.components import connected_components
from salestrends.llm.words import spaced_words, texts
from salestrends.session import work_root
from salestrends.sources.tables import read_table

BITS = 64
HASH_SEED = 42
# Hashes whose bits are counted at once, to bound the memory of a long text.
CHUNK = 1 << 16
# Fingerprints that one tree takes, to bound the time and memory of a task.
SHARD_ROWS = 1 << 15


def fingerprint(raw: bytes, shingle_words: int) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of its shingles' hashes.

    Shingles are runs of ``shingle_words`` words, repeats counted; a shorter
    text is one shingle, and a text without words has fingerprint zero.
    """
    words = spaced_words(raw)
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8", len(words) - width + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), CHUNK):
        part = hashes[start : start + CHUNK]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(raw, shingle_words) for raw in texts(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "fingerprint"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


class BKTree:
    """Distinct fingerprints in a tree whose edges carry the distance of child and parent."""

    def __init__(self, values: np.ndarray):
        self.value, rest = values[0], values[1:]
        distance = np.bitwise_count(rest ^ self.value)
        self.children = {int(d): BKTree(rest[distance == d]) for d in np.unique(distance)}

    def links(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.uint64, np.ndarray]]:
        """Each tree value with the queries within the radius of it.

        All queries go down together; a query follows the edges whose distance
        is within the radius of its own distance from the parent.
        """
        pending = [(self, queries)]
        while pending:
            node, queries = pending.pop()
            distance = np.bitwise_count(queries ^ node.value).astype(np.int16)
            yield node.value, queries[distance <= radius]
            for edge, child in node.children.items():
                near = queries[np.abs(distance - edge) <= radius]
                if near.size:
                    pending.append((child, near))


def holding_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join distinct sorted values exactly as all links within the radius do."""
    group = np.arange(len(values))
    for value, near in BKTree(values).links(values, radius):
        met = np.unique(group[np.searchsorted(values, near)])
        if len(met) > 1:
            group[np.isin(group, met)] = met[0]
            if not group.any():
                break
    joined = group != np.arange(len(values))
    return values[joined], values[group[joined]]


def shard_links(batches: Iterable[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links of each run of equal shard numbers in a partition sorted by shard."""
    shards, values = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in chain(batches, [None]):
        if batch is not None:
            shards = np.concatenate([shards, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
            whole = np.searchsorted(shards, shards[-1]) if len(shards) else 0
        else:
            whole = len(shards)
        starts = np.flatnonzero(np.diff(shards[:whole], prepend=-1))
        ends = np.append(starts[1:], whole)
        found = [holding_links(np.sort(values[s:e]), radius) for s, e in zip(starts, ends, strict=True) if e - s > 1]
        if found:
            columns = [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b"])
        shards, values = shards[whole:], values[whole:]


def shard_numbers(value: Column, max_distance: int) -> list[Column]:
    """One number for each pair of blocks, from the pair and the two blocks' bits."""
    blocks = max_distance + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    bits = [
        F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        for low, high in zip(edges, edges[1:], strict=False)
    ]
    return [
        F.shiftleft(F.lit(n).cast("bigint"), 48) + F.shiftleft(bits[i], 24) + bits[j]
        for n, (i, j) in enumerate(combinations(range(blocks), 2))
    ]


def split_crowded(shards: DataFrame, shard_rows: int) -> DataFrame:
    """``shards`` (``shard``, ``fingerprint``) with those of over ``shard_rows`` members cut into smaller ones.

    The members are dealt into parts by hash, and each two parts become a
    shard of about ``shard_rows``, so any two members still meet in one.
    """
    sizes = shards.groupBy("shard").agg(F.count(F.lit(1)).alias("members"))
    parts = F.ceil(2 * F.col("members") / shard_rows)
    crowded = sizes.where(F.col("members") > shard_rows).select("shard", parts.alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1), lambda part: part != own)
    pairs = F.transform(
        others, lambda part: F.shiftrightunsigned(F.xxhash64("shard", F.least(own, part), F.greatest(own, part)), 1)
    )
    return shards.join(crowded, "shard", "left").select(
        F.explode(F.when(F.col("parts").isNull(), F.array("shard")).otherwise(pairs)).alias("shard"), "fingerprint"
    )


def fingerprint_links(nodes: DataFrame, max_distance: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that join the distinct ``fingerprint`` values of ``nodes`` as all links within the distance do."""
    numbers = F.array(*shard_numbers(F.col("fingerprint"), max_distance))
    shards = split_crowded(nodes.select(F.explode(numbers).alias("shard"), "fingerprint"), shard_rows)
    return (
        shards.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(lambda batches: shard_links(batches, max_distance), "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Every row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in ``max_distance`` bits
    or fewer (from 1 to 20); a component is everything that links reach, named
    by its smallest id.  Null and empty texts have fingerprint zero and are
    linked like any other; a row without an id belongs to its component but
    does not name it.  Repeated rows stay repeated, an empty table gives none.
    """
    work_root(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_links(nodes, max_distance)).withColumnRenamed("node", "fingerprint")
    placed = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = placed.join(named, "root").select("fingerprint", "component_id")
    return marked.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, the one with the smallest id.

    Rows that share an id but not the text are told apart; of rows equal in
    both, any one stays.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    found = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle_words, max_distance)
    first = found.where("doc_id = component_id").select(F.struct("doc_id.*").alias("first_key")).distinct()
    rows = docs.select(key.alias("key"), F.struct("*").alias("doc"))
    same = F.col("key.doc_id").eqNullSafe(F.col("first_key.doc_id")) & (F.col("key.text_hash") == F.col("first_key.text_hash"))
    return rows.join(first, same, "left_semi").dropDuplicates(["key"]).select("doc.*")


def near_duplicate_documents_job(
    spark: SparkSession, tables_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """The fingerprint of each document, in hexadecimal, and its group of near duplicates."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words, max_distance)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
