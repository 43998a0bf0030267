"""Documents as files of token ids, coded by how often each id is used.

Texts are tokenized once.  The ids' counts over all documents give one
canonical Huffman code; its lengths are all that a reader needs to know.  The
coded documents are sorted by id and written in blocks.  A block can be read
by itself, and from any checkpoint: one every few hundred ids names the bit
where the next id begins, so that a block is decoded at many places at once.

The files are Parquet tables with a binary column, so they commit as a whole
and lie on any storage that Spark can reach.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salestrends.llm.huffman import STRIDE, Code, code_lengths
from salestrends.llm.tokens import byte_batches
from salestrends.llm.words import texts
from salestrends.session import new_run_dir
from salestrends.sources.tables import read_table

MAX_BITS = 18
BATCH_BYTES = 4 << 20
# Bytes of ids that are coded together.
BLOCK_BYTES = 2 << 20
# Pieces whose ids a worker remembers before it starts afresh.
REMEMBERED = 400_000


# In texts with neither of these, a token begins at every space, line end, comma and full stop.
# (The second character comes first in the patterns, since few positions have it.)
DOUBLE_SPACE = re.compile(r"\s(?<=\s\s)")
CLOSE_MARK = re.compile(r"[,.](?<=[\W_][,.])")
BETWEEN_WORDS = re.compile(r"(?<=\w)(?= \w)")


def cut(text: str) -> list[str]:
    """The text in pieces that a byte-level tokenizer encodes one by one as it would together."""
    if DOUBLE_SPACE.search(text) or CLOSE_MARK.search(text) or "\0" in text:
        return BETWEEN_WORDS.split(text)
    for mark in " ,.":
        text = text.replace(mark, "\0" + mark)
    return text.replace("\n", "\0\n\0").split("\0")


def byte_letters() -> dict[int, str]:
    """The letter by which a byte-level vocabulary writes each byte: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(others)}


class PieceIds(dict):
    """Token ids of texts, from the ids of their pieces, each encoded once and remembered.

    A piece of letters alone is one entry to the vocabulary's merges, which is
    much faster than the whole tokenizer; any other piece goes through that.
    """

    def __init__(self, definition: str, kind: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenize, self.letters = self.tokenizer.model.tokenize, byte_letters()
        added = self.tokenizer.get_added_tokens_decoder()
        self.plain = self.tokenizer.normalizer is None and not any(t.content.strip().isalpha() for t in added.values())
        size = max(self.tokenizer.get_vocab_size(), *added, 0) + 1
        self.written = [n.tobytes() for n in np.arange(size).astype(kind)]

    def __missing__(self, piece: str) -> bytes:
        if self.plain and piece.removeprefix(" ").isalpha():
            ids = [t.id for t in self.tokenize(piece.encode().decode("latin-1").translate(self.letters))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        found = self[piece] = b"".join([self.written[n] for n in ids])
        return found

    def of(self, batch: list[bytes]) -> list[bytes]:
        """The ids of each text, as integers of the given kind."""
        found = [b"".join(map(self.__getitem__, cut(raw.decode("utf-8", "replace")))) for raw in batch]
        if len(self) > REMEMBERED:
            self.clear()
        return found


@lru_cache(maxsize=1)
def piece_ids(definition: str, kind: str) -> PieceIds:
    """One for each worker process, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceIds(definition, kind)


def tokenized(docs: DataFrame, definition: str, end_id: int, kind: str) -> DataFrame:
    """``doc_id`` and the ``ids`` of each text with ``end_id`` after them, as integers of a numpy ``kind``."""
    end = np.array([end_id], kind).tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_ids(definition, kind)
        for batch in batches:
            done = 0
            for part in byte_batches(texts(batch), BATCH_BYTES):
                ids = pa.array([found + end for found in encoder.of(part)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(done, len(part)), ids], ["doc_id", "ids"])
                done += len(part)

    id_kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_kind}, ids binary")


def id_counts(tokens: DataFrame, size: int, kind: str) -> np.ndarray:
    """How often each of ``size`` ids is used in all documents."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                total += np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    found = tokens.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size, np.int64)
    counts[found["id"]] = found["n"]
    return counts


def blocks(tokens: DataFrame, lengths: np.ndarray, kind: str) -> DataFrame:
    """The documents in ascending order of id, coded and joined to blocks."""
    id_type = tokens.schema["doc_id"].dataType.simpleString()
    arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type]
    longs = pa.list_(pa.int64())
    schema = pa.schema(
        [
            ("part", pa.int32()),
            ("first", pa.int64()),
            ("doc_ids", pa.list_(arrow)),
            ("n_tokens", longs),
            ("packed", pa.binary()),
            ("checkpoints", longs),
        ]
    )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, first = Code(lengths), TaskContext.get().partitionId(), 0
        for batch in batches:
            done = 0
            for texts in byte_batches(batch.column("ids").to_pylist(), BLOCK_BYTES):
                ids = np.frombuffer(b"".join(texts), kind)
                counts = np.array([len(text) for text in texts]) // ids.itemsize
                ends = np.cumsum(counts)
                packed, _, begins = code.pack(ids, ends)
                marks = np.concatenate([begins[e - n : e : STRIDE] for e, n in zip(ends, counts, strict=True)])
                doc_ids = batch.column("doc_id").slice(done, len(texts)).to_pylist()
                row = [[part], [first], [doc_ids], [counts], [packed.tobytes()], [marks]]
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(row, schema, strict=True)], schema=schema)
                first += len(ids)
                done += len(texts)

    order = ["doc_id", F.crc32("ids")]
    fields = f"part int, first bigint, doc_ids array<{id_type}>, n_tokens array<bigint>, packed binary, checkpoints array<bigint>"
    return tokens.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, fields)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, max_bits: int = MAX_BITS) -> None:
    """Write the ids of all ``docs`` to ``folder``, a new folder that all executors share.

    ``tokenizer_file`` is a byte-level definition of the tokenizers library.
    Each document's ids are followed by ``end_id``; null and empty texts have
    only that one.  Documents lie in ascending order of ``doc_id``, nulls
    first; repeated rows are written as often as they occur.  The ids
    themselves are kept in ``folder/ids`` until they are coded.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    spark = docs.sparkSession
    size = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
    kind = "<u2" if size <= 1 << 16 else "<u4"
    tokenized(docs, definition, end_id, kind).write.option("compression", "zstd").parquet(f"{folder}/ids")
    tokens = spark.read.parquet(f"{folder}/ids")
    lengths = code_lengths(id_counts(tokens, size, kind), max_bits)
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").write.parquet(f"{folder}/code")
    blocks(tokens, lengths, kind).write.option("compression", "uncompressed").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder``: ``doc_id``, ``start`` (ids of all before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(f"{folder}/blocks")
    lengths = np.frombuffer(spark.read.parquet(f"{folder}/code").first().lengths, np.uint8)
    kind = stored.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for row in range(len(batch)):
                block = {name: batch.column(name)[row] for name in batch.schema.names}
                counts = np.array(block["n_tokens"].as_py())
                packed = np.frombuffer(block["packed"].as_buffer(), np.uint8)
                rows = code.unpack(packed, np.array(block["checkpoints"].as_py()))
                ends = np.cumsum(-(-counts // STRIDE) * STRIDE)
                starts, flat = ends - (-(-counts // STRIDE) * STRIDE), rows.reshape(-1).astype("<u4")
                columns = [
                    pa.array([block["part"].as_py()] * len(counts), pa.int32()),
                    pa.array(block["first"].as_py() + np.cumsum(counts) - counts),
                    block["doc_ids"].values,
                    pa.array(counts),
                    pa.array([flat[s : s + n].tobytes() for s, n in zip(starts, counts, strict=True)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "start", "doc_id", "n_tokens", "ids"])

    documents = stored.mapInArrow(decode, f"part int, start bigint, doc_id {kind}, n_tokens bigint, ids binary")
    sizes = stored.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return documents.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids"
    )


def token_files_job(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token files, and list where each one lies, with the checksum of its ids."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_run_dir(spark, "token_files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, folder, end_id)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
