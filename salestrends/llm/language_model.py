"""Log-likelihood of whole documents under a recurrent language model.

The words of all training documents are counted.  The most frequent ones are
numbered for the network's output layer; every other word belongs to a class by
its ending, and has the share of its count in the class.  Each text is written
once as the numbers of its words, which training and scoring read.

The network is trained where the documents are: every task learns from its
own, and the tasks' weights are averaged after each part of the documents.
Scoring reads each document from start to end with one state.

The counts of the most frequent words travel to the tasks; those of all others,
of which there may be any number, are joined to the documents' few rare words.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestrends.llm.gru import RARE_CLASSES, WORDS, GatedModel, Trainer
from salestrends.llm.labelled import fold_of
from salestrends.llm.tokens import byte_batches
from salestrends.llm.words import spaced_words, texts
from salestrends.session import new_run_dir
from salestrends.sources.tables import read_table

# The end of a text; no word holds white space.
END = b"\n"
# Words whose counts are sent to every task.
SHARED_WORDS = 1 << 18
# Distinct words that a task counts before it passes the counts on.
COUNTED = 400_000
BATCH_BYTES = 32 << 20
# Turns of training, after each of which the tasks' weights are averaged; each takes its part of the documents.
PARTS = 2
# Words to learn from: a smaller corpus is gone over again until it has given as many, but not more often than said.
LEARNED_WORDS = 600_000
MOST_PASSES = 120
LN10 = math.log(10)


def ending_class(word: bytes) -> int:
    """The class of a word that the output layer doesn't know by itself."""
    return zlib.crc32(word[-2:]) % RARE_CLASSES


def word_counts(docs: DataFrame) -> DataFrame:
    """``word``, ``ending`` and ``n`` over all texts, each followed by an end."""

    def rows(counts: Counter) -> pa.RecordBatch:
        columns = [pa.array(counts, pa.binary()), pa.array(map(ending_class, counts), pa.int32()), pa.array(counts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "ending", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for raw in texts(batch):
                counts.update(spaced_words(raw))
                counts[END] += 1
                if len(counts) > COUNTED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    found = docs.select("text").mapInArrow(count, "word binary, ending int, n bigint")
    return found.groupBy("word", "ending").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Numbers of the frequent words, and what a score needs to know about counts."""

    words: list[bytes]
    counts: np.ndarray
    endings: np.ndarray
    total: int
    distinct: int

    def __post_init__(self):
        self.number = {word: n for n, word in enumerate(self.words)}
        own = np.array([ending_class(word) for word in self.words[WORDS:]], np.int64)
        self.token = np.concatenate([np.arange(min(WORDS, len(self.words))), WORDS + own])
        # Log share of a word in its class of rarer words; nothing for words that the network predicts by itself.
        self.share = np.zeros(len(self.words))
        self.share[WORDS:] = np.log((self.counts[WORDS:] + 0.5) / self.endings[own])
        self.base = np.log10((self.counts + 0.5) / self.base_size)

    @property
    def base_size(self) -> float:
        return self.total + 0.5 * (self.distinct + 1)

    @property
    def unseen(self) -> float:
        """The probability that is kept for a word that training never saw."""
        return 0.5 / self.base_size

    def tokens(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place among the shared words (or -1), and its number for the network."""
        places = np.array([self.number.get(word, -1) for word in words], np.int64)
        tokens = self.token[places] if len(self.token) else np.zeros(len(places), np.int64)
        for at in np.flatnonzero(places < 0):
            tokens[at] = WORDS + ending_class(words[at])
        return places, tokens


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """The most frequent words of a table of counts, and the sums of all others by ending.

    The shared words are those above a count that at most ``SHARED_WORDS`` reach.
    """
    least, shared = 1, 0
    for row in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        shared += row["count"]
        if shared > SHARED_WORDS:
            least = row["n"] + 1
            break
    top = counts.where((F.col("n") >= least) | (F.col("word") == END)).select("word", "n").toPandas()
    top["word"] = top["word"].map(bytes)
    top["later"] = top["word"] != END
    top = top.sort_values(["later", "n", "word"], ascending=[True, False, True])
    words = top["word"].tolist()
    own = top["n"].to_numpy(np.int64)
    sums = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()
    endings = np.zeros(RARE_CLASSES)
    endings[sums["ending"]] = sums["n"] + 0.5 * sums["words"]
    np.subtract.at(endings, [ending_class(word) for word in words[:WORDS]], own[:WORDS] + 0.5)
    return Vocabulary(words, own, endings, int(sums["n"].sum()), int(sums["words"].sum()))


ENCODED = (
    "row bigint, part int, tokens binary, others array<binary>, n_tokens bigint, n_known bigint, base_score double, share double"
)


def encoded(docs: DataFrame, learned: Column, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, a number for the row, and its text as two-byte numbers of the network.

    ``part`` is the part of the training documents that a row is in, null for
    the others.  A word that is not shared has its class, turned negative, and
    stands in ``others``.  The counts and scores are those of the shared words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, row = shared.value, TaskContext.get().partitionId() << 33
        kinds = [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.binary()), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        names = ["doc_id", *(field.split()[0] for field in ENCODED.split(", "))]
        for batch in batches:
            found, done, size = [], 0, 0
            for part, raw in zip(batch.column("part").to_pylist(), texts(batch), strict=True):
                words = [*spaced_words(raw), END]
                places, tokens = vocabulary.tokens(words)
                rare = np.flatnonzero(places < 0)
                tokens = tokens.astype(np.int16)
                tokens[rare] = -tokens[rare]
                at = places[places >= 0]
                sums = float(vocabulary.base[at].sum()), float(vocabulary.share[at].sum())
                found.append((row, part, tokens.tobytes(), [words[n] for n in rare], len(words), len(at), *sums))
                row, size = row + 1, size + len(raw)
                if size > BATCH_BYTES or done + len(found) == batch.num_rows:
                    columns = [pa.array(column, kind) for column, kind in zip(zip(*found, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(done, len(found)), *columns], names)
                    found, done, size = [], done + len(found), 0

    part = F.when(learned, F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"))
    return docs.select("doc_id", "text", part.alias("part")).mapInArrow(encode, f"doc_id {kind}, {ENCODED}")


def token_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows whose texts have about as many tokens together, with the tokens."""
    for batch in batches:
        done = 0
        for part in byte_batches((x.as_buffer() for x in batch.column("tokens")), BATCH_BYTES // 2):
            yield batch.slice(done, len(part)), [np.frombuffer(x, np.int16) for x in part]
            done += len(part)


def train(rows: DataFrame, vocabulary: Vocabulary) -> GatedModel:
    """A network trained on every text with a ``part``, from start to end.

    How often it goes over them depends on their number of words alone.
    """
    context = rows.sparkSession.sparkContext
    counts = np.zeros(WORDS + RARE_CLASSES)
    counts[: len(vocabulary.counts[:WORDS])] = vocabulary.counts[:WORDS]
    counts[WORDS:] = np.round(vocabulary.endings)
    model = GatedModel.untrained(counts)
    times = passes(vocabulary.total)
    # A small corpus, which fits into memory, is read as a whole in every turn.
    again = max(0, -(-times // PARTS) - 1)
    for turn in range(PARTS if times else 0):
        shared = context.broadcast(model)

        def learn(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            trainer, n, kept = Trainer(shared.value), 0, []
            for _, read in token_batches(batches):
                own = [np.abs(tokens) for tokens in read]
                trainer.learn(own, 0)
                n += sum(map(len, own))
                kept += [own] if again else []
            for _ in range(again):
                for own in kept:
                    trainer.learn(own, 0)
            if n:
                yield weights_row(n, trainer.model.parameters())

        part = rows.where(F.col("part") == turn if times == 1 else F.col("part").isNotNull()).select("tokens")
        averages = part.mapInArrow(learn, "n bigint, weights binary").repartition(16).mapInArrow(averaged, "n bigint, weights binary")
        found = averages.toArrow()
        if len(found):
            (mean,) = averaged(found.to_batches())
            flat, done = np.frombuffer(mean.column("weights")[0].as_py(), "f4"), 0
            for p in model.parameters():
                p[...] = flat[done : done + p.size].reshape(p.shape)
                done += p.size
        shared.unpersist()
    return model


def passes(words: int) -> int:
    """Times to go over a corpus of so many words."""
    return min(MOST_PASSES, -(-LEARNED_WORDS // words)) if words else 0


def weights_row(n: int, parameters: list[np.ndarray]) -> pa.RecordBatch:
    flat = np.concatenate([p.ravel() for p in parameters]).astype("f4")
    return pa.RecordBatch.from_arrays([pa.array([n]), pa.array([flat.tobytes()], pa.binary())], ["n", "weights"])


def averaged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the mean of all weights, each as often as it has words."""
    total, mean = 0, None
    for batch in batches:
        for n, weights in zip(batch.column("n").to_pylist(), batch.column("weights"), strict=True):
            own = np.frombuffer(weights.as_buffer(), "f4")
            total += n
            mean = own.astype("f8") if mean is None else mean + (own - mean) * (n / total)
    if total:
        yield weights_row(total, [mean])


SCORED = "row bigint, score double, rare array<struct<word:binary,n:int,score:double>>"


def scored(rows: DataFrame, vocabulary: Vocabulary, model: GatedModel) -> DataFrame:
    """For each encoded text, the network's log10 probability of its shared words, and its other words.

    Another word comes with the log probability of its class in the places
    where it occurs; its own share is not known here.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)
    seen = math.log1p(-vocabulary.unseen) if vocabulary.total else 0.0
    rare_type = pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int32()), ("score", pa.float64())]))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, read in token_batches(batches):
            totals, rare = [], []
            found = shared.value.score([np.abs(tokens) for tokens in read], 0)
            for tokens, own, others in zip(read, found, batch.column("others").to_pylist(), strict=True):
                known = tokens >= 0
                sums: dict[bytes, list] = {}
                for word, value in zip(others, own[~known].tolist(), strict=True):
                    entry = sums.setdefault(word, [0, 0.0])
                    entry[0] += 1
                    entry[1] += value + seen
                totals.append((float(own[known].sum(dtype="f8")) + seen * int(known.sum())) / LN10)
                rare.append([{"word": word, "n": n, "score": value / LN10} for word, (n, value) in sums.items()])
            columns = [batch.column("row"), pa.array(totals), pa.array(rare, rare_type)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "score", "rare"])

    return rows.select("row", "tokens", "others").mapInArrow(score, SCORED)


def plus(name: str, more: str) -> Column:
    return (F.col(name) + F.coalesce(F.col(more), F.lit(0))).alias(name)


def score_documents(docs: DataFrame, learned: Column, folder: str) -> DataFrame:
    """Each row's log10 probability under a model of the documents for which ``learned`` is true.

    Returns ``doc_id``, ``n_tokens`` (the words and one end), ``n_known`` (those
    that training saw), ``train_tokens``, ``base_score`` (by frequency alone, a
    half added to every count) and ``score`` (the network's).  A null or empty
    text is an end alone, repeated rows are learned from and scored each time,
    and an empty table gives no rows.  Without training documents no token is
    known and all scores are zero.  ``folder`` is a new folder that all
    executors share.
    """
    spark = docs.sparkSession
    word_counts(docs.where(learned)).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    vocabulary = read_vocabulary(counts)
    encoded(docs, learned, vocabulary).write.option("compression", "zstd").parquet(f"{folder}/encoded")
    rows = spark.read.parquet(f"{folder}/encoded")
    model = train(rows, vocabulary)
    scored(rows, vocabulary, model).write.option("compression", "zstd").parquet(f"{folder}/scored")
    scores = spark.read.parquet(f"{folder}/scored")
    rare = scores.select("row", F.inline("rare")).join(counts.select("word", "ending", F.col("n").alias("c")), "word", "left")
    sizes = F.array(*[F.lit(float(x)) for x in vocabulary.endings])
    share = F.log10((F.col("c") + 0.5) / F.get(sizes, F.col("ending")))
    unseen = F.lit(math.log10(vocabulary.unseen))
    is_known = F.col("c").isNotNull()
    added = rare.groupBy("row").agg(
        F.sum(F.when(is_known, F.col("n")).otherwise(0)).alias("more_known"),
        F.sum(F.col("n") * F.log10((F.coalesce("c", F.lit(0)) + 0.5) / F.lit(vocabulary.base_size))).alias("more_base"),
        F.sum(F.when(is_known, F.col("score") + F.col("n") * share).otherwise(F.col("n") * unseen)).alias("more_score"),
    )
    known = rows.select("row", "doc_id", "n_tokens", "n_known", "base_score", (F.col("share") / LN10).alias("share"))
    return known.join(scores.select("row", "score"), "row").join(added, "row", "left").select(
        "doc_id",
        "n_tokens",
        plus("n_known", "more_known"),
        F.lit(vocabulary.total).cast("bigint").alias("train_tokens"),
        plus("base_score", "more_base"),
        (F.col("score") + F.col("share") + F.coalesce("more_score", F.lit(0))).alias("score"),
    )


def document_likelihood_job(spark: SparkSession, tables_dir: str, held_out_fold: int = 1) -> DataFrame:
    """How likely each document is, given those outside the fold kept back."""
    docs = read_table(spark, tables_dir, "documents")
    found = score_documents(docs, fold_of() != held_out_fold, new_run_dir(spark, "language_model"))
    return found.withColumn("held_out", fold_of() == held_out_fold)
