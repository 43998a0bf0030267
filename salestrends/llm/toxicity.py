"""Toxicity of whole texts by a convolutional classifier.

Words and their beginnings are hashed to embeddings, so that inflected forms
share one; filters of several widths run over them, and each filter keeps its
highest response anywhere in the text.  A logistic layer
turns these into a score.  All is trained here in numpy, on a bounded sample
of labelled documents.  Thresholds for a verdict are set language by language.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestrends.llm.labelled import WordNumbers, calibration, fold_of, labelled_sample, sigmoid
from salestrends.llm.words import plain_words, texts
from salestrends.sources.tables import read_table

# Rows of embeddings for whole words, and as many again for their first bytes.
BUCKETS = 1 << 16
BEGINNING = 4
DEPTH = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
# Labelled documents that the classifier is fitted on.
FIT_ROWS = 12_000
# Words that run through the filters at once; longer texts are cut with an overlap.
PIECE_WORDS = 1 << 15
GAP = max(WIDTHS) - 1


def word_number(word: bytes) -> int:
    """The embedding rows of a word and of its beginning, as two 32-bit halves."""
    return zlib.crc32(word) % BUCKETS | (BUCKETS + zlib.crc32(word[:BEGINNING]) % BUCKETS) << 32


@dataclass
class Network:
    """Embeddings (the last row is the gap between texts), filters by width, and the output layer."""

    words: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    offset: float

    def parameters(self) -> list[np.ndarray]:
        return [self.words, *self.filters, self.bias, self.out]


def new_network(rng: np.random.Generator, leaning: np.ndarray) -> Network:
    """Random but for the first embedding column, each word's leaning towards label 1."""
    words = rng.normal(0, 0.1, (2 * BUCKETS + 1, DEPTH)).astype("f4")
    words[:-1, 0] = leaning
    words[-1] = 0
    filters = [rng.normal(0, 0.3, (width * DEPTH, FILTERS)).astype("f4") for width in WIDTHS]
    for own in filters:
        own[::DEPTH] = np.abs(own[::DEPTH])
    n = FILTERS * len(WIDTHS)
    return Network(words, filters, np.zeros(n, "f4"), np.full(n, 0.1, "f4"), 0.0)


def join_texts(numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Texts in one array with gaps after each, so that no filter sees two; and where each begins."""
    gap = np.full(GAP + 1, 2 * BUCKETS | 2 * BUCKETS << 32)
    starts = np.cumsum([0, *(len(x) + GAP + 1 for x in numbers[:-1])])
    return np.concatenate([part for x in numbers for part in (x, gap)]).view(np.int32).reshape(-1, 2), starts


def embed(net: Network, joined: np.ndarray) -> np.ndarray:
    return net.words[joined[:, 0]] + net.words[joined[:, 1]]


def windows(embedded: np.ndarray, width: int) -> np.ndarray:
    """The embeddings of every ``width`` words in a row, side by side."""
    n = len(embedded) - GAP
    return np.lib.stride_tricks.as_strided(embedded, (n, width * DEPTH), embedded.strides)


def strongest(net: Network, numbers: list[np.ndarray]) -> np.ndarray:
    """Each filter's highest response in each text."""
    joined, starts = join_texts(numbers)
    embedded = embed(net, joined)
    return np.hstack([np.maximum.reduceat(windows(embedded, w) @ f, starts) for w, f in zip(WIDTHS, net.filters, strict=True)])


def margins(net: Network, numbers: list[np.ndarray]) -> np.ndarray:
    return np.maximum(strongest(net, numbers) + net.bias, 0) @ net.out + net.offset


def word_leaning(numbers: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Log ratio of the share of documents of either label that use each word."""
    used = np.ones((2, 2 * BUCKETS))
    for text, label in zip(numbers, labels, strict=True):
        used[int(label), np.unique(text.view(np.int32))] += 1
    n = [np.sum(labels == 0) + 2, np.sum(labels == 1) + 2]
    return np.log(used[1] / n[1]) - np.log(used[0] / n[0])


def train(numbers: list[np.ndarray], labels: np.ndarray, steps: int = 1000, batch: int = 64, rate: float = 0.01) -> Network:
    """Fit a network by gradient steps (Adam); gradients reach only the windows that won."""
    rng = np.random.default_rng(5)
    net = new_network(rng, word_leaning(numbers, labels))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-3), 0.5 / max(1 - labels.mean(), 1e-3))
    step = 0
    while step < steps:
        order = rng.permutation(len(numbers))
        for begin in range(0, len(order), batch):
            chosen = order[begin : begin + batch]
            joined, starts = join_texts([numbers[i] for i in chosen])
            embedded = embed(net, joined)
            ends = np.append(starts[1:], len(joined) - GAP)
            best, seen = [], []
            for width, own in zip(WIDTHS, net.filters, strict=True):
                response = windows(embedded, width) @ own
                best.append(np.stack([s + response[s:e].argmax(axis=0) for s, e in zip(starts, ends, strict=True)]))
                seen.append(np.take_along_axis(response, best[-1], axis=0))
            before = np.hstack(seen) + net.bias
            hidden = np.maximum(before, 0)
            error = (sigmoid(hidden @ net.out + net.offset) - labels[chosen]) * weight[chosen] / len(chosen)
            back = (error[:, None] * net.out * (before > 0)).astype("f4")
            gradients = [np.zeros_like(net.words)]
            for n, (width, own) in enumerate(zip(WIDTHS, net.filters, strict=True)):
                part = back[:, n * FILTERS : (n + 1) * FILTERS]
                inputs = windows(embedded, width)[best[n]]
                gradients.append(np.einsum("bfd,bf->df", inputs, part))
                to_words = (part[:, :, None] * own.T).reshape(-1, width, DEPTH)
                places = best[n].reshape(-1, 1) + np.arange(width)
                for half in range(2):
                    np.add.at(gradients[0], joined[places, half], to_words)
            gradients[0][-1] = 0
            gradients += [back.sum(axis=0), hidden.T @ error]
            step += 1
            touched = np.unique(np.concatenate([joined[b.ravel() + i] for b, w in zip(best, WIDTHS, strict=True) for i in range(w)]))
            for n, (p, g, (m, v)) in enumerate(zip(net.parameters(), gradients, moments, strict=True)):
                rows = touched if n == 0 else slice(None)
                m[rows] = 0.9 * m[rows] + 0.1 * g[rows]
                v[rows] = 0.999 * v[rows] + 0.001 * g[rows] ** 2
                p[rows] -= rate * (m[rows] / (1 - 0.9**step)) / (np.sqrt(v[rows] / (1 - 0.999**step)) + 1e-6)
            net.words[-1] = 0
            net.offset -= rate * float(error.sum())
    return net


@dataclass
class ToxicityModel:
    """A trained network, its calibration to a probability, and thresholds by language."""

    net: Network
    slope: float
    offset: float
    thresholds: dict[str | None, float]

    def scores(self, raw_texts: Iterable[bytes], numbers: WordNumbers) -> np.ndarray:
        """The probability that each text is toxic; long texts go through the filters in pieces."""
        found, pieces, owners, words = [], [], [], 0
        for n, raw in enumerate(raw_texts):
            text = numbers.of(plain_words(raw))
            for start in range(0, max(len(text), 1), PIECE_WORDS):
                pieces.append(text[start : start + PIECE_WORDS + GAP])
                owners.append(n)
                words += len(pieces[-1])
                if words >= PIECE_WORDS:
                    found.append(strongest(self.net, pieces))
                    pieces, words = [], 0
        if pieces:
            found.append(strongest(self.net, pieces))
        if not found:
            return np.empty(0)
        best = np.maximum.reduceat(np.vstack(found), np.flatnonzero(np.diff(owners, prepend=-1)))
        margin = np.maximum(best + self.net.bias, 0) @ self.net.out + self.net.offset
        return sigmoid(self.slope * margin + self.offset).astype(float)


def best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The score from which on a verdict of 1 has the highest F1; the middle of the gap below it."""
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(labels[order])
    f1 = 2 * right / (np.arange(1, len(order) + 1) + labels.sum())
    last = int(f1.argmax())
    below = scores[order[last + 1]] if last + 1 < len(order) else 0.0
    return float((scores[order[last]] + below) / 2)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """Train on at most ``rows`` labelled documents (``labels.toxic``), outside the fold kept back.

    A sixth of them calibrates the score and the thresholds.  A language with
    fewer than 10 examples of either label there has a threshold of 0.5.
    Without examples of both labels every text scores the share of label 1.
    """
    sample = labelled_sample(docs.select("doc_id", "text", "lang"), labels, "toxic", rows).toPandas()
    numbers = WordNumbers(word_number)
    known = [numbers.of(plain_words((text or "").encode())) for text in sample["text"]]
    marks = sample["label"].to_numpy(float)
    fitted = np.arange(len(marks)) % 6 != 0
    if len(set(marks[fitted])) < 2 or len(set(marks[~fitted])) < 2:
        rng = np.random.default_rng(5)
        share = (marks.sum() + 0.5) / (len(marks) + 1)
        return ToxicityModel(new_network(rng, np.zeros(2 * BUCKETS)), 0.0, float(np.log(share / (1 - share))), {})
    net = train([x for x, f in zip(known, fitted, strict=True) if f], marks[fitted])
    model = ToxicityModel(net, 1.0, 0.0, {})
    kept = sample[~fitted]
    margin = np.log((p := model.scores((t.encode() for t in kept["text"].fillna("")), numbers)) + 1e-12) - np.log1p(1e-12 - p)
    model.slope, model.offset = calibration(margin, marks[~fitted])
    scores = sigmoid(model.slope * margin + model.offset)
    for lang in kept["lang"].dropna().unique():
        own = (kept["lang"] == lang).to_numpy()
        if min(marks[~fitted][own].sum(), (1 - marks[~fitted][own]).sum()) >= 10:
            model.thresholds[lang] = best_threshold(scores[own], marks[~fitted][own])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All rows of ``docs`` with ``toxicity`` (0 to 1) and the verdict ``is_toxic``, which replace such columns.

    The score depends on the text alone; the verdict compares it with the
    threshold of the row's ``lang``.  Null and empty texts are scored as texts
    without words.
    """
    source = docs.drop("toxicity", "is_toxic")
    names = source.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers(word_number)
        for batch in batches:
            scores = shared.value.scores(texts(batch), numbers)
            limits = [shared.value.thresholds.get(lang, 0.5) for lang in batch.column("lang").to_pylist()]
            added = [pa.array(scores, pa.float64()), pa.array(scores >= limits, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *added], [*names, "toxicity", "is_toxic"])

    added = {"toxicity": F.lit(None).cast("double"), "is_toxic": F.lit(None).cast("boolean")}
    return source.mapInArrow(score, source.withColumns(added).schema)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of each document, learned from the labels outside the fold kept back."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id",
        (fold_of() == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "is_toxic",
    )
