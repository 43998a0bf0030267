"""Quality of whole texts by a support vector machine on naive Bayes features.

Two readings of a text give the features: its words, and runs of two and three
word shapes (letter case, digits, punctuation, or the word before once more).
Each is an indicator: in the text or not.  An indicator counts as much as the
log ratio of its frequency in good and poor documents, and a linear model with
hinge loss is fitted to these by dual coordinate descent.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestrends.llm.labelled import WordNumbers, calibration, fold_of, labelled_sample, sigmoid
from salestrends.llm.words import texts
from salestrends.sources.tables import read_table

FEATURES = 1 << 18
# Labelled documents that the classifier is fitted on.
FIT_ROWS = 20_000
# Words whose features are gathered at once, to bound the memory of a long text.
PIECE_WORDS = 1 << 16
AGAIN = 1

SHAPES = ((regex.compile(r"\p{Lu}+"), "A"), (regex.compile(r"[^\P{L}A]+"), "a"), (regex.compile(r"\p{N}+"), "0"))
PUNCTUATION = regex.compile(r"([^\w\s])\1+")


def word_number(word: bytes) -> int:
    """The feature of a word, and its shape's number in the upper half."""
    text = word.decode("utf-8", "replace")
    shape = PUNCTUATION.sub(r"\1\1", text)
    for pattern, mark in SHAPES:
        shape = pattern.sub(mark, shape)
    return zlib.crc32(text.lower().encode()) % FEATURES | (2 + zlib.crc32(shape.encode()) % 0x7FFFFFF0) << 32


def features(raw: bytes, numbers: WordNumbers) -> np.ndarray:
    """The numbers of a text's indicators, each once, ascending."""
    words, found = raw.split(), []
    for start in range(0, len(words), PIECE_WORDS):
        # Two words of overlap, so that no run of three is lost.
        number = numbers.of(words[max(start - 2, 0) : start + PIECE_WORDS])
        shape = number >> 32
        shape[1:][number[1:] == number[:-1]] = AGAIN
        pairs = shape[:-1] * 1_000_003 + shape[1:]
        triples = pairs[:-1] * 998_244_353 + shape[2:]
        runs = np.concatenate([pairs, triples])
        found.append(np.unique(np.concatenate([number & (FEATURES - 1), (runs ^ runs >> 29) % FEATURES])))
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)


def log_count_ratios(indicators: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """How much more of the good documents' indicators each feature makes up than of the others'."""
    counts = np.ones((2, FEATURES))
    for own, label in zip(indicators, good, strict=True):
        counts[int(label), own] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_hinge(
    indicators: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float = 0.1, epochs: int = 12
) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine, one dual variable at a time."""
    sign = np.where(good > 0, 1.0, -1.0)
    length = np.array([ratios[own] @ ratios[own] + 1 for own in indicators])
    dual, weights, offset = np.zeros(len(good)), np.zeros(FEATURES), 0.0
    rng = np.random.default_rng(7)
    for _ in range(epochs):
        for i in rng.permutation(len(good)):
            own = indicators[i]
            slope = sign[i] * (weights[own] @ ratios[own] + offset) - 1
            moved = min(max(dual[i] - slope / length[i], 0.0), cost)
            if moved != dual[i]:
                step = (moved - dual[i]) * sign[i]
                weights[own] += step * ratios[own]
                offset += step
                dual[i] = moved
    return weights * ratios, offset


@dataclass
class QualityModel:
    """Weights of the indicators, and the calibration of their sum to a probability."""

    weights: np.ndarray
    offset: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, own: np.ndarray) -> float:
        return float(self.weights[own].sum() + self.offset)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> QualityModel:
    """Fit on at most ``rows`` labelled documents (``labels.quality``), outside the fold kept back.

    A sixth of them calibrates the score.  Without examples of both labels
    every text scores the share of label 1.
    """
    sample = labelled_sample(docs.select("doc_id", "text"), labels, "quality", rows).toPandas()
    numbers = WordNumbers(word_number)
    known = [features((text or "").encode(), numbers) for text in sample["text"]]
    good = sample["label"].to_numpy(float)
    fitted = np.arange(len(good)) % 6 != 0
    if len(set(good[fitted])) < 2 or len(set(good[~fitted])) < 2:
        share = (good.sum() + 0.5) / (len(good) + 1)
        return QualityModel(np.zeros(FEATURES, "f4"), 0.0, 0.0, float(np.log(share / (1 - share))))
    learned = [own for own, f in zip(known, fitted, strict=True) if f]
    weights, offset = fit_hinge(learned, good[fitted], log_count_ratios(learned, good[fitted]))
    model = QualityModel(weights.astype("f4"), offset)
    margins = np.array([model.margin(own) for own, f in zip(known, fitted, strict=True) if not f])
    model.slope, model.shift = calibration(margins, good[~fitted])
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All rows of ``docs`` with ``quality_score`` (0 to 1), which replaces such a column.

    The score depends on the text alone; null and empty texts have no
    indicators and score what the model's offset gives.
    """
    source = docs.drop("quality_score")
    names = source.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, model = WordNumbers(word_number), shared.value
        for batch in batches:
            margins = np.array([model.margin(features(raw, numbers)) for raw in texts(batch)])
            scores = pa.array(sigmoid(model.slope * margins + model.shift), pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), scores], [*names, "quality_score"])

    return source.mapInArrow(score, source.withColumn("quality_score", F.lit(None).cast("double")).schema)


def quality_job(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality of each document, learned from the labels outside the fold kept back."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        (fold_of() == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= threshold).cast("int").alias("predicted"),
    )
