"""Documents with labels to learn from, and the ones kept back."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
# Words whose numbers a worker remembers before it starts afresh.
REMEMBERED = 500_000


def fold_of(doc_id: str = "doc_id") -> Column:
    """A fold from 0 to 4 by the checksum of the id's text; a null id is in fold 0."""
    return F.pmod(F.coalesce(F.crc32(F.col(doc_id).cast("string")), F.lit(0)), F.lit(FOLDS))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, held_out_fold: int = 0) -> DataFrame:
    """At most ``rows`` documents with their ``label``, none from the fold kept back.

    The labels are drawn by a hash of the id and are few enough to broadcast,
    so the documents are only scanned.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (fold_of() != held_out_fold))
    chosen = known.select(F.col("doc_id").alias("labelled_id"), F.col(label).alias("label"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows))
    matched = docs.drop("label").join(chosen, F.col("doc_id") == F.col("labelled_id")).drop("labelled_id")
    return matched.limit(rows)


class WordNumbers(dict):
    """Remembers the number that a function gives each word."""

    def __init__(self, number: Callable[[bytes], int]):
        super().__init__()
        self.number = number

    def __missing__(self, word: bytes) -> int:
        found = self[word] = self.number(word)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibration(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that make margins log odds of label 1 (logistic regression by Newton steps)."""
    x = np.column_stack([margins, np.ones(len(margins))])
    w = np.zeros(2)
    for _ in range(steps):
        p = sigmoid(x @ w)
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w += np.linalg.solve(curvature, x.T @ (labels - p) - 1e-3 * w)
    return float(w[0]), float(w[1])
