"""Whitening of vectors: directions of largest variance, each scaled to variance 1.

Rows are centred and reduced to one triangular matrix by QR, block by block;
its singular values and right vectors are those of all rows.  The covariance
matrix itself, whose condition is the square of theirs, is never formed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestrends.llm.bidiagonal import largest_directions
from salestrends.llm.folding import fold
from salestrends.session import new_run_dir
from salestrends.sources.tables import read_table

COMPONENTS = 16
# Variance, as a share of the largest, below which a direction holds nothing but rounding.
NO_VARIANCE = 1e-24


@dataclass
class Whitening:
    """Mean and directions of a list of integer vectors."""

    n: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Integer rows less the mean, without rounding the large whole part."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        return (rows - whole).astype("f8") - np.array([s % self.n / self.n for s in self.sums])

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.directions / np.sqrt(self.variances)

    def deviations(self, rows: np.ndarray) -> list[Decimal]:
        """The squared distance of each row from the mean, times the square of ``n``, exactly."""
        away = rows.astype(object) * self.n - np.array(self.sums, object)
        return [Decimal(int(x)) for x in (away * away).sum(axis=1)]


def matrix(column: pa.Array) -> np.ndarray:
    """A batch's vectors, all of one length, as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def triangle(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows, mode="r")


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The ``components`` directions of largest variance of the column ``x`` of integer vectors.

    Vectors must be of one length and without nulls.  Directions without
    variance are left out, so there may be fewer; None without vectors.
    """
    start = fold(
        vectors.select("x"),
        lambda batch: (batch.num_rows, matrix(batch.column("x")).sum(axis=0, dtype=object)),
        lambda a, b: (a[0] + b[0], a[1] + b[1]),
    )
    if start is None:
        return None
    n, sums = start[0], [int(s) for s in start[1]]
    fitted = Whitening(n, sums, np.empty(0), np.empty((len(sums), 0)), 0.0)
    reduced = fold(
        vectors.select("x"),
        lambda batch: triangle(fitted.centred(matrix(batch.column("x")))),
        lambda a, b: triangle(np.vstack([a, b])),
    )
    square = np.vstack([reduced, np.zeros((len(sums) - len(reduced), len(sums)))])
    values, directions = largest_directions(square, components)
    kept = values > NO_VARIANCE * values.max(initial=0)
    fitted.total_variance = float((square**2).sum() / n)
    fitted.variances, fitted.directions = values[kept] / n, directions[:, kept]
    if kept.any():
        fitted.identity_error = identity_error(vectors, fitted)
    return fitted


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, measured on all of them."""

    def moments(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        own = fitted.whitened(matrix(batch.column("x")))
        return own.sum(axis=0), own.T @ own

    sums, products = fold(vectors.select("x"), moments, lambda a, b: (a[0] + b[0], a[1] + b[1]))
    mean = sums / fitted.n
    return float(np.abs(products / fitted.n - np.outer(mean, mean) - np.eye(len(mean))).max())


def whiten(rows: DataFrame, fitted: Whitening) -> DataFrame:
    """``vec_id`` with ``whitened`` (a value for each direction) and ``deviation``, for the rows' ``x``."""
    kind = rows.schema["vec_id"].dataType.simpleString()

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"))
            columns = [pa.array(list(fitted.whitened(x)), pa.list_(pa.float64())), pa.array(fitted.deviations(x), pa.decimal128(38, 0))]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), *columns], ["vec_id", "whitened", "deviation"])

    return rows.select("vec_id", "x").mapInArrow(project, f"vec_id {kind}, whitened array<double>, deviation decimal(38,0)")


def whole_numbers(vector: Column, steps: int, offset: int) -> Column:
    """Each entry in ``steps`` a unit, rounded down, plus ``offset``; null if an entry is null or has no such number."""

    def fits(x: Column) -> Column:
        # Comparisons with a null entry are null, and NaN is larger than any number.
        return F.coalesce(F.abs(x.cast("double") * steps) < float(1 << 62), F.lit(False))

    return F.when(F.forall(vector, fits), F.transform(vector, lambda x: F.floor(x.cast("double") * steps) + offset))


def of_one_length(vectors: DataFrame) -> DataFrame:
    """The vectors of the most frequent length (the longest of equally frequent ones); empty ones never count."""
    sizes = vectors.groupBy(F.size("x").alias("size")).count().where(F.col("size") > 0)
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return vectors.where(F.size("x") == (common["size"] if common else -1))


def whiten_vectors_job(spark: SparkSession, tables_dir: str, steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Every embedding's share in the directions of largest variance.

    Embeddings are counted in 1/64 of a unit.  The directions are those of all
    distinct vectors, so that a vector with many copies weighs no more than
    another.  A row without a vector, with a null, infinite or NaN entry, or
    with fewer or more entries than most has no result; repeated rows have one
    each, and an empty table gives none.  A ``deviation`` too large for its
    column is null.
    """
    found = read_table(spark, tables_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding"), steps, offset).alias("x"))
    rows = of_one_length(found.where(F.col("x").isNotNull()))
    folder = new_run_dir(spark, "whitening")
    rows.select("x").distinct().write.parquet(f"{folder}/distinct")
    fitted = fit_whitening(spark.read.schema("x array<bigint>").parquet(f"{folder}/distinct"))
    if fitted is None:
        fitted = Whitening(0, [], np.empty(0), np.empty((0, 0)), 1.0)
    shares = F.array(*[F.lit(float(x / fitted.total_variance)) for x in fitted.variances]).cast("array<double>")
    return (
        whiten(rows, fitted)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).cast("int").alias("component"),
            F.lit(fitted.n).cast("bigint").alias("n"),
            F.expr("try_cast(deviation AS bigint)").alias("deviation"),
            "whitened",
            F.get(shares, F.col("place")).alias("explained"),
            F.lit(fitted.identity_error).alias("identity_error"),
        )
    )
