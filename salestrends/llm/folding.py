"""One value from all rows of a table, with little for the driver to hold."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

# Tasks that join what the tasks over the rows have found.
JOINERS = 16


def fold(rows: DataFrame, found: Callable[[pa.RecordBatch], Any], joined: Callable[[Any, Any], Any]) -> Any:
    """``found`` of every batch, joined two at a time; None if there is no row.

    Each task passes on one value, ``JOINERS`` tasks join those, and only
    theirs reach the driver.
    """

    def join_all(values: Iterable) -> list:
        total = None
        for value in values:
            total = value if total is None else joined(total, value)
        return [] if total is None else [total]

    def packed(values: list) -> Iterator[pa.RecordBatch]:
        for value in values:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(value)], pa.binary())], ["value"])

    def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator:
        return (pickle.loads(x.as_py()) for batch in batches for x in batch.column("value"))

    parts = rows.mapInArrow(lambda batches: packed(join_all(found(b) for b in batches if b.num_rows)), "value binary")
    few = parts.repartition(JOINERS).mapInArrow(lambda batches: packed(join_all(unpacked(batches))), "value binary")
    return next(iter(join_all(unpacked(few.toArrow().to_batches()))), None)
