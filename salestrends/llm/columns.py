"""Carrying a table's other columns past an operator that adds columns of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, used: list[str]) -> DataFrame:
    """``docs`` with all columns but the ``used`` ones in a single one, where no name can clash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, (F.struct(*others) if others else F.lit(0)).alias("others"))


def put_back(rows: DataFrame, columns: list[str], used: list[str]) -> DataFrame:
    """The rows with the original ``columns`` alone, in their order."""
    return rows.select(*[c if c in used else F.col(f"others.`{c}`") for c in columns])
