"""Loading clean sales: upserts and appended facts against a pandas replay."""

from __future__ import annotations

import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from salestrends.plans import feed, warehouse
from salestrends.sources.tables import Tables
from tests.conftest import tables_dir


def title(tag: str) -> str:
    def cap(run: str) -> str:
        head = run[0].upper()
        return head[0] + head[1:].lower() + run[1:].lower()

    return "".join(cap(m) if m[0].isalpha() else m for m in re.findall(r"[^\W\d_]+|[\W\d_]+", tag))


def test_warehouse_tables_round_trip(spark):
    folder = tables_dir("odd")
    counts = {r.table_name: r.row_count for r in warehouse.warehouse_tables_job(spark, folder).collect()}
    t = Tables(spark, folder)
    assert counts["type"] == 2
    assert counts["sale"] == t.sale.count()
    assert counts["release_genre"] == t.release_genres.count()
    assert counts["subscriber"] == t.subscribers.count()


def test_constraint_violations(spark):
    folder = tables_dir("odd")
    got = warehouse.constraint_violations_job(spark, folder)
    rg = pd.read_parquet(f"{folder}/release_genres.parquet")
    dupes = rg[rg.duplicated(["release_id", "genre_id"], keep=False)]
    unique_rows = got.where((F.col("table_name") == "release_genres") & (F.col("rule") == "unique")).count()
    assert unique_rows == len(dupes)
    sale = pd.read_parquet(f"{folder}/sale.parquet")
    releases = pd.read_parquet(f"{folder}/releases.parquet")
    orphans = sale[sale.release_id.notna() & ~sale.release_id.isin(releases.release_id)]
    fk = got.where((F.col("table_name") == "sale") & (F.col("column_name") == "release_id") & (F.col("rule") == "foreign_key"))
    assert fk.count() == len(orphans)
