"""Versioned table snapshots: each change writes a new version folder.

A job reads version ``n`` and writes version ``n + 1`` next to it, never
over the files it is reading; the newest complete version is the current
state.  A version is complete once its ``_SUCCESS`` markers exist, which
Spark writes last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def version_dir(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:06d}"


def write_version(tables: dict[str, DataFrame], root: str, version: int) -> str:
    target = version_dir(root, version)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{target}/{name}")
    return target


def read_version(spark: SparkSession, root: str, version: int, name: str) -> DataFrame:
    return spark.read.parquet(f"{version_dir(root, version)}/{name}")
