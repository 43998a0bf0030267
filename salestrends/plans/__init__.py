"""Whole jobs.  Each ``*_job(spark, tables_dir, ...)`` reads the tables it
needs from a folder of Parquet files and returns a DataFrame.

Some jobs also have a plain-SQL statement of what they compute, kept in
``sql/<job>.sql`` (DuckDB dialect, over views named like the tables); the
test-suite compares the Spark result against it.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def sql_statement(name: str) -> str:
    """The SQL statement of what job ``name`` computes."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def sql_statement_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
