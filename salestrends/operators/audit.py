"""Audit of the warehouse against the schema's constraints.

Every rule is a set-based check over whole tables: null tests are filters,
uniqueness is a grouped count joined back to the offending rows, foreign
keys are anti-joins (nulls never violate), and the e-mail rule is a regex.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestrends.functions.text import TABLE_EMAIL_RULE

# (table, id column) of each table with a single-column key.
KEYED = {
    "countries": "country_id",
    "artists": "artist_id",
    "genres": "genre_id",
    "releases": "release_id",
    "sale": "sale_id",
    "subscribers": "subscriber_id",
}
# Bridge tables and their two key columns.
BRIDGES = {"release_genres": ("release_id", "genre_id"), "subscriber_genres": ("subscriber_id", "genre_id")}
# Further NOT NULL columns.
REQUIRED = {
    "countries": ["country_name"],
    "artists": ["artist_name"],
    "genres": ["genre_name"],
    "releases": ["release_name", "release_date"],
    "sale": ["sale_price", "sale_date"],
    "subscribers": ["subscriber_email"],
}
# Further UNIQUE columns (case-sensitive).
UNIQUE = {"countries": ["country_name"], "genres": ["genre_name"], "subscribers": ["subscriber_email"]}
# Foreign keys: (table, column) -> (referenced table, referenced column).
FOREIGN = {
    ("releases", "artist_id"): ("artists", "artist_id"),
    ("sale", "country_id"): ("countries", "country_id"),
    ("sale", "release_id"): ("releases", "release_id"),
    ("release_genres", "release_id"): ("releases", "release_id"),
    ("release_genres", "genre_id"): ("genres", "genre_id"),
    ("subscriber_genres", "subscriber_id"): ("subscribers", "subscriber_id"),
    ("subscriber_genres", "genre_id"): ("genres", "genre_id"),
}
VALID_TYPE_IDS = (1, 2)


def row_key(table: str) -> Column:
    if table in BRIDGES:
        a, b = BRIDGES[table]
        return F.concat_ws(",", F.col(a).cast("string"), F.col(b).cast("string"))
    return F.col(KEYED[table]).cast("string")


def _violations(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
        row_key(table).alias("row_key"),
    )


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, rule, column_name, row_key)`` for every offending row."""
    parts: list[DataFrame] = []
    for table, key in KEYED.items():
        df = tables[table]
        for col in [key, *REQUIRED.get(table, [])]:
            parts.append(_violations(df.where(F.col(col).isNull()), table, "not_null", col))
        for col in [key, *UNIQUE.get(table, [])]:
            dupes = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
            parts.append(_violations(df.join(dupes.select(col), col, "left_semi"), table, "unique", col))
    for table, (a, b) in BRIDGES.items():
        df = tables[table]
        for col in (a, b):
            parts.append(_violations(df.where(F.col(col).isNull()), table, "not_null", col))
        dupes = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).groupBy(a, b).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        parts.append(_violations(df.join(dupes.select(a, b), [a, b], "left_semi"), table, "unique", f"{a},{b}"))
    for (table, col), (ref, ref_col) in FOREIGN.items():
        df = tables[table].where(F.col(col).isNotNull())
        refs = tables[ref].select(F.col(ref_col).alias(col)).where(F.col(col).isNotNull())
        parts.append(_violations(df.join(refs, col, "left_anti"), table, "foreign_key", col))
    releases = tables["releases"]
    bad_type = releases.where(F.col("type_id").isNotNull() & ~F.col("type_id").isin(*VALID_TYPE_IDS))
    parts.append(_violations(bad_type, "releases", "foreign_key", "type_id"))
    subscribers = tables["subscribers"]
    bad_email = subscribers.where(F.col("subscriber_email").isNotNull() & ~F.col("subscriber_email").rlike(TABLE_EMAIL_RULE))
    parts.append(_violations(bad_email, "subscribers", "check", "subscriber_email"))
    return reduce(DataFrame.unionByName, parts)
