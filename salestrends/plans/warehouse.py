"""Warehouse set-up and audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestrends.operators.audit import BRIDGES, KEYED, constraint_violations
from salestrends.schemas import WAREHOUSE
from salestrends.session import new_run_dir, use_utc
from salestrends.sources.tables import Tables
from salestrends.sources.warehouse import from_landed

TABLE_ORDER = ("country", "artist", "genre", "type", "release", "release_genre", "sale", "subscriber", "subscriber_genre")


def create_warehouse(spark: SparkSession, landed_dir: str, root: str) -> dict[str, str]:
    """Write the nine warehouse tables under ``root`` with declared schemas.

    Rows are copied, never filtered; ``type`` is seeded with album and
    track; ``sale`` is partitioned by UTC sale day.
    """
    paths = {}
    for table in TABLE_ORDER:
        df = from_landed(spark, landed_dir, table)
        path = f"{root}/{table}"
        if table == "sale":
            df.withColumn("sale_day", F.to_date("sale_date")).write.mode("overwrite").partitionBy("sale_day").parquet(path)
        else:
            df.write.mode("overwrite").parquet(path)
        paths[table] = path
    return paths


def read_warehouse_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    schema = WAREHOUSE[table]
    df = spark.read.parquet(f"{root}/{table}")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def warehouse_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    root = f"{new_run_dir(spark, 'warehouse_tables')}/warehouse"
    create_warehouse(spark, tables_dir, root)
    counts = [
        read_warehouse_table(spark, root, table).groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count"
        )
        for table in TABLE_ORDER
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def constraint_violations_job(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Offending rows with the rule they break, written to ``rejects_dir`` as a table of rejects and read back."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    found = constraint_violations({name: getattr(t, name) for name in [*KEYED, *BRIDGES]})
    path = rejects_dir or f"{new_run_dir(spark, 'constraint_violations')}/rejects"
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)
