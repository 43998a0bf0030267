"""Tables in hash buckets, changed by rewriting only the buckets that hold a change.

A version of a table is a list of where each bucket's rows lie.  A change
writes the new rows of its buckets beside the old ones and then one new list;
readers see all of the change or none, and earlier versions stay readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


class BucketedTable:
    """The table stored at ``path``, its rows dealt into buckets by ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path, key

    def _list_dir(self, version: int) -> str:
        return f"{self.path}/versions/v{version:06d}"

    def _write(self, rows: DataFrame) -> str:
        """Store rows under a name of their own, so that a failed attempt is never read."""
        name = uuid.uuid4().hex
        kept = rows.withColumn("bucket", bucket_of(self.key))
        kept.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.path}/rows/{name}")
        return name

    def _write_list(self, places: dict[int, str], version: int) -> None:
        rows = self.spark.createDataFrame(sorted(places.items()), "bucket int, written string")
        rows.coalesce(1).write.mode("errorifexists").parquet(self._list_dir(version))

    def places(self, version: int) -> dict[int, str]:
        """Where each bucket of a version was written: one entry for each bucket."""
        return {r.bucket: r.written for r in self.spark.read.parquet(self._list_dir(version)).collect()}

    def create(self, rows: DataFrame) -> None:
        """Store ``rows`` as version 0."""
        self._write_list(dict.fromkeys(range(BUCKETS), self._write(rows)), 0)

    def read(self, version: int, like: DataFrame, buckets: list[int] | None = None) -> DataFrame:
        """The rows of a version, with the columns of ``like``; of some ``buckets`` only, if given."""
        by_write: dict[str, list[int]] = {}
        for bucket, written in self.places(version).items():
            if buckets is None or bucket in buckets:
                by_write.setdefault(written, []).append(bucket)
        schema = like.limit(0).withColumn("bucket", F.lit(0)).schema
        found = like.limit(0)
        for written, own in by_write.items():
            rows = self.spark.read.schema(schema).parquet(f"{self.path}/rows/{written}")
            found = found.unionByName(rows.where(F.col("bucket").isin(own)).drop("bucket"))
        return found

    def change(self, version: int, like: DataFrame, keys: DataFrame, changed: Callable[[DataFrame], DataFrame]) -> int:
        """Write the version after ``version``, in which ``changed`` has been applied to the buckets of ``keys``.

        ``changed`` may touch no rows but those of the given keys.
        """
        buckets = [r.bucket for r in keys.select(bucket_of(self.key).alias("bucket")).distinct().collect()]
        places = self.places(version)
        if buckets:
            places |= dict.fromkeys(buckets, self._write(changed(self.read(version, like, buckets))))
        self._write_list(places, version + 1)
        return version + 1
