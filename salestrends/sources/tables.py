"""Reading the warehouse and raw-input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Raw inputs and warehouse tables as landed in a table folder.
RAW_TABLES = ("feed_snapshots", "release_pages", "places", "subscription_requests")
WAREHOUSE_TABLES = (
    "countries",
    "genres",
    "artists",
    "releases",
    "release_genres",
    "sale",
    "subscribers",
    "subscriber_genres",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, dir).sale`` reads ``sale.parquet`` once."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self._spark = spark
        self._dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self._spark, self._dir, name)
        return self._cache[name]


def read_if_written(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``; None if nothing has been written there.

    Any other fault, such as a folder that may not be read, is raised.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table of the folder as a stream of Parquet files.

    A table stored as a directory (``<dir>/<name>/``) streams its files as
    they arrive; a table stored as the single file ``<name>.parquet`` is read
    through a file-name filter on the folder.  Paths go through Spark's file
    system layer, so any storage Spark can read works.
    """
    base = tables_dir.rstrip("/")
    try:
        schema = spark.read.parquet(f"{base}/{name}").schema
        as_folder = True
    except AnalysisException:
        schema = read_table(spark, base, name).schema
        as_folder = False
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if as_folder:
        return reader.parquet(f"{base}/{name}")
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
