"""Batch and streaming readers for plain Parquet tables with declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.schemas import COLUMNS, ddl

# By default a file stream ignores files over a week older than its newest file, e.g. backfills with preserved mtimes.
_MAX_FILE_AGE = "1000000d"


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` using the schema of ``table``."""
    return spark.read.schema(ddl(table)).parquet(path).select(*COLUMNS[table])


def stream_parquet(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``table`` from Parquet at ``path``. Each batch reads all new files unless ``files_per_batch`` is set."""
    reader = spark.readStream.schema(ddl(table)).options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}").select(*COLUMNS[table])
