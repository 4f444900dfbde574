"""Read and write landed JSON files as rows of ``object_key``, ``landed_at`` and ``body``.

Files are stored either in a Parquet table with these columns (a path that ends in ``.parquet``) or as individual files
whose relative paths are their keys. Prefer the table for large backfills, where file listing is the bottleneck.
Both layouts produce the same rows; a zero-byte file has an empty body.
"""

import posixpath
import uuid
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions import clock, object_keys
from dockpulse.operators.sizing import task_count
from dockpulse.session import materialize, runs_on_executors
from dockpulse.sources.filesystem import DRAFT_PREFIX, Folder, arrow_filesystem
from dockpulse.sources.loose_files import list_files, with_bodies
from dockpulse.sources.parquet import read_parquet, stream_parquet

FILES_PER_TASK = 2000
BODY_BYTES_PER_TASK = 16_000_000
MAX_BROADCAST_KEYS = 100_000
_LISTED = "listed"


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read all files at ``path``. A folder is listed once, eagerly; file bodies are read lazily."""
    if _is_table(path):
        return read_parquet(spark, path, "feed_files")
    root = _require_folder(spark, path)
    files = materialize(list_files(spark.range(0, 1, numPartitions=1), root))
    num_partitions = max(
        spark.sparkContext.defaultParallelism, files.count() // FILES_PER_TASK
    )
    return with_bodies(files.repartition(num_partitions, "object_key"), root)


def stream_landed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files as they land at ``path``, regardless of age. ``files_per_batch`` counts a table's Parquet files.

    A folder is listed on every micro-batch and deduplicated against earlier batches using Spark's state store. Pass
    each batch through ``materialize_batch``.
    """
    if _is_table(path):
        return stream_parquet(spark, path, "feed_files", files_per_batch)
    root = _require_folder(spark, path)
    ticks = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    new_files = list_files(ticks, root).dropDuplicates()
    return with_bodies(new_files, root).withMetadata("landed_at", {_LISTED: True})


def materialize_batch(batch: DataFrame) -> DataFrame:
    """Materialize a folder-backed ``stream_landed`` batch for safe reuse, as re-evaluating it could list more files."""
    return (
        materialize(batch) if batch.schema["landed_at"].metadata.get(_LISTED) else batch
    )


def normalize_lake_keys(
    files: DataFrame,
    network: str | Column,
    curated_name: str = object_keys.CURATED_DATASET,
) -> DataFrame:
    """Convert single-network lake keys (``YYYY/MM/DD/DATASET_YYYYMMDDTHHMMSS.json``) to the standard key format."""
    return files.withColumn(
        "object_key", object_keys.normalize_lake_key(F.lit(network), curated_name)
    )


def filter_files_by_keys(files: DataFrame, requested_files: DataFrame) -> DataFrame:
    """Filter ``files`` to those in ``requested_files`` (``object_key``, ``landed_at``) without shuffling other bodies.

    The lower bound on ``landed_at`` lets a table scan skip old files, and small key sets are broadcast.
    """
    requested_files = materialize(requested_files.select("object_key", "landed_at"))
    key_count, min_landed_at = requested_files.agg(
        F.count("*"), F.min("landed_at").cast("string")
    ).first()
    keys = requested_files.select("object_key")
    recent_files = files.where(
        F.col("landed_at") >= F.lit(min_landed_at).cast("timestamp_ntz")
    )
    return recent_files.join(
        F.broadcast(keys) if key_count <= MAX_BROADCAST_KEYS else keys,
        "object_key",
        "left_semi",
    )


def estimate_parsing_tasks(files: DataFrame) -> int:
    """Estimate the number of tasks needed to parse ``files``. Scans the bodies, since on-disk size is a poor proxy."""
    total_bytes = files.agg(F.sum(F.octet_length("body"))).first()[0]
    return task_count(files.sparkSession, total_bytes or 0, BODY_BYTES_PER_TASK)


def spread(files: DataFrame) -> DataFrame:
    """Repartition files evenly, regardless of input layout: JSON is small on disk but costly to parse and cache."""
    return files.repartition(estimate_parsing_tasks(files), "object_key")


def write_landed(documents: DataFrame, path: str) -> None:
    """Write each ``body`` under its ``object_key``, either to a new table or as individual UTF-8 files.

    Individual files are written atomically on the executors. Existing files are skipped, so task retries and reruns
    are idempotent.
    """
    if _is_table(path):
        documents.withColumn(
            "landed_at", clock.timestamp_literal(clock.utc_now())
        ).write.parquet(path)
    else:
        root = Folder(documents.sparkSession, path).url
        documents.select("object_key", "body").foreachPartition(
            partial(_write_files, root)
        )


@runs_on_executors
def _write_files(root: str, rows: Iterator[Row]) -> None:
    filesystem, base_path = arrow_filesystem(root)
    for key, body in rows:
        if ".." in key.split("/"):
            raise ValueError(f"The key {key!r} points outside {root}")
        target = f"{base_path}/{key}"
        if filesystem.get_file_info(target).is_file:
            continue
        temp_path = f"{posixpath.dirname(target)}/{DRAFT_PREFIX}{uuid.uuid4().hex}"
        filesystem.create_dir(posixpath.dirname(target))
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(body.encode())
        filesystem.move(temp_path, target)


def _is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _require_folder(spark: SparkSession, path: str) -> str:
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(folder.url)
    return folder.url
