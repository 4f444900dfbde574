"""Recursively list and read the files under a folder on the executors.

Spark's built-in file sources skip zero-byte files and paths whose names start with ``_`` or ``.``. Empty feed files
must be reported and network names may start with these characters, so tasks traverse the folders directly.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.operators.skew import repartition_across_cores
from dockpulse.session import runs_on_executors
from dockpulse.sources.filesystem import DRAFT_PREFIX, arrow_filesystem

# Traversal depth of each listing stage. Folders are repartitioned between stages; -1 means unlimited depth.
_LISTING_DEPTHS = (1, 2, -1)
_ENTRIES = pa.schema(
    [
        ("object_key", pa.string()),
        ("landed_at", pa.timestamp("us")),
        ("is_folder", pa.bool_()),
    ]
)
_ENTRIES_PER_BATCH = 10_000
_BODIES_PER_BATCH = 64


def list_files(seed_df: DataFrame, root: str) -> DataFrame:
    """List ``object_key`` and ``landed_at`` for all non-temporary files under ``root``, once per row of ``seed_df``."""
    entries = seed_df.selectExpr(
        "'' AS object_key",
        "CAST(NULL AS timestamp_ntz) AS landed_at",
        "true AS is_folder",
    )
    schema = "object_key string, landed_at timestamp_ntz, is_folder boolean"
    for levels in _LISTING_DEPTHS:
        entries = repartition_across_cores(entries, "object_key").mapInArrow(
            partial(_expand_folders, root, levels), schema
        )
    return entries.drop("is_folder")


def with_bodies(files: DataFrame, root: str) -> DataFrame:
    """Add each listed file's ``body``. Only the files that pass a plan's filters and semi-joins on keys are opened."""

    def read_bodies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, base_path = arrow_filesystem(root)
        for keys in batches:
            for key_chunk in batched(keys.to_pylist(), _BODIES_PER_BATCH):
                yield pa.array(
                    [_content(filesystem, f"{base_path}/{key}") for key in key_chunk],
                    pa.binary(),
                )

    return files.withColumn(
        "body", F.arrow_udf(read_bodies, "binary")("object_key").cast("string")
    )


def _content(filesystem: arrow_fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read()


@runs_on_executors
def _expand_folders(
    root: str, levels: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = arrow_filesystem(root)

    def walk(
        prefix: str, remaining_levels: int
    ) -> Iterator[tuple[str, int | None, bool]]:
        for entry in filesystem.get_file_info(
            arrow_fs.FileSelector(f"{base_path}/{prefix}", allow_not_found=True)
        ):
            key = prefix + entry.base_name
            if entry.is_file and not entry.base_name.startswith(DRAFT_PREFIX):
                yield key, entry.mtime_ns // 1000, False
            elif entry.type == arrow_fs.FileType.Directory:
                yield from (
                    [(f"{key}/", None, True)]
                    if remaining_levels == 1
                    else walk(f"{key}/", remaining_levels - 1)
                )

    for batch in batches:
        yield batch.filter(batch["landed_at"].is_valid()).cast(_ENTRIES)
        for folder in batch.filter(batch["is_folder"])["object_key"].to_pylist():
            for entries in batched(walk(folder, levels), _ENTRIES_PER_BATCH):
                yield pa.record_batch(
                    [list(column) for column in zip(*entries)], schema=_ENTRIES
                )
