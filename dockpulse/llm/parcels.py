"""Shuffle billions of small numeric records as a small number of compressed rows.

Each task sorts its records by destination bucket and emits one *parcel* per bucket: a Spark row holding the records as
a compressed columnar payload. This takes a fraction of the time and disk space of shuffling one row per record. Spark
still handles partitioning, transfer and retries, and grouping by ``bucket`` brings a bucket's records to a single task.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from dockpulse.llm.batches import run_starts

PARCEL_SCHEMA = "bucket long, parcel binary"
# Above this many buckets, parcels would be too small, so the shuffle runs in two stages.
MAX_FAN_OUT = 4096


class ShuffleRoute:
    """Routes records with ``columns`` 64-bit fields to one of ``buckets`` destination buckets.

    Above ``MAX_FAN_OUT`` buckets, records are first shuffled to intermediate buckets, each covering a range of
    destinations for a subset of the input partitions. Intermediate and destination buckets are about the same size.
    """

    def __init__(self, columns: int, buckets: int):
        self.columns, self.buckets = columns, buckets
        self._per_hub = -(-buckets // MAX_FAN_OUT)

    def pack(self, bucket: np.ndarray, records: Sequence[np.ndarray]) -> pa.RecordBatch:
        """Partition records by ``bucket`` and compress them into ``PARCEL_SCHEMA`` rows. Runs inside a task."""
        return (
            _partition_records(bucket, records)
            if self._per_hub == 1
            else _partition_records(bucket // self._per_hub, [bucket, *records])
        )

    def deliver(self, packed_df: DataFrame) -> DataFrame:
        """Return the parcels keyed by destination ``bucket``, adding the intermediate shuffle if needed."""

        def rebucket(parcels: pa.Table) -> pa.Table:
            bucket, *records = _decompress_records(parcels, self.columns + 1)
            return pa.table(_partition_records(bucket, records))

        intermediate_bucket = F.col("bucket") * self._per_hub + F.pmod(
            F.spark_partition_id(), F.lit(self._per_hub)
        )
        return (
            packed_df
            if self._per_hub == 1
            else apply_per_bucket(
                packed_df.withColumn("bucket", intermediate_bucket),
                rebucket,
                PARCEL_SCHEMA,
            )
        )

    def unpack(self, parcels: pa.Table) -> np.ndarray:
        """Decompress parcels into an int64 matrix of shape (columns, records). Runs inside a task."""
        return _decompress_records(parcels, self.columns)


def group_by_bucket(rows: DataFrame) -> GroupedData:
    """Group rows by ``bucket``. Buckets are similar in size, so they are assigned to partitions round-robin."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed_df = rows.withColumn("bucket", F.col("bucket").cast("int"))
    return keyed_df.repartitionById(num_partitions, "bucket").groupBy("bucket")


def apply_per_bucket(
    rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func``, which may be a ``functools.partial``, to each ``bucket`` group."""

    def apply(table: pa.Table) -> pa.Table:
        return func(table)

    return group_by_bucket(rows).applyInArrow(apply, schema)


def _partition_records(
    bucket: np.ndarray, records: Sequence[np.ndarray]
) -> pa.RecordBatch:
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    starts = run_starts(bucket[order])
    compressor = zstandard.ZstdCompressor(level=1)
    indices_by_bucket = (
        order[start:end] for start, end in pairwise([*starts, len(order)])
    )
    parcels = [
        _compress_records(
            np.stack([column[indices].view("<i8") for column in records]), compressor
        )
        for indices in indices_by_bucket
    ]
    return pa.record_batch(
        {
            "bucket": bucket[order[starts]].astype(np.int64),
            "parcel": pa.array(parcels, pa.binary()),
        }
    )


def _compress_records(
    records: np.ndarray, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Delta-encode each column and compress it by byte plane. Sorted or small-valued columns compress very well."""
    deltas = np.diff(records, prepend=0).view(np.uint8).reshape(len(records), -1, 8)
    stream = compressor.compressobj(deltas.size)
    chunks = []
    for plane in deltas.transpose(0, 2, 1).copy().reshape(-1, records.shape[1]):
        chunks += [
            stream.compress(plane),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*chunks, stream.flush()])


def _decompress_records(parcels: pa.Table, columns: int) -> np.ndarray:
    chunks = [np.empty((columns, 0), np.int64)]
    decompressor = zstandard.ZstdDecompressor()
    for parcel in parcels["parcel"]:
        planes = np.frombuffer(
            decompressor.decompress(parcel.as_buffer()), np.uint8
        ).reshape(columns, 8, -1)
        chunks.append(
            planes.transpose(0, 2, 1).copy().view("<i8")[..., 0].cumsum(axis=1)
        )
    return np.concatenate(chunks, axis=1)
