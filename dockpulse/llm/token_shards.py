"""Pack tokenized documents with best-fit decreasing and write them as memory-mappable NumPy shards for training.

Each shard consists of three files:

- ``SHARD.input_ids.npy``: a matrix with one padded sequence per row.
- ``SHARD.cu_seqlens.npy``: cumulative segment lengths over the flattened matrix, from 0 to its size, in the format
  expected by variable-length attention kernels. A row's padding counts as a separate segment.
- ``SHARD.position_resets.npy``: one bit per token, packed along each row and set where position ids restart at 0.
"""

import heapq
import uuid
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from dockpulse.llm import corpus
from dockpulse.llm.tokens import Encoder, DocumentPool, encode_pools
from dockpulse.sources.filesystem import DRAFT_PREFIX, Folder, arrow_filesystem

MANIFEST_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
        ),
        ("shard", pa.string()),
        *((name, pa.int64()) for name in ("row", "offset")),
    ]
)


class Segment(NamedTuple):
    """A document slice of ``length`` tokens beginning at ``start``, placed at ``offset`` in a row."""

    row: int
    offset: int
    document: int
    start: int
    length: int


class Shard(NamedTuple):
    """The arrays that make up one shard."""

    input_ids: np.ndarray
    cu_seqlens: np.ndarray
    position_resets: np.ndarray

    def position_ids(self) -> np.ndarray:
        """Return each token's position within its segment."""
        columns = np.arange(self.input_ids.shape[1])
        resets = np.unpackbits(self.position_resets, axis=1, count=len(columns))
        return columns - np.maximum.accumulate(resets * columns, axis=1)


def write_token_shards(
    documents: DataFrame,
    path: str,
    encoder: Encoder | None = None,
    capacity: int = 2048,
    eos_id: int = 1,
    pad_id: int = 0,
    shard_tokens: int = 1 << 23,
) -> DataFrame:
    """Write shards to ``path/shards`` and a manifest to ``path/manifest``, which must not already exist.

    Returns the manifest, with one row per segment: ``doc_id``, ``start`` (within the document's ``doc_tokens``
    tokens), ``length``, ``ids_crc32`` (over little-endian uint32 ids) and its location (``shard``, ``row``, ``offset``).
    Only documents longer than ``capacity`` are split, into full rows plus a remainder, and no tokens are dropped.
    Every document ends with ``eos_id``, so a null or empty text yields one token. Duplicate rows are preserved, and
    ties in length are broken by ``doc_id``. An empty corpus produces an empty manifest and no shards.

    Each task packs its partition into shards of about ``shard_tokens`` tokens, without a shuffle. Shard names include
    a content hash and files are written atomically, so task retries are safe. Read only shards listed in the manifest.
    """
    spark, encoder = documents.sparkSession, encoder or Encoder()
    root = Folder(spark, path).url
    dtype = "<u2" if max(encoder.largest_id, eos_id, pad_id) < 1 << 16 else "<u4"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_idx, pool in enumerate(
            encode_pools(batches, encoder, eos_id, shard_tokens)
        ):
            segments = best_fit_decreasing(pool.lengths, capacity)
            shard = _build_shard(
                pool, segments, np.full((segments[-1].row + 1, capacity), pad_id, dtype)
            )
            name = f"{TaskContext.get().partitionId():06d}-{shard_idx:04d}-{xxhash.xxh3_64_hexdigest(shard.input_ids)}"
            _write_shard(root, name, shard)
            yield _build_manifest_batch(pool, segments, name)

    schema = from_arrow_schema(MANIFEST_SCHEMA)
    corpus.sort_partitions_deterministically(corpus.select_texts(documents)).mapInArrow(
        write_partition, schema
    ).write.parquet(f"{root}/manifest")
    return spark.read.schema(schema).parquet(f"{root}/manifest")


def read_shard(path: str, name: str) -> Shard:
    """Load a shard from ``path`` by its name in the manifest."""
    filesystem, root = arrow_filesystem(path)
    arrays = []
    for field in Shard._fields:
        with filesystem.open_input_file(f"{root}/shards/{name}.{field}.npy") as file:
            arrays.append(np.load(file))
    return Shard(*arrays)


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Segment]:
    """Pack segments, longest first, into the tightest-fitting row, and return them sorted by row and offset."""
    unplaced = [
        (min(capacity, length - start), doc_idx, start)
        for doc_idx, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    open_rows = FreeSpaceTree(capacity)
    num_rows = 0
    segments = []
    for length, doc_idx, start in sorted(unplaced, key=lambda segment: -segment[0]):
        free_space, row = open_rows.take(length) or (capacity, num_rows)
        num_rows = max(num_rows, row + 1)
        segments.append(Segment(row, capacity - free_space, doc_idx, start, length))
        if free_space > length:
            open_rows.put(free_space - length, row)
    return sorted(segments)


class FreeSpaceTree:
    """Segment tree that indexes open rows by free space to find the best fit in logarithmic time."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._rows: dict[int, list[int]] = {}

    def put(self, free_space: int, row: int) -> None:
        """Add a row that can hold ``free_space`` more tokens."""
        heapq.heappush(self._rows.setdefault(free_space, []), row)
        self._set(free_space, free_space)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the row with the least free space that fits ``length`` tokens, breaking ties by lowest row index.

        Returns ``(free_space, row)``, or None if no row fits.
        """
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        row = heapq.heappop(self._rows[free_space])
        if not self._rows[free_space]:
            self._set(free_space, 0)
        return free_space, row

    def _set(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            node, value = node // 2, max(value, self._most_room[node ^ 1])


def _build_shard(
    pool: DocumentPool, segments: list[Segment], input_ids: np.ndarray
) -> Shard:
    resets = np.zeros(input_ids.shape, bool)
    resets[:, 0] = True
    for row, offset, doc_idx, start, length in segments:
        end = offset + length
        input_ids[row, offset:end] = pool.tokens[doc_idx][start : start + length]
        resets[row, end : end + 1] = True
    cu_seqlens = np.append(np.flatnonzero(resets), resets.size).astype("<i4")
    return Shard(input_ids, cu_seqlens, np.packbits(resets, axis=1))


def _write_shard(path: str, name: str, shard: Shard) -> None:
    filesystem, root = arrow_filesystem(path)
    filesystem.create_dir(f"{root}/shards")
    for field, array in shard._asdict().items():
        temp_path = f"{root}/shards/{DRAFT_PREFIX}{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as file:
            np.save(file, array)
        filesystem.move(temp_path, f"{root}/shards/{name}.{field}.npy")


def _build_manifest_batch(
    pool: DocumentPool, segments: list[Segment], name: str
) -> pa.RecordBatch:
    rows = []
    for row, offset, doc_idx, start, length in segments:
        tokens = pool.tokens[doc_idx]
        checksum = zlib.crc32(tokens[start : start + length])
        rows.append(
            (
                pool.doc_ids[doc_idx],
                start,
                length,
                checksum,
                len(tokens),
                name,
                row,
                offset,
            )
        )
    return pa.record_batch(
        [list(column) for column in zip(*rows)], schema=MANIFEST_SCHEMA
    )
