"""SimHash near-duplicate detection using a grid range join on segment popcounts.

Each 64-bit fingerprint is embedded as the popcounts of its 32 two-bit segments. The Manhattan distance between two
embeddings is a lower bound on the Hamming distance between their fingerprints. Embeddings of matching fingerprints
therefore differ in at most ``max_distance`` coordinates, and share a unit cell in a grid that omits those coordinates.
Only pairs in the same cell are compared, first by Manhattan distance and then by exact Hamming distance.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.llm import corpus
from dockpulse.llm.batches import Words, chunk_batches, run_starts
from dockpulse.operators.components import connected_components, contract
from dockpulse.operators.skew import salted_join
from dockpulse.session import materialize

SEGMENTS = 32
# Probability that a segment has the same popcount in two unrelated fingerprints.
EQUAL_COUNT_PROBABILITY = 3 / 8
# Grids are sized so that a fingerprint shares a cell with at most about this many unrelated fingerprints.
MAX_RANDOM_COLLISIONS = 128
_SHINGLE_BATCH_SIZE = 1 << 15
_LOW_BITS = np.uint64(0x5555555555555555)
_HIGH_BITS = np.uint64(0xAAAAAAAAAAAAAAAA)


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a long) and ``component_id`` (the smallest id in its cluster).

    Fingerprints match if their Hamming distance is at most ``max_distance``, and clusters are the connected components
    of those matches. A text shorter than one shingle is treated as a single shingle. A null text or one with no words
    gets fingerprint 0, which is matched like any other. Rows with a null id are also clustered, and ``component_id``
    is null only if every id in the cluster is null.
    """
    members = _assign_clusters(documents, shingle_words, max_distance)
    return members.select(
        "row.doc_id", "fingerprint", F.col("first_row.doc_id").alias("component_id")
    )


def remove_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep a single copy of the row with the smallest id in each cluster. Null ids sort last."""
    key_col = corpus.temp_column_name()
    row_number_col = corpus.temp_column_name()
    members = _assign_clusters(documents, shingle_words, max_distance)
    canonical_keys = members.where(F.col("row") == F.col("first_row")).select(
        F.col("row").alias(key_col)
    )
    canonical_rows = documents.withColumn(key_col, corpus.row_key()).join(
        canonical_keys, key_col, "left_semi"
    )
    window = Window.partitionBy(key_col).orderBy(key_col)
    return (
        canonical_rows.withColumn(row_number_col, F.row_number().over(window))
        .where(F.col(row_number_col) == 1)
        .drop(key_col, row_number_col)
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 3, max_cell_rows: int = 2048
) -> DataFrame:
    """Return near-duplicate edges (``node``, ``other_node``) between distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of matching pairs. Cells with more than
    ``max_cell_rows`` rows are repeatedly split on their varying bits before comparison. Splitting loses no matches and
    ensures that no task receives an oversized cell.
    """
    if not 0 <= max_distance < min(SEGMENTS, max_cell_rows.bit_length()):
        raise ValueError(
            f"Cells of {max_cell_rows} rows cannot be divided at a distance of {max_distance}"
        )
    masks = grid_masks(fingerprints.count(), max_distance)
    cell_keys = [
        F.xxhash64(F.lit(grid_idx), _segment_counts().bitwiseAND(mask))
        for grid_idx, mask in enumerate(masks)
    ]
    cells = fingerprints.select(
        F.explode(F.array(*cell_keys)).alias("cell"), "fingerprint"
    )
    small_cells = []
    while True:
        varying_bits = (
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("varying")
        )
        cell_stats = cells.groupBy("cell").agg(
            F.count("*").alias("members"), varying_bits
        )
        oversized_cells = materialize(
            cell_stats.where(F.col("members") > max_cell_rows).drop("members")
        )
        if oversized_cells.isEmpty():
            break
        cells = salted_join(
            cells, oversized_cells, "cell", spread_by="fingerprint", how="left"
        )
        small_cells.append(cells.where(F.col("varying").isNull()).drop("varying"))
        subcells = cells.dropna().mapInArrow(
            partial(_split_cells, max_distance), "cell long, fingerprint long"
        )
        cells = materialize(subcells)
    sorted_cells = (
        reduce(DataFrame.unionByName, small_cells, cells)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return sorted_cells.mapInArrow(
        partial(_link_cells, max_distance), "node long, other_node long"
    )


def grid_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return a signed bitmask for each grid that selects the segments it uses.

    Segments are assigned to blocks round-robin, and each grid omits one combination of ``max_distance`` blocks. More
    blocks give more and finer grids, so the block count grows with the corpus. It does not affect which pairs match.
    """
    min_segments = math.log(
        MAX_RANDOM_COLLISIONS / max(num_fingerprints, 1), EQUAL_COUNT_PROBABILITY
    )
    block_counts = range(max_distance + 1, SEGMENTS)
    num_blocks = next(
        (
            count
            for count in block_counts
            if SEGMENTS * (1 - max_distance / count) >= min_segments
        ),
        SEGMENTS,
    )
    masks = (
        sum(
            0b11 << 2 * segment
            for segment in range(SEGMENTS)
            if segment % num_blocks not in omitted_blocks
        )
        for omitted_blocks in combinations(range(num_blocks), max_distance)
    )
    return np.fromiter(masks, np.uint64).view(np.int64).tolist()


def _assign_clusters(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each ``row`` key with its ``fingerprint`` and its cluster's canonical row key, ``first_row``.

    Fingerprints are deduplicated before matching.
    """
    keyed = documents.select(corpus.row_key().alias("row"), corpus.sanitized_text())
    schema = "row struct<doc_id: long, text_hash: long>, fingerprint long"
    rows = materialize(
        keyed.mapInArrow(partial(_fingerprint_rows, shingle_words), schema)
    )
    rank = F.struct(F.col("row.doc_id").isNull().alias("lacks_id"), "row")
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min(rank).alias("rank")))

    components = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).toDF("fingerprint", "component")
    labelled = distinct.join(components, "fingerprint", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_keys = labelled.groupBy("component").agg(
        F.min("rank")["row"].alias("first_row")
    )
    clusters = salted_join(
        labelled, canonical_keys, "component", spread_by="fingerprint"
    ).select("fingerprint", "first_row")
    return salted_join(rows, clusters, "fingerprint", spread_by="row")


def _segment_counts() -> Column:
    """Return the embedding with each two-bit segment replaced by its popcount."""
    low, high = (
        F.shiftrightunsigned("fingerprint", shift).bitwiseAND(int(_LOW_BITS))
        for shift in (0, 1)
    )
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def _unary_counts(fingerprints: np.ndarray) -> np.ndarray:
    """Encode segment popcounts in unary (00, 01, 11), so the popcount of an XOR gives the Manhattan distance."""
    return (
        fingerprints | fingerprints >> 1
    ) & _LOW_BITS | fingerprints & fingerprints << 1 & _HIGH_BITS


def _fingerprint_rows(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in chunk_batches(batches):
        normalized_texts = (
            Words(pc.ascii_lower(rows["text"]))
            .joined()
            .cast(pa.large_binary())
            .to_pylist()
        )
        fingerprints = np.frombuffer(
            b"".join(_fingerprint(text, shingle_words) for text in normalized_texts),
            "<i8",
        )
        yield pa.record_batch({"row": rows["row"], "fingerprint": fingerprints})


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Compute the little-endian SimHash of a text whose words are separated by single spaces."""
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
    ends = np.append(spaces[shingle_words - 1 :], len(text))
    starts = np.append(0, spaces[: len(ends) - 1] + 1)
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, len(ends) if text else 0, _SHINGLE_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = [
            text[start:end]
            for start, end in zip(
                starts[batch_slice].tolist(), ends[batch_slice].tolist()
            )
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", len(shingles)
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > len(ends), bitorder="little").tobytes()


def _split_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split cells by assigning their varying bits round-robin to ``max_distance + 1`` blocks.

    Matching fingerprints agree on at least one block, so they still share a subcell.
    """
    for batch in batches:
        cell, fingerprint, varying_bits = (
            batch[name].to_numpy() for name in ("cell", "fingerprint", "varying")
        )
        block_masks = np.zeros((max_distance + 1, len(cell)), np.int64)
        for i in range(64):
            block_masks[i % len(block_masks)] |= varying_bits & -varying_bits
            varying_bits = varying_bits & varying_bits - 1
        for block_idx, mask in enumerate(block_masks):
            keys = np.stack([cell, fingerprint & mask], axis=1)
            subcell = np.fromiter(
                map(xxhash.xxh64_intdigest, keys, repeat(block_idx)),
                np.uint64,
                len(keys),
            )
            yield pa.record_batch(
                {"cell": subcell.view(np.int64), "fingerprint": fingerprint}
            )


def _link_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Self-join each cell, merging matches with union-find so that at most one edge is emitted per row."""
    for cell, signed in _align_batches_to_cells(batches):
        fingerprint = signed.view(np.uint64)
        embedding = _unary_counts(fingerprint)
        root = np.arange(len(cell))
        starts = run_starts(cell)
        for lag in range(1, np.diff(starts, append=len(cell)).max()):
            in_range = (
                np.bitwise_count(embedding[:-lag] ^ embedding[lag:]) <= max_distance
            )
            matches = np.flatnonzero(in_range & (cell[:-lag] == cell[lag:]))
            matches = matches[
                np.bitwise_count(fingerprint[matches] ^ fingerprint[matches + lag])
                <= max_distance
            ]
            root = contract(root, matches, matches + lag)
        has_edge = signed != signed[root]
        yield pa.record_batch(
            {"node": signed[has_edge], "other_node": signed[root][has_edge]}
        )


def _align_batches_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rechunk batches so that no cell spans two chunks. The input must be sorted by cell."""
    buffer = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack(
            [buffer, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        if last_cell_start := run_starts(buffer[0])[-1]:
            yield buffer[:, :last_cell_start]
            buffer = buffer[:, last_cell_start:]
    if buffer.size:
        yield buffer
