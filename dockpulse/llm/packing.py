"""Cost-balanced sequence packing: build full training sequences with roughly equal attention cost."""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dockpulse.llm import corpus
from dockpulse.llm.tokens import Encoder, DocumentPool, encode_pools

PIECES_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in (
                "doc_id",
                "start",
                "length",
                "doc_tokens",
                "sequence_id",
                "offset",
            )
        ),
        ("cost", pa.float64()),
        ("ids", pa.binary()),
    ]
)


@dataclass(frozen=True)
class AttentionCost:
    """Training cost model for a piece whose tokens attend only to each other.

    A layer of width d needs about 12 * d^2 multiplications per token and 2 * d per token pair. The default
    coefficients reflect that ratio at d = 1024.
    """

    linear: float = 1.0
    quadratic: float = 1 / 6144

    def __call__(self, length: int) -> float:
        return self.linear * length + self.quadratic * length * length


class Piece(NamedTuple):
    """A document slice of ``length`` tokens beginning at ``start``, placed at ``offset`` within a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_balanced(
    documents: DataFrame,
    encoder: Encoder | None = None,
    capacity: int = 2048,
    end_id: int = 1,
    cost: AttentionCost = AttentionCost(),
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens and return one row per document piece.

    Each row has the piece's ``doc_id``, its ``start`` within the document's ``doc_tokens`` tokens, its ``length``, its
    ``sequence_id`` and ``offset`` in that sequence, its ``cost``, and its token ``ids`` as little-endian uint32. Every
    token belongs to exactly one piece. Documents end with ``end_id``, so null or empty text yields one token.
    Duplicate rows are packed once per occurrence, and ties in length are broken by ``doc_id``.

    Each task packs its own partition in pools of about ``pool_tokens`` tokens, so neither text nor token ids are
    shuffled. Total padding per pool is less than one sequence. Sequence ids are unique but not consecutive, and depend
    on the input partitioning.
    """
    encoder = encoder or Encoder()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_sequence_id = TaskContext.get().partitionId() << 32
        for pool in encode_pools(batches, encoder, end_id, pool_tokens):
            pieces = balance_sequences(pool.lengths, capacity, cost)
            yield _build_pieces_batch(pool, pieces, base_sequence_id, cost)
            base_sequence_id += pieces[-1].sequence + 1

    return corpus.sort_partitions_deterministically(
        corpus.select_texts(documents)
    ).mapInArrow(pack_partition, from_arrow_schema(PIECES_SCHEMA))


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, a CRC-32 checksum that readers can use to verify each piece's token ids."""
    leading_columns = ["doc_id", "start", "length"]
    return pieces.select(
        *leading_columns,
        F.crc32("ids").alias("ids_crc32"),
        *pieces.drop(*leading_columns).columns
    )


def balance_sequences(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> list[Piece]:
    """Bin-pack documents into the fewest possible sequences and return the pieces sorted by sequence and offset.

    Documents are assigned longest first to the lowest-cost sequence with enough space. If a document fits nowhere, it
    is split to fill the sequence with the most free space, and the remainder is requeued by length.
    """
    pending = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    heapq.heapify(pending)
    # Sequences too full for the current length are deferred, keyed by tokens used, and become eligible as lengths fall.
    deferred = [(0, 0.0, sequence) for sequence in range(-(-sum(lengths) // capacity))]
    eligible: list[tuple[float, int, int]] = []
    pieces = []
    while pending:
        neg_length, doc_index, start = heapq.heappop(pending)
        length = -neg_length
        while deferred and deferred[0][0] + length <= capacity:
            used_tokens, total_cost, sequence = heapq.heappop(deferred)
            heapq.heappush(eligible, (total_cost, used_tokens, sequence))
        if eligible:
            total_cost, used_tokens, sequence = heapq.heappop(eligible)
        else:
            used_tokens, total_cost, sequence = heapq.heappop(deferred)
        piece_length = min(length, capacity - used_tokens)
        pieces.append(Piece(doc_index, start, piece_length, sequence, used_tokens))
        if piece_length < length:
            heapq.heappush(
                pending, (piece_length - length, doc_index, start + piece_length)
            )
        if used_tokens + piece_length < capacity:
            heapq.heappush(
                deferred,
                (used_tokens + piece_length, total_cost + cost(piece_length), sequence),
            )
    return sorted(pieces, key=lambda piece: (piece.sequence, piece.offset))


def _build_pieces_batch(
    pool: DocumentPool, pieces: list[Piece], base_sequence_id: int, cost: AttentionCost
) -> pa.RecordBatch:
    rows = []
    for doc_index, start, length, sequence, offset in pieces:
        tokens = pool.tokens[doc_index]
        placement = (
            pool.doc_ids[doc_index],
            start,
            length,
            len(tokens),
            base_sequence_id + sequence,
            offset,
        )
        rows.append(
            (*placement, cost(length), tokens[start : start + length].tobytes())
        )
    return pa.record_batch(
        [list(column) for column in zip(*rows)], schema=PIECES_SCHEMA
    )
