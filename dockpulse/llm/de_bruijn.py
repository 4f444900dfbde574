"""Find repeated edges in a corpus's De Bruijn graph and each document's walks along them.

Every window of k words is an edge. An edge shared by several documents is identified by its *source coordinate*: the
smallest ``doc_id`` containing it and its first position in that document. Adjacent edges in a source therefore have
consecutive coordinates, so a walk along them can be represented as an interval.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from dockpulse.llm import corpus, parcels
from dockpulse.llm.batches import Words, chunk_batches, mix64, run_starts

WALK_COLUMNS = ("doc_id", "place", "edges", "source_id", "source_place")
# Walks are split at source positions that are multiples of this length, which bounds the paths they are joined to.
SEGMENT_LENGTH = 256
# Edges are deduplicated within text blocks of this size before the shuffle.
BLOCK_BYTES = 4 << 20


def repeated_walks(texts_df: DataFrame, k: int, num_buckets: int) -> DataFrame:
    """Return the walks each document shares with a document that has a smaller id, as ``WALK_COLUMNS``.

    ``texts_df`` must have a non-null ``doc_id``, a ``text`` and an ``origin`` (the position of its first word). Only
    the first occurrence of an edge in each text is reported. Edges are compared by bucket and a 56-bit hash, so walks
    are candidates that the caller must verify.

    Each block of texts emits one record per distinct edge, regardless of frequency, plus back-references for its other
    texts containing that edge. The source is resolved in the edge's bucket, then propagated to those texts through the
    back-references.
    """
    edge_route = parcels.ShuffleRoute(5, num_buckets)
    doc_route = parcels.ShuffleRoute(5, num_buckets)
    edges_df = edge_route.deliver(
        corpus.sort_partitions_deterministically(texts_df).mapInArrow(
            partial(_emit_edges, k, edge_route), parcels.PARCEL_SCHEMA
        )
    )
    links_df = doc_route.deliver(
        parcels.apply_per_bucket(
            edges_df,
            partial(_find_sources, edge_route, doc_route),
            parcels.PARCEL_SCHEMA,
        )
    )
    return parcels.apply_per_bucket(
        links_df,
        partial(_build_walks, doc_route),
        ", ".join(f"{name} long" for name in WALK_COLUMNS),
    )


def _emit_edges(
    k: int, route: parcels.ShuffleRoute, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit records of an edge's hash, its first coordinate in the block, and the delta to a later occurrence.

    Edge records have a zero delta; back-references have a zero hash.
    """
    for block in chunk_batches(batches, BLOCK_BYTES):
        words = Words(block["text"])
        starts = np.flatnonzero(words.window_fits(np.arange(len(words)), k))
        hashes, bucket = _hash_windows(words, starts, k, route.buckets)
        row_idx = words.owner[starts]
        doc = block["doc_id"].to_numpy()[row_idx]
        pos = (block["origin"].to_numpy() - words.offsets[:-1])[row_idx] + starts

        # Rows are sorted by id, so an edge's first occurrence in the block has its smallest coordinate.
        first_idx = _first_occurrence_indices(hashes ^ bucket << 40)
        is_first = first_idx == np.arange(len(first_idx))
        repeat_idx = np.flatnonzero(
            (row_idx != row_idx[first_idx])
            & ((doc != doc[first_idx]) | (pos != pos[first_idx]))
        )
        repeat_idx = repeat_idx[
            ~pd.Index(
                row_idx[repeat_idx] * len(first_idx) + first_idx[repeat_idx]
            ).duplicated()
        ]
        zeros = np.zeros(is_first.sum(), np.int64)
        first_idx = first_idx[repeat_idx]
        yield route.pack(
            bucket[is_first],
            [hashes[is_first], doc[is_first], pos[is_first], zeros, zeros],
        )
        deltas = [doc[repeat_idx] - doc[first_idx], pos[repeat_idx] - pos[first_idx]]
        yield route.pack(
            _document_bucket(doc[first_idx], route.buckets),
            [np.zeros_like(first_idx), doc[first_idx], pos[first_idx], *deltas],
        )


def _hash_windows(
    words: Words, starts: np.ndarray, k: int, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a hash with a zero low byte and an independent bucket for each window, using prefix doubling."""
    left = right = words.hashes
    width = 1
    while width < k:
        step = min(width, k - width)
        partial_hashes = mix64(left + (right << 1)) if width > 1 else left
        left = partial_hashes[:-step]
        right = partial_hashes[step:]
        width = width + step
    left, right = left[starts], right[starts]
    return (mix64(left + (right << 1)) << 8).view(np.int64), (
        mix64(right + (left << 1)) % num_buckets
    ).view(np.int64)


def _first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """Return, for each element of ``keys``, the index of its first occurrence."""
    codes, _ = pd.factorize(keys)
    return run_starts(np.maximum.accumulate(codes))[codes]


def _document_bucket(doc_ids: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash document ids into buckets to co-locate each document's back-references with its resolved edge sources."""
    return (mix64(doc_ids.view(np.uint64)) % num_buckets).view(np.int64)


def _find_sources(
    route: parcels.ShuffleRoute, onward: parcels.ShuffleRoute, received: pa.Table
) -> pa.Table:
    """Return records of an edge's first coordinate in a block, a delta, and whether the delta points to its source."""
    hashes, doc, pos, doc_delta, pos_delta = route.unpack(received)
    is_backref = (doc_delta != 0) | (pos_delta != 0)
    shared_idx = np.flatnonzero(pd.Index(hashes).duplicated(keep=False) & ~is_backref)
    shared_idx = shared_idx[np.lexsort((pos[shared_idx], doc[shared_idx]))]
    source_idx = shared_idx[_first_occurrence_indices(hashes[shared_idx])]
    doc_delta[shared_idx], pos_delta[shared_idx] = (
        doc[source_idx] - doc[shared_idx],
        pos[source_idx] - pos[shared_idx],
    )
    out_idx = np.concatenate(
        [np.flatnonzero(is_backref), shared_idx[source_idx != shared_idx]]
    )
    records = [
        doc[out_idx],
        pos[out_idx],
        doc_delta[out_idx],
        pos_delta[out_idx],
        (~is_backref[out_idx]).astype(np.int64),
    ]
    return pa.table(
        onward.pack(_document_bucket(doc[out_idx], onward.buckets), records)
    )


def _build_walks(route: parcels.ShuffleRoute, received: pa.Table) -> pa.Table:
    """Resolve each edge occurrence's source and merge occurrences that are consecutive in both documents into walks."""
    doc, pos, doc_delta, pos_delta, is_source_link = route.unpack(received)
    is_source_link = is_source_link.astype(bool)
    edge_ids = pd.factorize(pd.factorize(doc)[0] * len(doc) + pd.factorize(pos)[0])[0]
    source_delta = np.zeros((2, len(doc)), np.int64)
    source_delta[:, edge_ids[is_source_link]] = (
        doc_delta[is_source_link],
        pos_delta[is_source_link],
    )
    source_doc = doc + source_delta[0, edge_ids]
    source_pos = pos + source_delta[1, edge_ids]
    doc = doc + doc_delta * ~is_source_link
    pos = pos + pos_delta * ~is_source_link

    indices = np.flatnonzero(source_doc < doc)
    indices = indices[np.lexsort((pos[indices], doc[indices]))]
    indices = indices[run_starts(doc[indices], pos[indices])]
    doc = doc[indices]
    pos = pos[indices]
    source_doc = source_doc[indices]
    source_pos = source_pos[indices]
    starts = run_starts(
        doc,
        pos - np.arange(len(indices)),
        source_doc,
        source_pos - pos,
        source_pos // SEGMENT_LENGTH,
    )
    edge_counts = np.diff(starts, append=len(indices))
    return pa.table(
        [doc[starts], pos[starts], edge_counts, source_doc[starts], source_pos[starts]],
        WALK_COLUMNS,
    )
