"""Substring deduplication using De Bruijn graph compaction.

1. Word k-mers form the edges of the graph. ``de_bruijn`` finds each document's walks along repeated edges.
2. The graph branches at walk endpoints, where a document enters or leaves it. The path between two such junctions is
   non-branching: a document that traverses one of its edges traverses all of them.
3. A join with the source texts compacts each path into its coordinates and a 128-bit digest of its words. This runs
   once per path, regardless of how many documents share it.
4. A second join resolves each walk to its paths, and a third attaches those paths to the document's text. A span is
   removed only if its digest matches the digest of the words at the source coordinates.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dockpulse.llm import corpus
from dockpulse.llm.batches import Words, chunk_batches, pad_texts, text_bytes
from dockpulse.llm.de_bruijn import SEGMENT_LENGTH, repeated_walks
from dockpulse.operators.skew import salted_join
from dockpulse.session import materialize

_PATH_TYPE = pa.struct(
    [("place", pa.int64()), ("edges", pa.int64()), ("digest", pa.binary())]
)
_SEGMENTS_SCHEMA = pa.schema(
    [
        ("source_id", pa.int64()),
        ("source_place", pa.int64()),
        ("paths", pa.list_(_PATH_TYPE)),
    ]
)


def remove_repeats(
    documents: DataFrame, k: int = 13, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Remove duplicate passages and return ``doc_id``, ``n_words``, ``n_removed`` and ``text`` for each row.

    A word is removed if it is in a window of ``k`` words that also occurs in a document with a smaller id. The
    remaining words are joined with single spaces. Windows are matched against the original input, so the earliest copy
    of a passage is always kept. Rows with the same id are not deduplicated against each other, and rows with a null id
    are excluded from matching. A null or empty text has no words.

    Each task holds the edges for about ``bucket_bytes`` of text. Hashes only identify candidate spans: a collision
    (about one in 10 ** 11 windows) never removes words, but can leave one duplicate window in place.
    """
    texts = corpus.select_texts(documents)
    by_id = texts.where(F.col("doc_id").isNotNull()).groupBy("doc_id")
    by_id = by_id.agg(
        F.sum(F.octet_length("text")).alias("size"), F.count("*").alias("rows")
    )
    total_bytes, max_rows_per_id = by_id.agg(F.sum("size"), F.max("rows")).first()
    # If ids are not unique, give each text its own position origin. Otherwise use 0, which compresses better.
    origin = (
        F.shiftleft(F.shiftrightunsigned(F.xxhash64("text"), 32), 30)
        if (max_rows_per_id or 1) > 1
        else F.lit(0)
    )
    texts = texts.withColumn("origin", origin.cast("long"))
    walks = materialize(
        repeated_walks(
            texts.where(F.col("doc_id").isNotNull()),
            k,
            (total_bytes or 0) // bucket_bytes + 1,
        )
    )

    # Both joins with the texts are left joins on the same key, so the texts are shuffled only once.
    texts = texts.withColumn("key", F.coalesce("doc_id", F.xxhash64("text")))
    sources = texts.join(_find_junctions(walks), "key", "left")
    segments = sources.mapInArrow(
        partial(_compact_paths, k), from_arrow_schema(_SEGMENTS_SCHEMA)
    )
    with_paths = texts.join(_resolve_walk_paths(walks, segments), "key", "left")
    return with_paths.mapInArrow(
        partial(_remove_repeated_words, k),
        "doc_id long, n_words long, n_removed long, text string",
    )


def _find_junctions(walks: DataFrame) -> DataFrame:
    """Return each source's walk endpoints (at most one per word) with the net ``change`` in active walks at each."""
    start = F.struct(F.col("source_place").alias("place"), F.lit(1).alias("change"))
    end = F.struct(
        (F.col("source_place") + F.col("edges")).alias("place"),
        F.lit(-1).alias("change"),
    )
    endpoints = walks.select(
        F.col("source_id").alias("key"), F.inline(F.array(start, end))
    )
    changes = endpoints.groupBy("key", "place").agg(F.sum("change").alias("change"))
    return changes.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("place", "change"))).alias("junctions")
    )


def _resolve_walk_paths(walks: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the ``paths`` each document traverses, with source positions mapped to positions in that document."""
    start = F.col("source_place")
    segment_key = F.xxhash64("source_id", start - start % SEGMENT_LENGTH).alias(
        "stretch"
    )
    joined = salted_join(
        walks.select("*", segment_key),
        segments.select(segment_key, "paths"),
        "stretch",
        spread_by="doc_id",
    )
    walk_paths = F.filter(
        "paths",
        lambda path: (path.place >= start) & (path.place < start + F.col("edges")),
    )
    shifted_paths = F.transform(
        walk_paths,
        lambda path: path.withField("place", path.place - start + F.col("place")),
    )
    return joined.groupBy(F.col("doc_id").alias("key")).agg(
        F.flatten(F.collect_list(shifted_paths)).alias("paths")
    )


class _SpanHasher:
    """Computes digests of word spans in a record batch."""

    def __init__(self, rows: pa.RecordBatch, k: int):
        self.words = Words(rows["text"])
        self._origins, self._offsets, self._k = (
            rows["origin"].to_pylist(),
            self.words.offsets.tolist(),
            k,
        )
        self._content, self._bytes_before = text_bytes(
            pad_texts(self.words.strings, "", " ")
        )

    def start(self, row: int, place: int) -> int:
        """Convert a position within a row to a word index in the batch."""
        return self._offsets[row] + place - self._origins[row]

    def digest(self, row: int, place: int, num_edges: int) -> bytes | None:
        """Return the digest of the words a path covers, or None if the span is out of bounds for the row."""
        start = self.start(row, place)
        end = start + num_edges + self._k - 1
        if not self._offsets[row] <= start < end <= self._offsets[row + 1]:
            return None
        return xxhash.xxh3_128_digest(
            self._content[self._bytes_before[start] : self._bytes_before[end]]
        )


def _compact_paths(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in chunk_batches(batch.drop_null() for batch in batches):
        hasher, segments = _SpanHasher(rows, k), []
        for row, (source_id, junctions) in enumerate(
            zip(rows["doc_id"].to_pylist(), rows["junctions"].to_pylist())
        ):
            active_walk_counts = accumulate(map(itemgetter("change"), junctions))
            paths = [
                (start, end - start, digest)
                for (start, end), count in zip(
                    pairwise(map(itemgetter("place"), junctions)), active_walk_counts
                )
                if count and (digest := hasher.digest(row, start, end - start))
            ]
            for segment_idx, group in groupby(
                paths, key=lambda path: path[0] // SEGMENT_LENGTH
            ):
                segments.append(
                    {
                        "source_id": source_id,
                        "source_place": segment_idx * SEGMENT_LENGTH,
                        "paths": list(group),
                    }
                )
        yield pa.RecordBatch.from_pylist(segments, _SEGMENTS_SCHEMA)


def _remove_repeated_words(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in chunk_batches(batches):
        hasher = _SpanHasher(rows, k)
        has_id = rows["doc_id"].is_valid().to_pylist()
        words, paths = hasher.words, rows["paths"]
        is_repeat = np.zeros(len(words), bool)
        candidate_columns = (
            column.to_pylist()
            for column in (pc.list_parent_indices(paths), *paths.flatten().flatten())
        )
        for row, position, num_edges, digest in zip(*candidate_columns):
            if has_id[row] and hasher.digest(row, position, num_edges) == digest:
                is_repeat[
                    hasher.start(row, position) : hasher.start(
                        row, position + num_edges
                    )
                ] = True

        # Walks include only the first occurrence of each edge in a text, so propagate its flag to later occurrences.
        starts, window_ids = words.repeated_windows(k)
        is_repeat[starts] = np.isin(window_ids, window_ids[is_repeat[starts]])
        removed = words.covered(np.flatnonzero(is_repeat), k)
        counts = {"n_words": words.counts, "n_removed": words.per_text(removed)}
        yield pa.record_batch(
            {"doc_id": rows["doc_id"], **counts, "text": words.joined(~removed)}
        )
