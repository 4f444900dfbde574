"""Language-model scoring with byte-level context-tree weighting (CTW) and a word-level unigram baseline.

Both models grow with the corpus, so neither is broadcast. They share one lookup table, keyed by words and byte grams
and hash-partitioned into buckets. Each document shard requests its distinct keys once and is scored using the
responses. A hot key that appears in every document therefore costs only one record per shard.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dockpulse.llm import corpus, parcels
from dockpulse.llm.batches import (
    ROW_BYTES,
    Words,
    byte_windows,
    chunk_batches,
    pad_texts,
    run_starts,
    text_bytes,
)
from dockpulse.llm.context_tree import code_lengths
from dockpulse.session import materialize

# Gram keys are the raw bytes. Word keys are 63 hash bits with the sign bit set. End-of-text counts as a word.
_WORD_FLAG = np.int64(-(1 << 63))
_END_KEY = -1
# Code lengths are shuffled as fixed-point integers so that their sums are independent of summation order.
_FIXED_POINT_SCALE = 1 << 28
_TOTALS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("held_out", pa.bool_()),
        *((name, pa.int64()) for name in ("n_tokens", "n_known", "n_bytes")),
        *((name, pa.float64()) for name in ("log_counts", "bits")),
    ]
)


def score_documents(
    documents_df: DataFrame,
    held_out: Column,
    depth: int = 4,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Train on all rows that are not ``held_out``, using contexts of ``depth`` bytes, and score every row.

    Texts are tokenized into ASCII-lowercased words plus an end-of-text token, so a null or empty text has one token.
    The CTW model encodes the words as UTF-8, separated by spaces and terminated by a line feed. Training rows are not
    deduplicated. With no training data, every byte costs eight bits and ``base_score`` is 0.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens``,
    ``base_score`` (log10 probability under the add-one unigram model), ``score`` (log10 probability under CTW) and
    ``bits_per_byte``. A task holds about ``shard_bytes`` of text in memory, or the keys for that much text.
    """
    texts_df = documents_df.select(
        corpus.doc_id(),
        corpus.sanitized_text(),
        held_out.eqNullSafe(True).alias("held_out"),
    )
    total_bytes = (
        texts_df.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
    )
    # Use an odd bucket count so that a key's bucket depends on all of its bytes.
    num_buckets = total_bytes // shard_bytes | 1
    # Each record pairs a key with a count, a shard id or a value.
    route = parcels.ShuffleRoute(2, num_buckets)

    partial_counts_df = corpus.sort_partitions_deterministically(texts_df).mapInArrow(
        partial(_count_keys, depth, route, shard_bytes), parcels.PARCEL_SCHEMA
    )
    counts_df = materialize(
        parcels.apply_per_bucket(
            route.deliver(partial_counts_df),
            partial(_merge_counts, route),
            "key long, count long",
        )
    )
    words_df = counts_df.where("key < 0")
    grams_df = counts_df.where("key >= 0").withColumnRenamed("key", "gram")
    train_tokens, vocab_size = words_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)
    ).first()
    lengths_df = code_lengths(grams_df, depth).select(
        "gram", F.rint(F.col("bits") * _FIXED_POINT_SCALE).cast("long")
    )
    model_df = (
        words_df.union(lengths_df)
        .toDF("key", "value")
        .withColumn("bucket", F.pmod("key", F.lit(num_buckets)))
    )

    # Both passes over the shards reuse the same shuffle of the texts.
    shards_df = texts_df.withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_buckets))
    )
    requests_df = route.deliver(
        parcels.apply_per_bucket(
            shards_df,
            partial(_build_lookup_requests, depth, route),
            parcels.PARCEL_SCHEMA,
        )
    )
    requests_with_model = parcels.group_by_bucket(requests_df).cogroup(
        parcels.group_by_bucket(model_df)
    )
    responses_df = route.deliver(
        requests_with_model.applyInArrow(
            partial(_resolve_lookup_requests, route), parcels.PARCEL_SCHEMA
        )
    )
    shards_with_responses = parcels.group_by_bucket(shards_df).cogroup(
        parcels.group_by_bucket(responses_df)
    )
    totals_df = shards_with_responses.applyInArrow(
        partial(_score_shard, depth, route), from_arrow_schema(_TOTALS_SCHEMA)
    )
    return totals_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_counts")
            - F.col("n_tokens") * math.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _extract_keys(texts: pa.Array, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the token keys and the byte-gram keys, each with per-text offsets. Every text has at least one of each."""
    words = Words(pc.ascii_lower(texts))
    text_indices = np.arange(len(texts) + 1)
    tokens = np.insert(
        words.hashes.view(np.int64) | _WORD_FLAG, words.offsets[1:], _END_KEY
    )
    # Pad with line feeds to provide context for the first bytes of each text.
    content, offsets = text_bytes(pad_texts(words.joined(), "\n" * depth, "\n"))
    grams = np.delete(
        byte_windows(content, depth + 1),
        (offsets[1:, None] - np.arange(1, depth + 1)).ravel(),
    )
    return [
        (tokens, words.offsets + text_indices),
        (grams, offsets - depth * text_indices),
    ]


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, unique_keys = pd.factorize(keys, size_hint=1 << 16)
    return unique_keys, np.bincount(codes, counts).astype(np.int64)


def _count_keys(
    depth: int,
    route: parcels.ShuffleRoute,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each key's occurrences in the training rows of each block. Keys seen only in held-out rows get 0."""
    for block in chunk_batches(batches, shard_bytes):
        partial_counts = []
        for batch in chunk_batches([block]):
            is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
            partial_counts += [
                _sum_by_key(keys, is_train.repeat(np.diff(offsets)))
                for keys, offsets in _extract_keys(batch["text"], depth)
            ]
        keys, counts = _sum_by_key(*map(np.concatenate, zip(*partial_counts)))
        order = np.argsort(keys)
        yield route.pack(keys[order] % route.buckets, [keys[order], counts[order]])


def _merge_counts(route: parcels.ShuffleRoute, received: pa.Table) -> pa.Table:
    return pa.table(_sum_by_key(*route.unpack(received)), ["key", "count"])


def _build_lookup_requests(
    depth: int, route: parcels.ShuffleRoute, shard: pa.Table
) -> pa.Table:
    key_arrays = [
        pc.unique(keys)
        for batch in chunk_batches(shard.to_batches())
        for keys, _ in _extract_keys(batch["text"], depth)
    ]
    keys = np.sort(np.concatenate(key_arrays))
    keys = keys[run_starts(keys)]
    return pa.table(
        route.pack(
            keys % route.buckets, [keys, np.full(len(keys), shard["bucket"][0].as_py())]
        )
    )


def _resolve_lookup_requests(
    route: parcels.ShuffleRoute, questions: pa.Table, model: pa.Table
) -> pa.Table:
    keys, shard_ids = route.unpack(questions)
    values = model["value"].to_numpy()[
        pd.Index(model["key"].to_numpy()).get_indexer(keys)
    ]
    return pa.table(route.pack(shard_ids, [keys, values]))


def _score_shard(
    depth: int, route: parcels.ShuffleRoute, shard: pa.Table, answers: pa.Table
) -> pa.Table:
    keys, values = route.unpack(answers)
    key_index, scored_batches = pd.Index(keys), []
    for batch in chunk_batches(shard.to_batches()):
        (tokens, token_offsets), (grams, gram_offsets) = _extract_keys(
            batch["text"], depth
        )
        counts = values[key_index.get_indexer(tokens)]
        lengths = values[key_index.get_indexer(grams)]
        totals = [
            np.diff(token_offsets),
            np.add.reduceat(counts > 0, token_offsets[:-1], dtype=np.int64),
            np.diff(gram_offsets),
            np.add.reduceat(np.log10(counts + 1), token_offsets[:-1]),
            np.add.reduceat(lengths, gram_offsets[:-1]) / _FIXED_POINT_SCALE,
        ]
        scored_batches.append(
            pa.record_batch(
                [batch["doc_id"], batch["held_out"], *totals], schema=_TOTALS_SCHEMA
            )
        )
    return pa.Table.from_batches(scored_batches, _TOTALS_SCHEMA)
