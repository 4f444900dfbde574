"""Tests for tokenization, cost-balanced sequence packing and best-fit token shards."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dockpulse.llm import packing, queries, token_shards
from dockpulse.llm.tokens import Encoder
from tests.llm.corpora import (
    create_corpus_df,
    get_executed_plan,
    make_edge_case_rows,
    generate_text,
)

LENGTHS = st.lists(st.integers(1, 150), max_size=60)


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder()


def count_token_positions(chunks) -> Counter:
    """Count each (doc_id, position, token_id) in the given (doc_id, start, token_ids) chunks."""
    return Counter(
        (doc_id, position, int(token))
        for doc_id, start, ids in chunks
        for position, token in enumerate(ids, start)
    )


@settings(database=None, deadline=None, max_examples=400)
@given(text=st.text() | st.text("as'1é. \n\t  \x1c\x85"))
def test_fast_encoder_matches_reference_tokenizer(encoder, tokenize, text):
    assert [*encoder.encode(text), 1] == tokenize(text)


@pytest.mark.parametrize(
    "text", ["a<|endoftext|>b", " " * 1_100_000 + "a", "ab" * 100_000], ids=len
)
def test_encodes_special_tokens_and_long_character_runs(encoder, tokenize, text):
    assert [*encoder.encode(text), 1] == tokenize(text)


def test_encoder_supports_other_tokenizer_types():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Some  MIXED text, déjà vu"
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert Encoder(path).encode(text).tolist() == expected


@settings(database=None, deadline=None)
@given(LENGTHS, st.integers(8, 64))
def test_balancing_matches_linear_search_for_lowest_cost_sequence(lengths, capacity):
    cost = packing.AttentionCost(1, 0.25)
    sequences = [
        [0.0, 0, sequence_id] for sequence_id in range(-(-sum(lengths) // capacity))
    ]
    pending = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    expected = []
    while pending:
        neg_length, doc_index, start = pending.pop(pending.index(min(pending)))
        candidates = [
            sequence for sequence in sequences if sequence[1] - neg_length <= capacity
        ]
        target = (
            min(candidates)
            if candidates
            else min(sequences, key=lambda sequence: (sequence[1], sequence))
        )
        chunk_length = min(-neg_length, capacity - target[1])
        expected.append((doc_index, start, chunk_length, target[2], target[1]))
        target[:2] = target[0] + cost(chunk_length), target[1] + chunk_length
        pending += [(neg_length + chunk_length, doc_index, start + chunk_length)] * (
            chunk_length < -neg_length
        )
    assert sorted(packing.balance_sequences(lengths, capacity, cost)) == sorted(
        expected
    )


def test_quadratic_cost_term_changes_sequence_assignment():
    def get_last_doc_sequence(cost: packing.AttentionCost) -> int:
        return next(
            chunk.sequence
            for chunk in packing.balance_sequences([7, 4, 4, 2], 10, cost)
            if chunk.document == 3
        )

    assert get_last_doc_sequence(packing.AttentionCost(1, 0)) == 0
    assert get_last_doc_sequence(packing.AttentionCost(1, 1)) == 1


def test_packs_every_token_exactly_once_without_gaps(spark, tokenize):
    rows = make_edge_case_rows() + [
        (100 + i, generate_text(i, 37 * i)) for i in range(40)
    ]
    chunks = packing.with_checksum(
        packing.pack_balanced(create_corpus_df(spark, rows), pool_tokens=30_000)
    ).collect()
    actual = count_token_positions(
        (chunk.doc_id, chunk.start, np.frombuffer(chunk.ids, "<u4")) for chunk in chunks
    )
    assert actual == count_token_positions(
        (doc_id, 0, tokenize(text)) for doc_id, text in rows
    )
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (chunk.offset, 4 * chunk.length) == (
            sequence_lengths[chunk.sequence_id],
            len(chunk.ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(chunk.ids)
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == 2048


def test_packs_sample_efficiently_without_shuffle(spark, sample_dir):
    chunks_df = queries.balanced_sequences(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(chunks_df)
    num_tokens, num_sequences = chunks_df.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert num_tokens / (2048 * num_sequences) > 0.99


@settings(database=None, deadline=None)
@given(LENGTHS, st.integers(8, 64))
def test_segment_tree_matches_linear_search_for_best_fit(lengths, capacity):
    segments = [
        (min(capacity, size - start), doc_index, start)
        for doc_index, size in enumerate(lengths)
        for start in range(0, size, capacity)
    ]
    free_space_by_row, expected = [], []
    for length, doc_index, start in sorted(segments, key=lambda segment: -segment[0]):
        free_space, row = min(
            (free_space, row)
            for row, free_space in enumerate([*free_space_by_row, capacity])
            if free_space >= length
        )
        free_space_by_row[row : row + 1] = [free_space - length]
        expected.append((row, capacity - free_space, doc_index, start, length))
    assert token_shards.best_fit_decreasing(lengths, capacity) == sorted(expected)


@pytest.mark.parametrize("pad_id", [0, 70_000])
def test_shards_round_trip(spark, tokenize, tmp_path, pad_id):
    rows = make_edge_case_rows() + [
        (100 + i, generate_text(i, random.Random(i).randint(1, 90))) for i in range(80)
    ]
    path = str(tmp_path / "with space")
    manifest = token_shards.write_token_shards(
        create_corpus_df(spark, rows),
        path,
        capacity=100,
        pad_id=pad_id,
        shard_tokens=5000,
    ).toPandas()
    actual = []
    for shard_name, segments in manifest.groupby("shard"):
        shard = token_shards.read_shard(path, shard_name)
        positions = shard.position_ids()
        is_padding = np.ones(shard.input_ids.shape, bool)
        for segment in segments.itertuples():
            segment_slice = np.s_[
                segment.row, segment.offset : segment.offset + segment.length
            ]
            actual.append(
                (segment.doc_tokens, segment.start, shard.input_ids[segment_slice])
            )
            is_padding[segment_slice] = False
            assert positions[segment_slice].tolist() == list(range(segment.length))
            assert (
                zlib.crc32(shard.input_ids[segment_slice].astype("<u4"))
                == segment.ids_crc32
            )
            assert segment.length == min(100, segment.doc_tokens - segment.start)
        assert (shard.input_ids[is_padding] == pad_id).all()
        assert shard.cu_seqlens.tolist() == [
            *np.flatnonzero(positions == 0),
            positions.size,
        ]
    assert count_token_positions(actual) == count_token_positions(
        (len(ids), 0, ids) for ids in (tokenize(text) for _, text in rows)
    )


def test_manifest_lists_every_input_row_by_doc_id(spark, folder_of, tokenize):
    manifest_df = queries.token_shard_manifest(
        spark, folder_of(documents=make_edge_case_rows())
    ).where("start = 0")
    expected = Counter(
        (doc_id, len(tokenize(text))) for doc_id, text in make_edge_case_rows()
    )
    assert (
        Counter((row.doc_id, row.doc_tokens) for row in manifest_df.collect())
        == expected
    )
