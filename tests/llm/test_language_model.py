"""Tests for the context-tree weighting model and the unigram baseline."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dockpulse.llm import context_tree, language_model, parcels, queries
from tests.llm.corpora import (
    create_corpus_df,
    get_executed_plan,
    make_edge_case_rows,
    generate_text,
)


def get_byte_ngrams(text: str | None, depth: int) -> list[bytes]:
    padded = b"\n" * depth + b" ".join((text or "").encode().lower().split()) + b"\n"
    return [padded[start : start + depth + 1] for start in range(len(padded) - depth)]


def log_weighted(ngrams: list[bytes], depth: int) -> float:
    """Compute the natural log of the reference block probability from sequential Krichevsky-Trofimov estimates."""
    counts = defaultdict(Counter)
    log_kt = defaultdict(float)
    for ngram in ngrams:
        bits = f"{ngram[-1]:08b}"
        for bit_index, bit in enumerate(bits):
            for node in (
                (bits[:bit_index], ngram[start:-1]) for start in range(depth + 1)
            ):
                log_kt[node] += math.log(
                    (counts[node][bit] + 0.5) / (counts[node].total() + 1)
                )
                counts[node][bit] += 1
    log_children = defaultdict(float)
    for bit_prefix, context in sorted(log_kt, key=lambda node: -len(node[1])):
        node_log_kt = log_kt[bit_prefix, context]
        low, high = sorted(
            [
                node_log_kt,
                (
                    log_children[bit_prefix, context]
                    if len(context) < depth
                    else node_log_kt
                ),
            ]
        )
        log_children[
            (bit_prefix, context[1:]) if context else "all"
        ] += high + math.log((1 + math.exp(low - high)) / 2)
    return log_children["all"]


@pytest.mark.parametrize(("depth", "fan_out"), [(2, 2), (4, 4096)])
def test_scores_match_per_byte_change_in_log_block_probability(
    spark, monkeypatch, depth, fan_out
):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", fan_out)
    rows = [
        (0, "abab abab Abab"),
        (1, "bé bé  abba"),
        (2, None),
        (3, "abab abab"),
        (4, "ab xyz é"),
        (5, ""),
    ]
    train_ngrams = [
        ngram
        for doc_id, text in rows
        if doc_id < 4
        for ngram in get_byte_ngrams(text, depth)
    ]
    train_log_prob = log_weighted(train_ngrams, depth)
    scored = language_model.score_documents(
        create_corpus_df(spark, rows), F.col("doc_id") >= 4, depth, shard_bytes=100
    )
    for row in scored.collect():
        ngrams = get_byte_ngrams(rows[row.doc_id][1], depth)
        expected = sum(
            log_weighted([*train_ngrams, ngram], depth) - train_log_prob
            for ngram in ngrams
        )
        assert row.score == pytest.approx(expected / math.log(10))
        assert row.bits_per_byte == pytest.approx(-expected / math.log(2) / len(ngrams))


def test_probabilities_sum_to_one_in_seen_and_unseen_contexts(spark):
    counts = Counter(get_byte_ngrams(generate_text(1, 3000), 3))
    contexts = [b"a b", b"?ba", b"???"]
    counts.update(
        {context + bytes([byte]): 0 for context in contexts for byte in range(256)}
    )
    rows = [(int.from_bytes(ngram, "little"), count) for ngram, count in counts.items()]
    code_lengths = dict(
        context_tree.code_lengths(
            spark.createDataFrame(rows, "gram long, count long"), 3
        ).collect()
    )
    for context in contexts:
        ngrams = (
            int.from_bytes(context + bytes([byte]), "little") for byte in range(256)
        )
        assert sum(2 ** -code_lengths[ngram] for ngram in ngrams) == pytest.approx(1)


def test_baseline_matches_brute_force_on_edge_cases(spark, folder_of):
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(doc_id, 50)) for doc_id in range(100, 130)
    ]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    } - {None}
    tokenized_docs = [
        (doc_id, doc_id in held_out_ids, (text or "").encode().lower().split())
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for _, held_out, words in tokenized_docs
        if not held_out
        for token in [*words, "end"]
    )
    expected = Counter()
    for doc_id, held_out, words in tokenized_docs:
        freqs = [counts[token] for token in [*words, "end"]]
        score = sum(math.log10(count + 1) for count in freqs) - len(freqs) * math.log10(
            counts.total() + len(counts) + 1
        )
        expected[
            doc_id,
            held_out,
            len(freqs),
            sum(map(bool, freqs)),
            counts.total(),
            round(score, 4),
        ] += 1
    scored = queries.language_model_scores(spark, folder_of(documents=rows)).collect()
    assert Counter((*row[:5], round(row.base_score, 4)) for row in scored) == expected
    assert all(-math.inf < row.score < 0 for row in scored)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored = language_model.score_documents(
        create_corpus_df(spark, [(1, "a b"), (2, None)]), F.lit(True)
    )
    assert {
        (row.n_known, row.base_score, row.bits_per_byte) for row in scored.collect()
    } == {(0, 0.0, 8.0)}


def test_compresses_held_out_documents_and_scans_text_once(spark, sample_dir):
    scored = queries.language_model_scores(spark, sample_dir)
    assert (
        sum(
            "FileScan" in line and "text#" in line
            for line in get_executed_plan(scored).splitlines()
        )
        == 1
    )
    bits_per_byte = sorted(
        row.bits_per_byte for row in scored.collect() if row.held_out
    )
    assert bits_per_byte[len(bits_per_byte) // 2] < 2.6
