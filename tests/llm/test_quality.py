"""Tests for document statistics, boosted trees and quality classification."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dockpulse.llm import quality, queries
from dockpulse.llm.batches import Words
from dockpulse.llm.boosting import fit_forest
from tests.llm.corpora import (
    to_multiset,
    make_edge_case_rows,
    generate_text,
    get_word_ngrams,
    split_words,
)


def find_repeated_ngram_starts(words: list, ngram_size: int) -> list[int]:
    ngrams = get_word_ngrams(words, ngram_size)
    counts = Counter(ngrams)
    return [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]


def compute_expected_row(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_repeated_words = len(
        {
            start + offset
            for start in find_repeated_ngram_starts(words, 8)
            for offset in range(8)
        }
    )
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len(b"".join(words).decode()),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("ab \n", max_size=60), min_size=1, max_size=4), st.integers(1, 13)
)
def test_repeated_ngrams_are_exact_and_respect_document_boundaries(texts, ngram_size):
    words = Words(pa.array(["skipped", *texts])[1:])
    expected = [
        offset + start
        for offset, text in zip(words.offsets, texts)
        for start in find_repeated_ngram_starts(split_words(text), ngram_size)
    ]
    assert words.repeated_windows(ngram_size)[0].tolist() == expected


def test_edge_cases_match_brute_force_and_only_hard_thresholds_apply_without_labels(
    spark, folder_of
):
    repeated_text = f"{generate_text(7, 15)} x {generate_text(7, 15)} "
    boundary_texts = [
        repeated_text + generate_text(8, 69),
        repeated_text + generate_text(8, 68),
        generate_text(9, 19),
        generate_text(9, 20),
        "a\n \na\n a\n \na\n#<",
    ]
    rows = make_edge_case_rows() + list(enumerate(boundary_texts, 100))
    results = queries.quality_verdicts(
        spark, folder_of(documents=rows, labels=[(None, 0, 0), (1, None, 0)])
    ).collect()
    assert to_multiset(row[:7] for row in results) == to_multiset(
        compute_expected_row(*row) for row in rows
    )
    assert all(row.kept != row.base_failed and row.score == 0.5 for row in results)
    assert {row.doc_id for row in results if row.kept} & {100, 101, 102, 103} == {
        100,
        103,
    }


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 3))
    labels = (
        np.sin(9 * features[:, 0])
        + np.cos(9 * features[:, 1])
        + np.sin(9 * features[:, 2])
        > 0
    ).astype(int)
    forest = fit_forest(features, labels, np.array([1, -1, 0]))

    def compute_probability_deltas(feature_index: int) -> np.ndarray:
        feature_grid = np.repeat(features[:100], 50, axis=0)
        feature_grid[:, feature_index] = np.tile(np.linspace(0, 1, 50), 100)
        return np.diff(forest.probabilities(feature_grid).reshape(100, 50))

    assert (
        compute_probability_deltas(0).min() >= -1e-12
        and compute_probability_deltas(0).max() > 0
    )
    assert (
        compute_probability_deltas(1).max() <= 1e-12
        and compute_probability_deltas(1).min() < 0
    )
    assert compute_probability_deltas(2).min() < 0 < compute_probability_deltas(2).max()


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((3000, 2))
    labels = ((features[:, 0] > 0.4) ^ (features[:, 1] > 0.7)).astype(int)
    forest = fit_forest(features[:2000], labels[:2000], np.zeros(2, int))
    assert (
        np.mean((forest.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.97
    )


def test_held_out_accuracy_exceeds_hard_threshold_baseline(spark, sample_dir):
    documents_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    predictions_df = quality.classify_quality(
        documents_df, labels_df.where("doc_id % 3 > 0"), max_training_rows=250
    )
    held_out = predictions_df.join(
        labels_df.where("doc_id % 3 = 0"), "doc_id"
    ).collect()
    accuracy = np.mean([row.kept == row.quality for row in held_out])
    assert accuracy >= 0.95
    assert accuracy > np.mean([row.base_failed != row.quality for row in held_out])
