"""Tests for positive-unlabelled learning and toxicity scoring. The insults are synthetic nonsense words."""

import zlib
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pytest

from dockpulse.llm import corpus, queries, toxicity
from dockpulse.llm.boosting import sigmoid
from dockpulse.llm.positive_unlabelled import SparseExamples, fit_weights
from tests.llm.corpora import (
    to_multiset,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def make_toxicity_rows() -> list[tuple[int, str]]:
    """Build rows where every fifth text ends with three insults that share a stem and have generated suffixes."""
    insults = {
        doc_id: [f"Zork{suffix}!" for suffix in generate_text(-doc_id - 900, 3).split()]
        for doc_id in range(100, 500)
    }
    return [
        (
            doc_id,
            " ".join([generate_text(doc_id, 80), *insults[doc_id] * (doc_id % 5 == 0)]),
        )
        for doc_id in insults
    ]


def test_class_prior_prevents_treating_unlabelled_positives_as_negatives():
    positives = SparseExamples(20, np.arange(20), np.zeros(20, int), np.ones(20))
    unlabelled = SparseExamples(1000, np.arange(300), np.zeros(300, int), np.ones(300))

    def fit_and_score(prior: float) -> float:
        return sigmoid(fit_weights(positives, unlabelled, 1, prior, bias=-4.0)[0] - 4.0)

    assert fit_and_score(0.3) > 0.9
    assert fit_and_score(20 / 1020) < 0.1


@pytest.mark.parametrize("tolerance", [0, 0.2])
def test_non_negative_risk_correction_prevents_overfitting_to_positives(tolerance):
    positives = SparseExamples(20, np.arange(20), np.zeros(20, int), np.ones(20))
    unlabelled = SparseExamples(1000, np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    (weight,) = fit_weights(
        positives, unlabelled, 1, 0.3, bias=-4.0, tolerance=tolerance
    )
    assert sigmoid(weight - 4.0) < tolerance + 0.1


def test_model_generalizes_from_few_labelled_positives(spark):
    rows = make_toxicity_rows() + make_edge_case_rows()
    documents_df = create_corpus_df(spark, rows)
    labels_df = spark.createDataFrame(
        [(doc_id, 1) for doc_id in range(100, 500, 15)] * 2, "doc_id long, toxic int"
    )
    filtered_df = toxicity.remove_toxic(
        documents_df,
        toxicity.train_toxicity(documents_df, labels_df, prior=0.2, max_unlabelled=300),
    )
    assert filtered_df.columns == documents_df.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        row for row in rows if "Zork" not in (row[1] or "")
    )


def test_held_out_labels_do_not_affect_scores(spark, folder_of):
    rows = make_toxicity_rows() + make_edge_case_rows()
    labels = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(100, 500, 2)] + [
        (None, 1, 1),
        (101, None, None),
    ]
    flipped_labels = [
        (doc_id, 1, int(not toxic) if is_held_out(doc_id) else toxic)
        for doc_id, _, toxic in labels
    ]
    scores = queries.toxicity_scores(
        spark, folder_of(documents=rows, labels=labels)
    ).collect()
    assert to_multiset(scores) == to_multiset(
        queries.toxicity_scores(
            spark, folder_of(documents=rows[::-1], labels=flipped_labels)
        )
    )
    expected = [
        (doc_id, is_held_out(doc_id), int("Zork" in (text or "")))
        for doc_id, text in rows
    ]
    assert to_multiset(
        (row.doc_id, row.held_out, row.predicted) for row in scores
    ) == to_multiset(expected)


def test_scores_depend_only_on_bias_without_positive_labels(spark, folder_of):
    scores = queries.toxicity_scores(
        spark, folder_of(documents=make_edge_case_rows(), labels=[(1, 1, 0)])
    ).collect()
    assert [row.score for row in scores] == pytest.approx(
        [sigmoid(toxicity.BIAS)] * len(make_edge_case_rows())
    )


def test_held_out_recall_and_false_positive_rate(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    rows = (
        queries.toxicity_scores(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.65
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.02


def test_removes_long_document_only_if_it_contains_toxic_passage(spark, sample_dir):
    documents_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.train_toxicity(documents_df, labels_df)
    rows = (
        documents_df.join(labels_df, "doc_id")
        .withColumn("score", model.score())
        .orderBy("doc_id")
        .collect()
    )
    correctly_classified = [
        row for row in rows if row.toxic == (row.score >= toxicity.THRESHOLD)
    ]
    toxic_passage = " ".join(
        row.text for row in correctly_classified if row.toxic
    ).split()[:1500]
    clean_rows, toxic_rows = [], []
    for doc_id, language in enumerate(["de", "es", "fr"]):
        words = " ".join(
            row.text
            for row in correctly_classified
            if row.lang == language and not row.toxic
        ).split()
        words = list(islice(cycle(words), 50_000))
        clean_rows.append((doc_id, " ".join(words)))
        toxic_rows.append(
            (doc_id + 10, " ".join(words[:30_000] + toxic_passage + words[30_000:]))
        )
    filtered_df = toxicity.remove_toxic(
        create_corpus_df(spark, clean_rows + toxic_rows), model
    )
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset([(0,), (1,), (2,)])


def test_score_uses_densest_window_regardless_of_position_or_text_length(spark):
    stems, _, _ = toxicity._extract_stems(pa.array(["zrk"]))
    model = toxicity.ToxicityModel(stems, np.array([3.0]))
    sparse_rows = [(3, ("zrk " + "né " * 499) * repeats) for repeats in (3, 4, 100)]
    dense_rows = [
        (40, "né " * position + "zrk " * 40 + "né " * (5000 - position))
        for position in (0, 730, 1480, 4480, 5000)
    ]
    for term_count, score in (
        create_corpus_df(spark, sparse_rows + dense_rows)
        .select("doc_id", model.score())
        .collect()
    ):
        assert score == pytest.approx(
            sigmoid(toxicity.BIAS + 3 * np.log1p(term_count * 300 / 1550))
        )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        corpus.bounded_sample(
            spark.range(0, 5000, 1, num_partitions).toDF("doc_id"), 100, "salt"
        )
        for num_partitions in (1, 7)
    ]
    assert to_multiset(samples[0]) == to_multiset(samples[1])
    assert samples[0].count() == 100
