"""Tests for detecting license phrases and edited license notices."""

import random
import re

from dockpulse.llm import licenses, queries
from dockpulse.llm.license_templates import NOTICES, PHRASES, Template
from tests.llm.corpora import (
    to_multiset,
    create_corpus_df,
    get_executed_plan,
    make_edge_case_rows,
    generate_text,
)


def compute_expected_row(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    matches = [
        (start, phrase.label)
        for phrase in PHRASES
        for phrase_words in [phrase.text.encode().split()]
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_phrases_match_brute_force_without_python_udfs(spark, folder_of):
    rng = random.Random(0)
    fragments = [
        "CC ",
        "by-",
        "cc_BY ",
        "All rights",
        " reserved.",
        "general\npublic ",
        "License ",
        "é",
        "lİcense ",
        " ",
    ]
    rows = make_edge_case_rows() + [
        (100 + i // 2, "".join(rng.choices(fragments, k=30))) for i in range(200)
    ]
    rows += [
        (50, "cc by " * 3000),
        (None, "cc by"),
        (None, "cc by"),
        (51, "cc"),
        (52, "by all rights"),
    ]
    report_df = queries.license_report(spark, folder_of(documents=rows))
    assert not re.search("Python|Pandas|Arrow|RDD", get_executed_plan(report_df))
    assert to_multiset(row[:6] for row in report_df.collect()) == to_multiset(
        compute_expected_row(*row) for row in rows
    )
    assert all(
        row.labels == row.base_labels and row.score == (row.n_base > 0)
        for row in report_df.collect()
    )


def test_detects_every_notice_embedded_in_text(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id, 40)}\n{notice.text}.\n{generate_text(0, 5)}")
        for doc_id, notice in enumerate(NOTICES)
    ]
    for row in licenses.scan_licenses(create_corpus_df(spark, rows), NOTICES).collect():
        assert [
            (span.template, span.first_word, span.last_word, span.score)
            for span in row.spans
        ] == [(row.doc_id, 40, row.n_words - 6, 1.0)]


def test_merges_nearby_diagonals_and_verifies_spans(spark):
    words = generate_text(1, 20).split()
    words_by_doc = {
        0: [*words[:7], "added", "words", *words[7:13], *words[14:]],
        1: [*words[:5], "other", words[6], "words", *words[8:]],
        2: [*words[:10], generate_text(2, 30), *words[10:]],
        3: [*words[:17], "other", *words[18:]],
        4: [*words, generate_text(3, 5), *words],
    }
    documents_df = create_corpus_df(
        spark,
        [(doc_id, " ".join(doc_words)) for doc_id, doc_words in words_by_doc.items()],
    )
    results = licenses.scan_licenses(
        documents_df, [Template("made-up", " ".join(words), words[17])]
    ).collect()
    assert {
        row.doc_id: [
            (span.first_word, span.last_word, span.score) for span in row.spans
        ]
        for row in results
    } == {
        0: [(0, 20, 0.95)],
        1: [(0, 19, 0.9)],
        2: [],
        3: [],
        4: [(0, 19, 1.0), (25, 44, 1.0)],
    }


def test_handles_long_text_with_many_matches(spark):
    result_df = licenses.scan_licenses(
        create_corpus_df(spark, [(1, "CC BY and so on, and so forth. " * 60_000)])
    )
    assert result_df.selectExpr("n_words", "size(spans)").collect() == [
        (480_000, 60_000)
    ]
