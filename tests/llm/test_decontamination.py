"""Tests for benchmark contamination detection using spaced seeds."""

import random
import re
from itertools import combinations

from dockpulse.llm import decontamination, queries
from dockpulse.llm.decontamination import MASKS, MAX_SUBSTITUTIONS, WINDOW
from tests.llm.corpora import (
    to_multiset,
    create_corpus_df,
    get_executed_plan,
    make_edge_case_rows,
    generate_text,
)


def max_matching_words(doc_words: list[str], item_words: list[str]) -> int:
    max_matches = 0
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= i + offset < len(doc_words) and doc_words[i + offset] == word
            for i, word in enumerate(item_words)
        ]
        max_matches = max(
            max_matches,
            *(sum(matches[start : start + WINDOW]) for start in range(len(item_words))),
        )
    return max_matches


def test_masks_tolerate_every_substitution_pattern():
    for substituted in combinations(range(WINDOW), MAX_SUBSTITUTIONS):
        shifted_masks = (
            "0" * start + mask
            for mask in MASKS
            for start in range(WINDOW - len(mask) + 1)
        )
        assert any(
            all(shifted[i : i + 1] != "1" for i in substituted)
            for shifted in shifted_masks
        )


def test_overlaps_match_brute_force(spark):
    rng = random.Random(0)
    items = {
        item_id: generate_text(item_id, rng.randint(11, 30)).split()
        for item_id in range(12)
    }
    texts = {}
    for doc_id in range(250):
        passage = items[doc_id % 12][rng.randint(0, 4) :][: rng.randint(9, 18)]
        edited = [word if rng.random() > 0.12 else "other" for word in passage]
        texts[doc_id] = (
            ["before"] * rng.randint(0, 9) + edited + ["after"] * rng.randint(0, 2)
        )
    match_counts = {
        (doc, item): max_matching_words(texts[doc], items[item])
        for doc in texts
        for item in items
    }
    expected = [
        (*pair, count / WINDOW)
        for pair, count in match_counts.items()
        if count >= WINDOW - MAX_SUBSTITUTIONS
    ]
    assert 50 < len(expected) < 200

    documents = create_corpus_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    )
    benchmark = spark.createDataFrame(
        [(item, " ".join(words)) for item, words in items.items()], ["item_id", "text"]
    )
    overlaps = decontamination.find_overlaps(documents, benchmark)
    assert to_multiset(
        overlaps.select("row.doc_id", "item_id", "similarity")
    ) == to_multiset(expected)


def test_handles_edge_case_documents_and_items_without_python_udfs(spark, folder_of):
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, generate_text(30, 20)),
        (4, generate_text(31, 7)),
        (4, generate_text(31, 7)),
    ]
    contaminated = [
        (1, generate_text(30, 20).upper().replace(" ", ",\n")),
        (None, f"so {generate_text(31, 7)}."),
        (20, generate_text(30, 20)),
    ] * 2
    clean = [
        *make_edge_case_rows(),
        (21, generate_text(31, 6)),
        (22, generate_text(30, 10)),
    ]
    corpus_dir = folder_of(documents=clean + contaminated, benchmark=items)
    report = queries.benchmark_contamination(spark, corpus_dir)
    assert not re.search("Python|Pandas|Arrow|RDD", get_executed_plan(report))
    assert to_multiset(report) == to_multiset(
        [(row[0], False, 0, 0.0) for row in clean]
        + [(row[0], True, 1, 1.0) for row in contaminated]
    )

    documents, benchmark = (
        queries.read_table(spark, corpus_dir, name)
        for name in ("documents", "benchmark")
    )
    decontaminated = decontamination.remove_contaminated(documents, benchmark)
    assert decontaminated.columns == documents.columns
    assert to_multiset(decontaminated.select("doc_id", "text")) == to_multiset(clean)


def test_reports_and_counts_all_items_sharing_a_passage(spark):
    items = [
        (item, f"{generate_text(1, 40)} {generate_text(item, 20)}")
        for item in (11, 12, 13)
    ]
    items += [(item, generate_text(2, 20)) for item in (21, 22, 22, None)]
    texts = [
        generate_text(1, 20),
        generate_text(1, 20),
        generate_text(2, 20),
        f"{generate_text(1, 20)} {generate_text(2, 20)}",
        generate_text(12, 20),
        generate_text(3, 20),
    ]
    expected_ids = [
        (11, 12, 13),
        (11, 12, 13),
        (21, 22, None),
        (11, 12, 13, 21, 22, None),
        (12,),
        (),
    ]
    documents = create_corpus_df(spark, list(enumerate(texts)))
    benchmark = spark.createDataFrame(items, ["item_id", "text"])

    overlaps = decontamination.find_overlaps(documents, benchmark).select(
        "row.doc_id", "item_id"
    )
    assert to_multiset(overlaps) == to_multiset(
        (doc_id, item) for doc_id, ids in enumerate(expected_ids) for item in ids
    )
    report = decontamination.flag_contaminated(documents, benchmark)
    assert to_multiset(report.select("doc_id", "n_items")) == to_multiset(
        enumerate(map(len, expected_ids))
    )


def test_handles_long_document_with_many_matches(spark):
    documents = create_corpus_df(
        spark, [(1, f"{generate_text(2, 80)} {generate_text(1, 20)} " * 3000)]
    )
    overlaps = decontamination.find_overlaps(
        documents,
        spark.createDataFrame([(7, generate_text(1, 20))], ["item_id", "text"]),
    )
    assert overlaps.drop("row").collect() == [(7, 80, 300_000 - 6, 1.0)]
