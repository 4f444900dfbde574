"""Tests for substring deduplication."""

import random

import pytest
from pyspark.sql import functions as F

from dockpulse.llm import de_bruijn, parcels, queries, repeats
from tests.llm.corpora import (
    Rows,
    to_multiset,
    create_corpus_df,
    get_executed_plan,
    make_edge_case_rows,
    generate_text,
    get_word_ngrams,
    split_words,
)
from tests.support import settings


def compute_expected_rows(rows: Rows, k: int) -> list[tuple]:
    min_doc_id_by_ngram, results = {}, []
    for doc_id, text in rows:
        for ngram in (
            get_word_ngrams(split_words(text), k) if doc_id is not None else []
        ):
            min_doc_id_by_ngram[ngram] = min(
                min_doc_id_by_ngram.get(ngram, doc_id), doc_id
            )
    for doc_id, text in rows:
        words = split_words(text)
        ngrams = enumerate(get_word_ngrams(words, k) if doc_id is not None else [])
        removed_positions = {
            start + offset
            for start, ngram in ngrams
            if min_doc_id_by_ngram[ngram] < doc_id
            for offset in range(k)
        }
        deduplicated_text = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append(
            (doc_id, len(words), len(removed_positions), deduplicated_text.decode())
        )
    return results


def test_edge_cases_and_long_passages_match_brute_force(spark):
    rows = make_edge_case_rows() + [
        (
            20,
            f"{generate_text(9, 3)} {generate_text(5, 2000)} {generate_text(5, 13)} {generate_text(9, 1)} {generate_text(5, 12)}",
        )
    ]
    assert to_multiset(
        repeats.remove_repeats(create_corpus_df(spark, rows), bucket_bytes=50_000)
    ) == to_multiset(compute_expected_rows(rows, 13))


@pytest.mark.parametrize(("k", "fan_out"), [(13, 4096), (4, 3)])
def test_dense_graph_matches_brute_force_across_blocks_and_fan_out_limits(
    spark, monkeypatch, k, fan_out
):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(de_bruijn, "BLOCK_BYTES", 2000)
    rng = random.Random(k)
    vocabulary = "ab" if k == 13 else "abcdefghij"
    rows = [
        (doc_id, " ".join(rng.choices(vocabulary, k=rng.randint(0, 90))))
        for doc_id in range(200)
    ]
    rows += [
        (
            doc_id,
            f"{generate_text(doc_id, doc_id % 3)} {generate_text(1, 10 + doc_id % 50)}",
        )
        for doc_id in range(200, 320)
    ]
    rng.shuffle(rows)
    assert to_multiset(
        repeats.remove_repeats(create_corpus_df(spark, rows), k, bucket_bytes=6000)
    ) == to_multiset(compute_expected_rows(rows, k))


def test_repeated_walks_use_lowest_doc_id_as_source(spark):
    rows = [
        (9, f"x y {generate_text(1, 40)}"),
        (7, generate_text(1, 30)),
        (8, generate_text(1, 20)),
        (3, f"z {generate_text(1, 40)}"),
    ]
    documents_df = create_corpus_df(spark, rows, partitions=2).withColumn(
        "origin", F.lit(0).cast("long")
    )
    assert to_multiset(de_bruijn.repeated_walks(documents_df, 13, 1)) == to_multiset(
        [(7, 0, 18, 3, 1), (8, 0, 8, 3, 1), (9, 2, 28, 3, 1)]
    )


def test_ignores_walk_that_does_not_match_source_text(spark, monkeypatch):
    false_positive_df = spark.createDataFrame(
        [(2, 0, 5, 1, 0)], list(de_bruijn.WALK_COLUMNS)
    )
    monkeypatch.setattr(repeats, "repeated_walks", lambda *_: false_positive_df)
    result_df = repeats.remove_repeats(
        create_corpus_df(spark, [(1, generate_text(1, 30)), (2, generate_text(2, 30))])
    )
    assert to_multiset(result_df.select("doc_id", "n_removed")) == to_multiset(
        [(1, 0), (2, 0)]
    )


def test_shuffles_text_column_once(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(queries.repeated_passages(spark, sample_dir))
    assert (
        sum("FileScan" in line and "text#" in line for line in plan.splitlines()) == 1
    )
