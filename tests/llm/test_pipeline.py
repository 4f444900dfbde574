"""Tests for the corpus pipeline and behaviour shared by all corpus queries. Insults and addresses are synthetic."""

from collections import Counter

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from dockpulse import check_sql
from dockpulse.llm import queries
from dockpulse.session import materialize
from tests.llm.corpora import to_multiset, make_edge_case_rows, generate_text


def test_each_stage_processes_previous_stage_output(spark, folder_of, tokenize):
    toxic_ids = range(100, 400, 6)
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(doc_id, 70) + " zorkish" * 3 * (doc_id in toxic_ids))
        for doc_id in range(100, 400)
    ]
    rows += [
        (500, f"{generate_text(500, 40)} {generate_text(900, 20)}"),
        (501, f"{generate_text(501, 40)} a@b.example"),
    ]
    labels = [(doc_id, 1, int(doc_id in toxic_ids)) for doc_id in range(100, 250)]
    data_dir = folder_of(
        documents=rows, labels=labels, benchmark=[(1, generate_text(900, 20))]
    )

    documents_df, dropped_by_stage = (
        queries.read_table(spark, data_dir, "documents"),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, documents_df, data_dir))
        assert output_df.dtypes == documents_df.dtypes
        dropped_by_stage[name] = Counter(
            row[0]
            for row in (
                to_multiset(documents_df.select("doc_id"))
                - to_multiset(output_df.select("doc_id"))
            ).elements()
        )
        documents_df = output_df
    assert dropped_by_stage == {
        "toxicity": Counter(toxic_ids),
        "near_dedup": Counter([3, 4, 7, 7, None, None, 13, 2**63 - 1]),
        "decontamination": Counter([500]),
        "pii": Counter(),
    }

    chunks = corpus_pipeline.STAGES[-1][1](spark, documents_df, data_dir).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        len(tokenize(row.text)) for row in documents_df.collect()
    )
    redacted_token_bytes = b"".join(
        chunk.ids for chunk in sorted(chunk for chunk in chunks if chunk.doc_id == 501)
    )
    assert np.frombuffer(redacted_token_bytes, "<u4").tolist() == tokenize(
        f"{generate_text(501, 40)} [EMAIL]"
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["no rows", "only nulls"])
@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.balanced_sequences,
        queries.token_shard_manifest,
        queries.simhash_classes,
        queries.license_report,
        queries.personal_data_report,
        queries.repeated_passages,
        queries.benchmark_contamination,
        queries.language_model_scores,
        corpus_pipeline.run,
    ],
)
def test_queries_handle_empty_and_all_null_tables(spark, folder_of, query, rows):
    assert [
        row.doc_id for row in query(spark, folder_of(documents=rows)).collect()
    ] == [None] * len(rows)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_verdicts, "quality_statistics"),
        (queries.repeated_passages, "repeated_passages"),
    ],
)
def test_queries_match_duckdb_reference(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(check_sql.build_query(statement))
        assert to_multiset(
            query(spark, sample_dir).select(*expected.columns)
        ) == to_multiset(expected.fetchall())
