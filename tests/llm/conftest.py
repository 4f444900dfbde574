"""Fixtures for the corpus operator tests."""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from dockpulse.llm.tokens import DEFAULT_TOKENIZER
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES

SCHEMAS = {
    "documents": pa.schema([("doc_id", pa.int64()), ("text", pa.string())]),
    "labels": pa.schema(
        [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())]
    ),
    "benchmark": pa.schema([("item_id", pa.int64()), ("text", pa.string())]),
}


@pytest.fixture
def folder_of(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes rows to the three tables in a new folder, adding columns with conflicting names."""

    def write_tables(**rows_by_table: list[tuple]) -> str:
        corpus_dir = tmp_path_factory.mktemp("corpus")
        for name, schema in SCHEMAS.items():
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])],
                schema,
            )
            for column in (
                column
                for column in CONFLICTING_COLUMN_NAMES
                if column not in schema.names
            ):
                table = table.append_column(
                    column, pa.array([column] * len(table), pa.string())
                )
            pq.write_table(table, corpus_dir / f"{name}.parquet")
        return str(corpus_dir)

    return write_tables


@pytest.fixture(scope="session")
def tokenize() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls the ``tokenizers`` library directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
