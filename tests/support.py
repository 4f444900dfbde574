"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from dockpulse import check_sql
from dockpulse.schemas import COLUMNS, ddl
from dockpulse.sources.filesystem import Folder

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _to_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in COLUMNS[table].items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the schema of ``table``. Missing columns are filled with null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), ddl(table))


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows as one Parquet file with the schema of ``table``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder``. Omitted tables are written empty."""
    for name in COLUMNS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def run_reference_query(folder: str, name: str) -> list[dict]:
    """Run the reference query ``name`` in DuckDB against the tables in ``folder``."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for table in COLUMNS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        cursor = connection.execute(check_sql.build_query(name))
        columns = [column for column, *_ in cursor.description]
        return [dict(zip(columns, row)) for row in cursor.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def select_columns(row: Mapping, *columns: str) -> dict:
    """Return only the given columns of a row."""
    return {name: row[name] for name in columns}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def stop_before_commit(after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits, then inject and expect a worst-case failure: data fully written but not committed."""
    create_text = Folder.create_text
    allowed_commits = iter(range(after))

    def create_text_or_fail(*args) -> None:
        if next(allowed_commits, None) is None:
            raise OSError("simulated stop")
        create_text(*args)

    with patch.object(Folder, "create_text", create_text_or_fail), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows are equal, ignoring order. The float tolerance only allows for summation-order differences."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert (
            got.keys() == wanted.keys()
        ), f"columns {list(got)} instead of {list(wanted)}"
        assert all(
            _values_equal(got[name], wanted[name]) for name in got
        ), f"{got} instead of {wanted}"


def _sort_key(row: dict) -> list[str]:
    exact_values = [
        repr(row[name])
        for name in sorted(row)
        if not isinstance(row[name], float | list)
    ]
    return exact_values + [
        f"{row[name] + 0.0:.6g}" for name in sorted(row) if isinstance(row[name], float)
    ]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_equal, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted and type(got) is type(wanted)
