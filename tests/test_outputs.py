"""Test the side-output tables that queries write in addition to their returned results."""

from collections import Counter
from pathlib import Path

import pytest

from dockpulse import session
from dockpulse.catalog import QUERIES
from dockpulse.sources.store import Store
from tests import plain_python
from tests.support import read_rows, collect_rows


@pytest.fixture
def written(spark, tmp_path: Path, monkeypatch):
    """Provide a function that returns the directory and rows of a table written during the test."""
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))

    def read_output(table: str) -> tuple[Path, list[dict]]:
        (table_dir,) = tmp_path.glob(f"dockpulse/*/{table}")
        return table_dir, collect_rows(Store(spark, str(table_dir.parent)).read(table))

    return read_output


@pytest.mark.parametrize(
    ("name", "table", "column", "most"),
    [
        ("critical_risk", "next_hour_risk", "risk", 1),
        ("occupancy_forecast", "next_hour_forecast", "predicted_pct", 200),
    ],
)
def test_writes_next_hour_predictions(
    spark, sample_dir, written, name, table, column, most
):
    evaluated_station_ids = {
        row.station_id for row in QUERIES[name](spark, sample_dir).collect()
    }
    _, rows = written(table)
    assert (
        len({row["station_id"] for row in rows})
        == len(rows)
        >= 0.7 * len(evaluated_station_ids)
    )
    assert all(0 <= row[column] <= most for row in rows)


def test_cluster_summary_matches_cluster_sizes(spark, sample_dir, written):
    cluster_sizes = Counter(
        row.cluster for row in QUERIES["station_profiles"](spark, sample_dir).collect()
    )
    assert {
        row["cluster"]: row["stations"] for row in written("profile_clusters")[1]
    } == cluster_sizes


def test_scan_reports_invalid_keys_and_malformed_files(spark, awkward_dir, written):
    QUERIES["curated_scan"](spark, awkward_dir)
    violations = (
        violation
        for file in read_rows(awkward_dir, "curated_files")
        for violation in plain_python.find_violations(file)
    )
    expected = {
        (violation["object_key"], violation["rule"])
        for violation in violations
        if violation["pos"] == -1
    }
    assert (
        expected
        and {(row["object_key"], row["rule"]) for row in written("load_violations")[1]}
        == expected
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [("status_history",) * 2, ("history_compaction", "compacted_history")],
)
def test_exports_write_one_file_per_small_date_partition(
    spark, sample_dir, written, name, table
):
    QUERIES[name](spark, sample_dir)
    table_dir, rows = written(table)
    assert all(row["snapshot_date"] == row["snapshot_ts"].date() for row in rows)
    files_per_partition = Counter(
        path.parent.name for path in table_dir.glob("*/*/*.parquet")
    )
    assert files_per_partition == {
        f"snapshot_date={row['snapshot_date']}": 1 for row in rows
    }
