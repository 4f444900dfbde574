"""Test that partition counts scale with data volume while partition sizes stay bounded."""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from types import ModuleType

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.catalog import QUERIES
from dockpulse.operators import sizing
from dockpulse.operators.skew import salted_join
from dockpulse.operators.snapshots import get_last_hourly_readings
from dockpulse.plans.ingest import zones
from dockpulse.plans.load import curated, loader
from dockpulse.plans.load.migration import migrate
from dockpulse.plans.models import forecast
from dockpulse.session import cached, materialize
from dockpulse.sources import landed
from dockpulse.sources.store import Store
from dockpulse.sources.tables import Tables
from dockpulse.streaming import history
from dockpulse.streaming.runner import DRAIN
from tests.made_up import (
    minutes_after_start,
    make_curated_file,
    make_poll_files,
    make_snapshot,
    make_station,
)
from tests.support import (
    assert_same_rows,
    read_rows,
    settings,
    run_reference_query,
    write_tables,
)

ROWS_PER_TASK = 300
BODY_BYTES_PER_TASK = 10_000
RECORDS_PER_TASK = 20
POLL_COUNT = 400


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    """Lower the per-task size targets so small datasets span many tasks, and disable automatic broadcast joins."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(landed, "BODY_BYTES_PER_TASK", BODY_BYTES_PER_TASK)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory) -> str:
    """Write three days of snapshots: hourly for 100 stations, and two every three minutes for a depot (the hot key)."""
    snapshot_keys = [
        (station_id, minute)
        for station_id in range(1, 101)
        for minute in range(0, 3 * 1440, 60)
    ]
    snapshot_keys += [(9999, minute) for minute in range(0, 3 * 1440, 3)] * 2
    return write_tables(
        tmp_path_factory.mktemp("history"),
        stations=[
            make_station(station_id, commune=f"Commune {station_id % 7}")
            for station_id in (*range(1, 101), 9999)
        ],
        station_status=[
            make_snapshot(n, station_id, minutes_after_start(minute), n % 19)
            for n, (station_id, minute) in enumerate(snapshot_keys)
        ],
    )


@pytest.fixture
def written(monkeypatch) -> dict[str, DataFrame]:
    """Capture the latest DataFrame passed to `Store.commit` for each table."""
    original_commit, dfs_by_table = Store.commit, {}

    def capture_and_commit(store: Store, *changes, **metadata) -> None:
        dfs_by_table.update({change.table.name: change.rows for change in changes})
        original_commit(store, *changes, **metadata)

    monkeypatch.setattr(Store, "commit", capture_and_commit)
    return dfs_by_table


def get_max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return max(
        Counter(
            partition_id
            for (partition_id,) in df.select(F.spark_partition_id()).collect()
        ).values()
    )


def get_plan_lines(df: DataFrame) -> list[str]:
    """Return the lines of the physical plan, starting with the final operator."""
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_compaction_shuffles_history_once_into_balanced_partitions(
    spark, history_dir, written
):
    assert_same_rows(
        QUERIES["history_compaction"](spark, history_dir),
        run_reference_query(history_dir, "history_compaction"),
    )
    assert (
        sum("Exchange" in line for line in get_plan_lines(written["compacted_history"]))
        == 1
    )
    assert get_max_partition_rows(written["compacted_history"]) < 2 * ROWS_PER_TASK


@pytest.fixture(scope="module")
def files_dir(tmp_path_factory) -> str:
    """Write equal-sized polls as feed files and later polls as curated files, with one Parquet file per table."""
    entries = [
        {"station_id": 1, "name": "Gare" * 100, "snapshot_ts": "2025-04-08T10:00:00"}
    ]
    return write_tables(
        tmp_path_factory.mktemp("files"),
        feed_files=[
            file
            for minute in range(POLL_COUNT)
            for file in make_poll_files(minutes_after_start(minute), entries, entries)
        ],
        curated_files=[
            make_curated_file(minutes_after_start(POLL_COUNT + minute), entries)
            for minute in range(POLL_COUNT)
        ],
    )


@pytest.fixture
def cached_tasks(monkeypatch) -> dict[ModuleType, list[int]]:
    """Record the number of non-empty partitions in each DataFrame cached by the ingest and load jobs."""
    partition_counts = {zones: [], loader: []}

    @contextmanager
    def cache_and_count_partitions(
        module: ModuleType, df: DataFrame
    ) -> Iterator[DataFrame]:
        with cached(df):
            partition_counts[module].append(
                df.select(F.spark_partition_id()).distinct().count()
            )
            yield df

    for module in partition_counts:
        monkeypatch.setattr(
            module, "cached", partial(cache_and_count_partitions, module)
        )
    return partition_counts


def estimate_file_tasks(data_dir: str, table: str) -> float:
    """Estimate the task count for a file table from its total payload size."""
    return (
        sum(len(file["body"].encode()) for file in read_rows(data_dir, table))
        / BODY_BYTES_PER_TASK
    )


def test_archive_partitions_scale_with_payload_size(spark, files_dir, cached_tasks):
    assert QUERIES["raw_zone_archive"](spark, files_dir).count() == 2 * POLL_COUNT
    assert min(cached_tasks[zones]) >= estimate_file_tasks(files_dir, "feed_files")


def test_colocated_large_files_are_spread_across_partitions(spark):
    num_partitions = spark.sparkContext.defaultParallelism + 1
    body = F.repeat(F.lit("x"), F.when(F.col("id") < 200, 1000).otherwise(1))
    files_df = spark.range(
        0, 200 * num_partitions, numPartitions=num_partitions
    ).withColumns({"object_key": F.hex("id"), "body": body})
    partition_sizes = (
        landed.spread(files_df)
        .groupBy(F.spark_partition_id())
        .agg(F.sum(F.length("body")))
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 3 * BODY_BYTES_PER_TASK


def get_shuffle_partition_counts(df: DataFrame) -> list[int]:
    """Return the partition count of each shuffle on `station_id` in the physical plan."""
    matches = (
        re.search(r"Exchange \w+\(.*station_id.*, (\d+)\)", line)
        for line in get_plan_lines(df)
    )
    return [int(match[1]) for match in matches if match]


def estimate_history_tasks(data_dir: str) -> float:
    """Estimate the task count for the status history from its row count."""
    return len(read_rows(data_dir, "station_status")) / ROWS_PER_TASK


def test_commune_trend_partitions_scale_with_history_size(spark, history_dir):
    trend_df = QUERIES["commune_hourly_trend"](spark, history_dir)
    assert min(get_shuffle_partition_counts(trend_df)) >= estimate_history_tasks(
        history_dir
    )
    assert_same_rows(trend_df, run_reference_query(history_dir, "commune_hourly_trend"))


def test_streamed_hourly_occupancy_aggregates_in_small_partitions(
    spark, history_dir, tmp_path
):
    tables = Tables(spark, history_dir)
    history.start_hourly_occupancy(
        tables.stream("station_status"), str(tmp_path), DRAIN
    ).awaitTermination()
    store = Store(spark, str(tmp_path))
    rows_per_file = (
        store.read(history.HOURLY).groupBy(F.input_file_name()).count().collect()
    )
    assert max(row_count for _, row_count in rows_per_file) < 2 * ROWS_PER_TASK
    hourly_df = history.compute_hourly_occupancy(store, tables.stations)
    assert (
        min(get_shuffle_partition_counts(hourly_df))
        >= store.read(history.HOURLY).count() / ROWS_PER_TASK
    )
    assert_same_rows(
        hourly_df, run_reference_query(history_dir, "stream_hourly_occupancy")
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("load_pending_curated", POLL_COUNT),
        ("status_append", POLL_COUNT),
        ("stream_load", 1),
    ],
)
def test_load_partitions_scale_with_payload_size(
    spark, files_dir, cached_tasks, name, rows
):
    assert QUERIES[name](spark, files_dir).count() == rows
    assert cached_tasks[loader][0] >= estimate_file_tasks(files_dir, "curated_files")


def test_export_joins_and_clusters_by_date_with_one_shuffle_per_table(
    spark, history_dir, written
):
    assert_same_rows(
        QUERIES["status_history"](spark, history_dir),
        run_reference_query(history_dir, "status_history"),
    )
    export_df = written["status_history"]
    assert sum(" Exchange" in line for line in get_plan_lines(export_df)) == 2
    assert get_max_partition_rows(export_df) < 3 * ROWS_PER_TASK
    partition_dates = (
        export_df.select(F.spark_partition_id(), "snapshot_date").distinct().collect()
    )
    assert len(partition_dates) == len(
        {partition_id for partition_id, _ in partition_dates}
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_colocates_small_groups_and_preserves_rows(spark, how):
    group = F.when(F.col("id") < 3000, -1).when(F.col("id") < 3900, F.col("id") % 40)
    fact_df = spark.range(4000).withColumns(
        {"key": F.nullif(F.col("id") % 50, F.lit(7)), "group": group}
    )
    lookup_df = spark.range(60).select(
        (F.col("id") % 45).alias("key"), F.col("id").alias("value")
    )
    joined_df = salted_join(
        fact_df, lookup_df, "key", spread_by="id", how=how, gather_by=F.col("group")
    )
    assert_same_rows(joined_df, fact_df.join(lookup_df, "key", how))
    partitions_per_group = Counter(
        group
        for group, _ in joined_df.select("group", F.spark_partition_id())
        .distinct()
        .collect()
    )
    assert partitions_per_group.pop(-1) > 5 and set(partitions_per_group.values()) == {
        1
    }


@pytest.mark.parametrize("name", ["critical_risk", "occupancy_forecast"])
def test_forecast_feature_partitions_scale_with_row_count(
    spark, history_dir, monkeypatch, name
):
    step_sizes = []

    def materialize_and_record_size(df: DataFrame) -> DataFrame:
        materialized_df = materialize(df)
        step_sizes.append(
            (min(get_shuffle_partition_counts(df)), materialized_df.count())
        )
        return materialized_df

    monkeypatch.setattr(forecast, "materialize", materialize_and_record_size)
    assert not QUERIES[name](spark, history_dir).isEmpty()
    assert step_sizes and all(
        num_partitions >= row_count / ROWS_PER_TASK
        for num_partitions, row_count in step_sizes
    )


def test_hourly_readings_shuffle_before_sorting(spark, history_dir):
    readings_df = get_last_hourly_readings(Tables(spark, history_dir).station_status)
    assert (
        "Exchange"
        in [
            line
            for line in get_plan_lines(readings_df)
            if re.search("Exchange|Sort", line)
        ][-1]
    )
    assert get_max_partition_rows(readings_df) < 2 * ROWS_PER_TASK


@pytest.mark.parametrize(
    "name", ["ingest_load_cycle", "ingest_polls", "stream_cycle", "stream_ingest"]
)
def test_ingest_partitions_scale_with_payload_size(
    spark, files_dir, cached_tasks, name
):
    assert QUERIES[name](spark, files_dir).count() == (
        1 if name.endswith("cycle") else POLL_COUNT
    )
    assert min(cached_tasks[zones]) >= estimate_file_tasks(files_dir, "feed_files")


def test_migration_partitions_scale_with_payload_size(
    spark, files_dir, cached_tasks, tmp_path
):
    feed_files_df, curated_files_df = map(
        Tables(spark, files_dir).read, ("feed_files", "curated_files")
    )
    polls_df = migrate(
        feed_files_df,
        curated_files_df,
        str(tmp_path / "zones"),
        str(tmp_path / "warehouse"),
    )
    assert polls_df.where("outcome = 'loaded'").count() == 2 * POLL_COUNT
    assert min(cached_tasks[zones]) >= estimate_file_tasks(files_dir, "feed_files")
    assert cached_tasks[loader][0] >= estimate_file_tasks(files_dir, "curated_files")


@pytest.fixture
def few_records_per_task(monkeypatch):
    """Lower the records-per-task target so the single-record polls span many tasks."""
    monkeypatch.setattr(curated, "RECORDS_PER_TASK", RECORDS_PER_TASK)


@pytest.mark.usefixtures("few_records_per_task")
@pytest.mark.parametrize(
    "name", ["load_pending_curated", "status_append", "stream_load"]
)
def test_station_upsert_partitions_scale_with_record_count(
    spark, files_dir, written, name
):
    assert not QUERIES[name](spark, files_dir).isEmpty()
    assert (
        max(get_shuffle_partition_counts(written["stations"]))
        >= POLL_COUNT / RECORDS_PER_TASK
    )
    assert written["stations"].select("station_id", "poll_ts").collect() == [
        (1, minutes_after_start(2 * POLL_COUNT - 1))
    ]


def test_standalone_station_upsert_partitions_scale_with_payload_size(
    spark, files_dir, written
):
    assert QUERIES["station_upsert"](spark, files_dir).count() == 1
    assert max(
        get_shuffle_partition_counts(written["stations"])
    ) >= estimate_file_tasks(files_dir, "curated_files")


@pytest.mark.usefixtures("few_records_per_task")
def test_zone_poll_aggregation_partitions_scale_with_row_count(
    spark, files_dir, cached_tasks, tmp_path
):
    feed_files_df = Tables(spark, files_dir).read("feed_files")
    polls_df = migrate(
        feed_files_df,
        feed_files_df.limit(0),
        str(tmp_path / "zones"),
        str(tmp_path / "warehouse"),
    )
    assert (
        polls_df.where("outcome = 'loaded' AND snapshots_added = 1").count()
        == POLL_COUNT
    )
    assert cached_tasks[loader][0] >= POLL_COUNT / RECORDS_PER_TASK


@pytest.mark.usefixtures("few_records_per_task")
def test_cycle_append_partitions_scale_with_snapshot_count(spark, files_dir, written):
    assert QUERIES["stream_cycle"](spark, files_dir).count() == 1
    appended_rows = (
        written["station_status"]
        .select(F.spark_partition_id(), "id", "snapshot_ts")
        .collect()
    )
    assert sorted(row[1:] for row in appended_rows) == [
        (minute + 1, minutes_after_start(minute)) for minute in range(POLL_COUNT)
    ]
    assert (
        len({partition_id for partition_id, *_ in appended_rows})
        >= POLL_COUNT / RECORDS_PER_TASK
    )
