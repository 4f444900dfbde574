"""Boundary tests for each job, using small inputs and hand-computed expected results."""

import math
from datetime import date, datetime

import pytest

from dockpulse.catalog import QUERIES
from dockpulse.plans.alerts import tick
from dockpulse.schemas import COUNTS, DOCKS, EBIKES, FLAGS
from tests.made_up import minutes_after_start, make_snapshot, make_station
from tests.support import write_tables

EMPTY, FULL = "QUASI_VIDE", "QUASI_PLEINE"
# Minute 0 is 00:00 on this Friday.
FRIDAY = date(2025, 3, 28)
SATURDAY = date(2025, 3, 29)
DAY, WEEK, SECOND = 1440, 10080, 1 / 60


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    """Write input tables for ten stations that cover the rounding, threshold, null and tie-breaking rules."""
    sunday = datetime(2024, 1, 7, 8)
    sunday_later = datetime(2024, 1, 7, 8, 5)
    monday = datetime(2024, 1, 8, 18)
    capacities = [20, 16, 0, 0, 80, 10, None, 30, 201, 10]
    stations = [
        make_station(
            station_id, capacity, name="" if station_id == 4 else f"No {station_id}"
        )
        for station_id, capacity in enumerate(capacities, 1)
    ]
    history = [
        (1, sunday, 1, 19, 1, 0),
        (1, sunday_later, 2, 18, 1, 1),
        (1, monday, 19, 1, 12, 7),
        (2, monday, 1, 15, 0, 1),
        (3, monday, 0, 0, 0, 0),
        (4, monday, 5, 3, 5, 0),
        (5, monday, 23, 57, 20, 3),
        (6, sunday, 5, 5, 3, 2),
        (6, sunday_later, None, None, 0, 0),
        (7, sunday, 4, 6, 2, 2),
        (9, monday, 20, 181, 10, 10),
        (10, monday, 12, 0, 6, 6),
        (10, monday, 9, 1, 8, 1),
    ]
    snapshots = [
        make_snapshot(
            row_id,
            station_id,
            snapshot_ts,
            None,
            **dict(zip(COUNTS, counts)),
            **dict.fromkeys(FLAGS, station_id != 3),
        )
        for row_id, (station_id, snapshot_ts, *counts) in enumerate(history, 1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"), stations=stations, station_status=snapshots
    )


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [
        (
            "station_occupancy",
            "occupancy_pct",
            [95.0, 6.3, 0.0, 0.0, 28.8, None, 0.0, 10.0, 90.0],
        ),
        (
            "bike_type_ratio",
            "ebike_pct",
            [36.8, 100.0, 0.0, 0.0, 13.0, 0.0, 50.0, 50.0, 11.1],
        ),
        ("critical_duration", "snapshots_quasi_vide", [1, 1, 1, 1, 0, 0, 1, 1, 0]),
        ("critical_duration", "snapshots_quasi_pleine", [1, 0, 0, 0, 0, 0, 0, 0, 1]),
        ("critical_duration", "total_snapshots", [3, 1, 1, 1, 1, 2, 1, 1, 2]),
    ],
)
def test_kpis_per_station(spark, worked_dir, name, column, expected):
    actual = QUERIES[name](spark, worked_dir).select("station_id", column).collect()
    assert sorted(actual) == list(zip([1, 2, 3, 4, 5, 6, 7, 9, 10], expected))


def test_hourly_trend_and_global_summary(spark, worked_dir, empty_dir):
    assert sorted(QUERIES["hourly_trend"](spark, worked_dir).collect()) == [
        (1, 0, 8, 7.5, 2),
        (1, 1, 18, 95.0, 1),
        (2, 1, 18, 6.3, 1),
        (3, 1, 18, 0.0, 1),
        (4, 1, 18, 0.0, 1),
        (5, 1, 18, 28.8, 1),
        (6, 0, 8, 50.0, 2),
        (7, 0, 8, 0.0, 1),
        (9, 1, 18, 10.0, 1),
        (10, 1, 18, 105.0, 2),
    ]
    assert QUERIES["global_summary"](spark, worked_dir).collect() == [
        (9, 81, 57, 24, 264, 4, 1, 28.8)
    ]
    assert QUERIES["global_summary"](spark, empty_dir).collect() == [
        (0, None, None, None, None, 0, 0, None)
    ]


def test_alerts_are_ranked_before_dropping_unnamed_stations(
    spark, worked_dir, tmp_path
):
    critical_df = QUERIES["critical_stations"](spark, worked_dir).select(
        "station_id", "alert_type"
    )
    assert dict(critical_df.collect()) == {
        1: FULL,
        2: EMPTY,
        3: EMPTY,
        4: EMPTY,
        7: EMPTY,
    }
    occupancy_df = QUERIES["station_occupancy"](spark, worked_dir)
    for limit, expected in ((10, [3, 7, 2, 1]), (2, [3])):
        alerts_df = tick.run_tick(
            occupancy_df, str(tmp_path), minutes_after_start(limit), limit=limit
        )
        assert [
            row.station_id for row in alerts_df.orderBy("alert_rank").collect()
        ] == expected


@pytest.fixture
def result(spark, tmp_path):
    """Return a query runner that takes (minute, bikes[, column overrides]) snapshots for one 20-dock station."""

    def run_query(name: str, *history: tuple, **tables: list[dict]) -> list[tuple]:
        rows = [
            make_snapshot(row_id, 1, minutes_after_start(minute), bikes)
            | dict(*overrides)
            for row_id, (minute, bikes, *overrides) in enumerate(history)
        ]
        folder = write_tables(
            tmp_path, **{"stations": [make_station(1)], "station_status": rows} | tables
        )
        return sorted(map(tuple, QUERIES[name](spark, folder).collect()))

    return run_query


def make_ingestion_run(
    run_id: int,
    minute: float,
    received: int | None,
    inserted: int | None,
    status: str = "success",
) -> dict:
    timestamps = {
        "started_at": minutes_after_start(minute),
        "finished_at": minutes_after_start(minute),
    }
    counters = {"records_received": received, "records_inserted": inserted}
    return (
        {"run_id": run_id, "source": "ville", "status": status} | timestamps | counters
    )


def test_episodes_split_only_on_gaps_over_one_hour(result):
    assert result(
        "critical_episodes", (0, 1), (60, 0), (120 + SECOND, 0), (130, 2)
    ) == [
        (1, minutes_after_start(0), minutes_after_start(60), EMPTY, 2, None),
        (
            1,
            minutes_after_start(120 + SECOND),
            minutes_after_start(120 + SECOND),
            EMPTY,
            1,
            minutes_after_start(130),
        ),
    ]


def test_recoveries_exclude_unfinished_and_flipped_episodes(result):
    history = (0, 0), (10, 5), (20, 0), (50, 20), (55, 10), (60, 0), (110, 1), (160, 0)
    assert result("recovery_times", *history) == [
        ("Nord", FULL, 1, 1, 0, 0, 5, 5, 5),
        ("Nord", EMPTY, 3, 1, 1, 1, 100, 10, 10),
    ]


def test_snapshot_duration_is_split_at_midnight_and_capped_at_one_hour(result):
    assert result(
        "critical_time_daily", (DAY - 20, 0), (DAY + 100, 19), (DAY + 105, 0)
    ) == [
        (1, FRIDAY, 1200, 1200, 0),
        (1, SATURDAY, 2700, 2400, 300),
    ]


def test_ranking_prefers_more_snapshots_then_lower_station_id(result):
    other_snapshots = [
        (0, 0, {"station_id": station_id}) for station_id in (2, 3, 4, 4)
    ]
    ranking = result(
        "problem_station_ranking",
        (0, 0),
        *other_snapshots,
        stations=[make_station(station_id) for station_id in range(1, 5)],
    )
    assert [(row[1], row[2], row[5]) for row in ranking] == [
        (1, 4, 2),
        (2, 1, 1),
        (3, 2, 1),
    ]


def test_no_remedy_when_critical_on_exactly_half_of_days(result):
    assert result("station_remedies", (0, 0), (5, 20), (DAY, 2), (DAY + 5, 18)) == [
        (1, 20, 2, 1, 1, 1, "none")
    ]


def test_weeks_start_on_monday_and_change_is_null_after_missing_week(result):
    assert result(
        "week_over_week",
        (3 * DAY - SECOND, 0),
        (3 * DAY, 2),
        (3 * DAY, 19),
        (3 * DAY + 2 * WEEK, 10),
    ) == [
        (1, date(2025, 3, 24), 1, 100.0, 0.0, None),
        (1, date(2025, 3, 31), 2, 50.0, 52.5, -50.0),
        (1, date(2025, 4, 14), 1, 0.0, 50.0, None),
    ]


def test_transitions_span_midnight_but_not_hours_without_data(result):
    history = (
        (DAY - 50, 10),
        (DAY - 1, 0),
        (DAY, 20),
        (DAY + 120, 0),
        (2 * DAY - 1, 1),
        (2 * DAY + 59, 18),
    )
    assert result("state_transitions", *history) == [
        (23, EMPTY, "NORMAL", 1, 0.5),
        (23, EMPTY, FULL, 1, 0.5),
    ]


def test_critical_reach_window_includes_six_preceding_days(result):
    history = (0, 0), (6 * DAY, 0, {"station_id": 2}), (7 * DAY, 0, {"station_id": 2})
    reach = result(
        "critical_reach_approx", *history, stations=[make_station(1), make_station(2)]
    )
    assert [row[1:] for row in reach] == [(1, 1, 1, 1), (1, 1, 2, 2), (1, 1, 1, 2)]


def test_resampling_forward_fills_for_less_than_one_hour(result):
    assert result("occupancy_grid", (14, 9), (15, 3)) == [
        (1, minutes_after_start(minute), minutes_after_start(15), 3, 15.0)
        for minute in (15, 30, 45, 60)
    ]


def test_rolling_hour_window_bounds_are_inclusive(result):
    assert [
        row[3:]
        for row in result(
            "rolling_occupancy", (0, 1), (60, 9), (60, 2), (60 + SECOND, 19)
        )
    ] == [
        (1, 5.0, 1),
        (2, 7.5, 1),
        (2, 52.5, 1),
    ]


def test_flow_is_assigned_to_hour_of_later_snapshot(result):
    history = (0, 5), (60, 8), (70, -1), (80, 1), (90, 1), (150 + SECOND, 9)
    assert result("station_flows", *history) == [
        (1, minutes_after_start(60), 3, 3, 7, -4)
    ]


def test_truck_visit_requires_change_of_one_third_capacity_within_ten_minutes(result):
    history = (0, 1), (10, 8), (15, 14), (25 + SECOND, 5), (5 * DAY, 19)
    assert result("truck_visits", *history) == [
        (
            1,
            minutes_after_start(10),
            1,
            8,
            "delivery",
            True,
            minutes_after_start(5 * DAY),
        )
    ]


def test_commune_occupancy_is_weighted_by_capacity(result):
    history = [(0, 1), (0, 60, {"station_id": 2}), (5, None)]
    stations = [make_station(1), make_station(2, 60)]
    assert result("commune_hourly_trend", *history, stations=stations) == [
        ("Nord", 5, 0, 2, 2, 76.3, 50.0, 50.0)
    ]


def test_quantiles_are_not_interpolated(result):
    assert result("occupancy_quantiles", *((n, n) for n in range(1, 11))) == [
        ("Nord", 0, 10, 5.0, 25.0, 45.0)
    ]


def test_ebike_share_excludes_empty_stations(result):
    history = (0, 10, {EBIKES: 1}), (5, 6, {EBIKES: 0}), (10, 0, {EBIKES: 0}), (15, 4)
    assert result("ebike_mix_daily", *history) == [("Nord", FRIDAY, 2, 6.3, 50.0, 1)]


def test_null_flag_counts_as_neither_closed_nor_available(result):
    history = (
        (0, 1, {DOCKS: 0}),
        (5, 1, {DOCKS: 1, "is_renting": None}),
        (10, 0, {DOCKS: 1, "is_renting": False}),
    )
    assert result("service_availability", *history) == [(1, FRIDAY, 3, 1, 33.3, 66.7)]


def test_single_outlier_needs_ten_other_samples_to_be_flagged(result):
    ten_samples = [(n, 11 * (n == 0)) for n in range(10)]
    eleven_samples = [(60 + n, 11 * (n == 0)) for n in range(11)]
    (anomaly,) = result("occupancy_anomalies", *ten_samples, *eleven_samples)
    assert anomaly == (
        1,
        minutes_after_start(60),
        11,
        11,
        1.0,
        pytest.approx(10 / math.sqrt(11)),
    )


def test_backtest_uses_only_earlier_weeks(result):
    history = (
        (60, 4),
        (WEEK + 60, 8),
        (2 * WEEK, 1),
        (2 * WEEK + 60, 3),
        (2 * WEEK + 119, 11),
    )
    assert result("trend_backtest", *history) == [(1, 1, 5.0, 10.0)]


def test_reconciliation_reports_first_failed_check_per_run(result):
    counters = [(1, 1), (0, 0), (None, 1), (3, 2), (2, 1)]
    runs = [
        make_ingestion_run(run_id, 0, *counts) for run_id, counts in enumerate(counters)
    ] + [make_ingestion_run(5, 0, None, None, "running")]
    problems = result(
        "ledger_reconciliation",
        *((0, 0, {"run_id": run_id}) for run_id in (0, 3, 4, 9)),
        ingestion_runs=runs,
    )
    expected = {
        2: "no_counter",
        3: "rows_differ",
        4: "counters_differ",
        5: "not_finished",
        9: "unknown_run",
    }
    assert {row[0]: row[-1] for row in problems} == expected


def test_ingestion_gaps_are_measured_between_successful_runs_across_midnight(result):
    runs = [
        (DAY - 30, 5, 5),
        (DAY + 30, 0, 0),
        (DAY + 60, 9, 9, "running"),
        (DAY + 90 + SECOND, 2, 2),
    ]
    assert result(
        "ingestion_health",
        ingestion_runs=[
            make_ingestion_run(run_id, *run) for run_id, run in enumerate(runs)
        ],
    ) == [
        ("ville", FRIDAY, 1, 1, 0, 5, None, 0),
        ("ville", SATURDAY, 3, 2, 1, 2, 3601.0, 1),
    ]


def test_load_lag_of_exactly_five_minutes_is_not_late(result):
    history = (
        (0, 0, {"ingested_at": minutes_after_start(lag)}) for lag in (-1, 5, 5 + SECOND)
    )
    assert result("load_lag_quantiles", *history) == [
        ("", 3, 1, 301.0, 300.0, 301.0, 301.0)
    ]


def test_snapshot_with_multiple_violations_is_counted_once(result):
    snapshot_counts = (20, 0, 15, 5), (21, -1, 20, 0), (5, 14, None, 5)
    history = ((0, None, dict(zip(COUNTS, counts))) for counts in snapshot_counts)
    assert result("snapshot_consistency", *history) == [(1, 3, 1, 1, 1, 1, 1, 2)]


def test_duplicates_conflict_on_counts_but_not_on_run_id(result):
    compacted = result(
        "history_compaction", (0, 3), (0, 3, {"run_id": 7}), (5, 3), (5, None)
    )
    assert [(row[2], row[3], *row[-2:]) for row in compacted] == [
        (1, 3, 2, False),
        (3, None, 2, True),
    ]


def test_reporting_gap_must_exceed_two_hours(result):
    assert result(
        "reporting_gaps",
        (0, 0),
        (120, None),
        (240 + SECOND, 0),
        (400, 0, {"station_id": 2}),
    ) == [
        (1, minutes_after_start(120), minutes_after_start(240 + SECOND), 7201.0),
        (1, minutes_after_start(240 + SECOND), None, 9599.0),
    ]


def test_counter_is_frozen_when_unchanged_for_at_least_six_hours(result):
    six_hours = [(minute, 5, {DOCKS: 15}) for minute in (0, 120, 240, 360)]
    under_six_hours = [
        (minute, 6, {DOCKS: 14}) for minute in (400, 520, 640, 760 - SECOND)
    ]
    assert result("frozen_counters", *six_hours, *under_six_hours) == [
        (1, minutes_after_start(0), minutes_after_start(360), 4, 5, 15)
    ]


def test_overnight_stock_target_covers_morning_departures(result):
    """Twelve bikes leave at 08:00 and return at 17:00. A target of 14 leaves two, the lowest non-critical count."""
    complete_day = [(60 * hour, 3 if 8 <= hour < 17 else 15) for hour in range(19)]
    incomplete_day = [(DAY + 120 + 60 * hour, 0) for hour in range(18)]
    assert result("overnight_stock_targets", *complete_day, *incomplete_day) == [
        (1, "weekday", 1, 14, 0, 0, 2, 9)
    ]
