"""Test the models on held-out hours, against NumPy, and on synthetic stations with known ground truth."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dockpulse.plans.models import demand, forecast, queries
from dockpulse.schemas import BIKES, DOCKS
from dockpulse.sources.tables import read_status_and_stations
from tests.made_up import minutes_after_start, make_snapshot, make_station
from tests.support import (
    assert_same_rows,
    create_df,
    select_columns,
    run_reference_query,
)


def test_forecast_beats_persistence_baseline(spark, sample_dir):
    predictions = queries.occupancy_forecast(spark, sample_dir).toPandas()
    model_error, baseline_error = (
        np.linalg.norm(predictions[column] - predictions.actual_pct)
        for column in ("predicted_pct", "previous_pct")
    )
    assert (
        predictions.predicted_pct >= 0
    ).all() and model_error <= 0.9 * baseline_error


def test_risk_model_meets_auc_and_brier_score_thresholds(spark, sample_dir):
    predictions = queries.critical_risk(spark, sample_dir).toPandas()
    positive_count = predictions.became_critical.sum()
    roc_auc = (
        predictions.risk.rank()[predictions.became_critical].mean()
        - (positive_count + 1) / 2
    ) / (len(predictions) - positive_count)
    assert roc_auc >= 0.8
    assert (
        (predictions.risk - predictions.became_critical) ** 2
    ).mean() <= 0.9 * predictions.became_critical.var(ddof=0)


def test_risk_is_scored_for_every_held_out_hour_following_a_non_critical_hour(
    spark, awkward_dir
):
    expected = [
        select_columns(row, "station_id", "hour_start", "previous_pct")
        | {"became_critical": not 10 <= row["actual_pct"] <= 90}
        for row in run_reference_query(awkward_dir, "held_out_hours")
        if 10 <= row["previous_pct"] <= 90
    ]
    assert_same_rows(
        queries.critical_risk(spark, awkward_dir)
        .where("risk BETWEEN 0 AND 1")
        .drop("risk"),
        expected,
    )


def test_predictions_have_no_leakage_from_target_or_future_hours(spark, sample_dir):
    status_df, stations_df = read_status_and_stations(spark, sample_dir)
    cutoff = F.expr("TIMESTAMP_NTZ '2025-04-07 08:00:00'")
    perturbed_df = status_df.withColumn(
        BIKES, F.when(F.col("snapshot_ts") < cutoff, F.col(BIKES)).otherwise(1)
    )
    original_risk_df, perturbed_risk_df = (
        forecast.critical_risk(history_df, stations_df)
        .where(F.col("hour_start") <= cutoff)
        .orderBy("station_id", "hour_start")
        for history_df in (status_df, perturbed_df)
    )
    predictions = [
        df.select("predicted_pct", "risk").toPandas()
        for df in (original_risk_df, perturbed_risk_df)
    ]
    np.testing.assert_allclose(*predictions, atol=1e-6)


def test_forecast_falls_back_to_persistence_without_history(spark):
    input_dfs = create_df(
        spark, "station_status", [make_snapshot(1, 1, minutes_after_start(70), 5)]
    ), create_df(spark, "stations", [make_station(1)])
    next_hour_df = forecast.coming(
        forecast.forecast_occupancy(*input_dfs), "predicted_pct"
    )
    assert next_hour_df.collect() == [(1, minutes_after_start(120), 25.0, 25.0)]


def test_profile_clusters_are_compact_and_converged(spark, sample_dir):
    stations = queries.station_profiles(spark, sample_dir).toPandas()
    profiles = pd.DataFrame(stations.profile.tolist())
    centroids = profiles.groupby(stations.cluster).mean()
    squared_distances = (
        (profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_distances = squared_distances[
        stations.index, centroids.index.get_indexer(stations.cluster)
    ]
    assert (
        set(centroids.index) <= set(range(5))
        and (assigned_distances == squared_distances.min(axis=1)).mean() >= 0.95
    )
    assert (
        assigned_distances.sum()
        <= 0.4 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_daily_cycle_fit_matches_least_squares(spark, data_dir):
    expected = []
    for station_id, readings in pd.DataFrame(
        run_reference_query(data_dir, "station_readings")
    ).groupby("station_id"):
        times = readings.snapshot_ts
        occupancy = readings.exact_pct
        if times.dt.hour.nunique() >= 12 and occupancy.nunique() > 1:
            angle = 2 * np.pi * ((times - times.dt.normalize()) / pd.Timedelta(days=1))
            design_matrix = np.c_[np.ones(len(readings)), np.cos(angle), np.sin(angle)]
            (intercept, *coefficients), (residual,), *_ = np.linalg.lstsq(
                design_matrix, occupancy
            )
            r_squared = 1 - residual / len(readings) / occupancy.var(ddof=0)
            expected.append(
                (
                    station_id,
                    len(readings),
                    intercept,
                    np.hypot(*coefficients),
                    r_squared,
                )
            )
    fits = sorted(queries.daily_cycle_fit(spark, data_dir).collect())
    np.testing.assert_allclose(fits, expected, rtol=1e-8, atol=1e-10)


def half_day_demand(hour: float) -> tuple[float, float]:
    return (9, 3) if hour < 12 else (2, 6)


def rush_hour_demand(hour: float) -> tuple[float, float]:
    return tuple(2 + 20 * math.exp(-((hour - peak) ** 2) / 2) for peak in (8, 18))


def usual_poll_gap(hour: int) -> int:
    return 5 if hour in (7, 8, 17, 18) else 30 if 5 <= hour < 22 else 60


@pytest.mark.parametrize(
    "poll_gap",
    [lambda _: 10, usual_poll_gap, lambda _: 60],
    ids=["dense", "usual", "hourly"],
)
@pytest.mark.parametrize("hourly_demand", [half_day_demand, rush_hour_demand])
def test_unmet_demand_estimate_is_close_to_simulated_ground_truth(
    spark, hourly_demand, poll_gap
):
    """Simulate 20 stations for two weeks, with most departures in the morning and most returns in the evening."""
    rng = random.Random(0)
    snapshots = []
    unmet_counts = defaultdict(Counter)
    bikes = defaultdict(int)
    for minute in range(14 * 1440):
        departure_rate, arrival_rate = hourly_demand(minute % 1440 / 60)
        for station_id in range(20):
            delta = rng.choices(
                (-1, 1, 0),
                (departure_rate, arrival_rate, 60 - departure_rate - arrival_rate),
            )[0]
            if 0 <= bikes[station_id] + delta <= 30:
                bikes[station_id] += delta
            else:
                unmet_counts[delta][station_id] += 1
            if minute % poll_gap(minute % 1440 // 60) == 0:
                snapshots.append(
                    make_snapshot(
                        len(snapshots),
                        station_id,
                        minutes_after_start(minute),
                        bikes[station_id],
                        **{DOCKS: 30 - bikes[station_id]}
                    )
                )
    closed = [
        make_snapshot(-n, 20, minutes_after_start(5 * n), 0, is_renting=False)
        for n in range(1, 50)
    ]
    never_critical = [
        make_snapshot(
            -100 - n, 21, minutes_after_start(5 * n + 175 * (n > 9)), 10 + n % 3
        )
        for n in range(50)
    ]

    status_df = create_df(spark, "station_status", snapshots + closed + never_critical)
    estimates = demand.unmet_demand(
        status_df,
        create_df(
            spark,
            "stations",
            [make_station(station_id, 30) for station_id in range(22)],
        ),
    )
    estimates = estimates.toPandas().set_index("station_id")
    totals = estimates.lost_rides.sum(), estimates.lost_returns.sum()
    assert totals == pytest.approx(
        (unmet_counts[-1].total(), unmet_counts[1].total()), rel=0.25
    )
    ratios = [
        (estimates.lost_rides[station_id] + estimates.lost_returns[station_id])
        / (unmet_counts[-1][station_id] + unmet_counts[1][station_id])
        for station_id in range(20)
    ]
    assert sum(abs(ratio - 1) <= 0.25 for ratio in ratios) >= 15 and all(
        0.5 < ratio < 1.6 for ratio in ratios
    )
    assert 20 not in estimates.index
    never_critical_metrics = estimates.loc[
        21, ["open_hours", "unobserved_hours", "lost_rides", "lost_returns"]
    ]
    assert never_critical_metrics.tolist() == pytest.approx([4, 3, 0, 0], abs=1e-3)
