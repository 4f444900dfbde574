"""Tests that compare column expressions with exact arithmetic."""

import math
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from dockpulse.functions import clock, text
from dockpulse.functions.occupancy import (
    Thresholds,
    alert_type,
    curated_occupancy_pct,
    exact_state,
    occupancy_pct,
)
from dockpulse.schemas import BIKES


def test_occupancy_percentages_and_exact_state_for_every_fill_level(spark):
    capacities = F.array(*map(F.lit, (*range(1, 260), 400, 2000, 4000, 10_000)))
    levels_df = spark.range(1).select(F.explode(capacities).alias("capacity"))
    levels_df = levels_df.withColumn(
        BIKES, F.explode(F.sequence(F.lit(-30), F.col("capacity") + 5))
    )
    metrics_df = levels_df.select(
        "capacity", BIKES, occupancy_pct(), curated_occupancy_pct(), exact_state()
    )
    for capacity, bikes, displayed_pct, curated_pct, state in metrics_df.collect():
        exact_pct = Fraction(100 * bikes, capacity)
        assert (
            displayed_pct
            == math.copysign(math.floor(abs(exact_pct) * 10 + Fraction(1, 2)), bikes)
            / 10
        )
        assert curated_pct == round(bikes / capacity * 100, 1)
        assert state == (
            "QUASI_VIDE"
            if exact_pct < 10
            else "QUASI_PLEINE" if exact_pct > 90 else "NORMAL"
        )


@pytest.mark.parametrize(
    "bikes, capacity, expected",
    [
        (1, 16, (6.3, "QUASI_VIDE", "QUASI_VIDE")),
        (23, 80, (28.8, None, "NORMAL")),
        (20, 201, (10.0, None, "QUASI_VIDE")),
        (9, 10, (90.0, None, "NORMAL")),
        (12, 10, (120.0, "QUASI_PLEINE", "QUASI_PLEINE")),
        (None, 10, (None, None, "NORMAL")),
        (None, 0, (0.0, "QUASI_VIDE", "QUASI_VIDE")),
        (5, None, (0.0, "QUASI_VIDE", "QUASI_VIDE")),
    ],
)
def test_displayed_and_exact_thresholds(spark, bikes, capacity, expected):
    df = spark.range(1).select(
        F.lit(bikes).cast("int").alias(BIKES),
        F.lit(capacity).cast("int").alias("capacity"),
    )
    assert (
        df.select(occupancy_pct(), alert_type(occupancy_pct()), exact_state()).first()
        == expected
    )


def test_thresholds_reject_low_above_high():
    with pytest.raises(ValueError):
        Thresholds(low=60, high=40)


@pytest.mark.parametrize(
    "time",
    [
        datetime(2025, 3, 30, 2, 30, 0, 1),
        datetime(2025, 10, 26, 2),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ],
)
def test_clock_ignores_session_timezone_and_handles_pre_epoch_timestamps(spark, time):
    timestamp_col = clock.timestamp_literal(time)
    hour = time.replace(minute=0, second=0, microsecond=0)
    actual_df = spark.range(1).select(
        clock.hour_start(timestamp_col),
        clock.period_start(
            clock.ceil_period_index(timestamp_col, clock.HOUR), clock.HOUR
        ),
        clock.day_of_week(timestamp_col),
        clock.format_iso_timestamp(timestamp_col),
        clock.parse_iso_timestamp(clock.format_iso_timestamp(timestamp_col)),
    )
    next_hour = hour if hour == time else hour + timedelta(hours=1)
    assert actual_df.first() == (
        hour,
        next_hour,
        time.isoweekday() % 7,
        time.isoformat() + "+00:00",
        time,
    )


def test_timezone_aware_datetime_is_converted_to_utc():
    assert clock.as_utc(
        datetime(2025, 4, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    ) == datetime(2025, 3, 31, 23)


def test_strip_matches_python_str_strip(spark):
    texts = [
        f"{chr(code_point)}a{chr(code_point)}b{chr(code_point)} "
        for code_point in range(1, 0x3100)
    ]
    stripped_df = spark.createDataFrame(
        [(value,) for value in texts], "name string"
    ).select(text.strip("name"))
    assert [value for (value,) in stripped_df.collect()] == [
        value.strip() for value in texts
    ]
