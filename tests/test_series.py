"""Test that sliced series match a sequential pass over each key, regardless of slice boundaries."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.operators import skew
from dockpulse.operators.series import (
    SLICE_COLUMN,
    Series,
    max_before,
    previous_row,
    sum_before,
    next_non_null,
)
from dockpulse.schemas import BIKES
from tests.made_up import minutes_after_start, make_snapshot
from tests.support import assert_same_rows, create_df, select_columns

COLUMNS = ("station_id", "snapshot_ts", BIKES)


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    rng = random.Random(0)
    station_ids = rng.choices(
        [-5, 3, 4, 2**40, *range(10, 30)], [30, 9, 9, 9] + [0.3] * 20, k=900
    )
    bike_counts = [None, 1, 1, 1, 1, 1, 7]
    return [
        make_snapshot(
            n,
            station_id,
            minutes_after_start(rng.randrange(0, 3000, 5)),
            rng.choice(bike_counts),
        )
        for n, station_id in enumerate(station_ids)
    ]


@pytest.fixture
def walks(rows) -> list[list[dict]]:
    latest_by_key = {
        (row["station_id"], row["snapshot_ts"]): select_columns(row, *COLUMNS)
        for row in rows
    }
    sorted_rows = [latest_by_key[key] for key in sorted(latest_by_key)]
    return [
        list(station_rows)
        for _, station_rows in groupby(sorted_rows, lambda row: row["station_id"])
    ]


@pytest.fixture(params=[0, 11, 1000], ids=["uncut", "some cuts", "a cut at every row"])
def sliced(spark, rows, request, monkeypatch) -> Series:
    monkeypatch.setattr(skew, "DRAWS_PER_PARTITION", request.param)
    status_df = create_df(spark, "station_status", rows).select("id", *COLUMNS)
    return Series.of_last_copies(
        status_df, ["station_id"], ["snapshot_ts"], version="id"
    )


def test_lookups_after_join(spark, sliced, walks):
    labels_df = spark.createDataFrame(
        [(station_rows[0]["station_id"], "kept") for station_rows in walks[:-1]],
        ["station_id", "label"],
    )
    result = sliced.join(labels_df).look_up(
        before=previous_row(BIKES),
        coming=next_non_null(BIKES),
        total=sum_before(BIKES),
        record=max_before(BIKES),
    )
    expected = []
    for station_rows in walks[:-1]:
        for i, row in enumerate(station_rows):
            preceding, following = (
                [snapshot[BIKES] for snapshot in frame if snapshot[BIKES]]
                for frame in (station_rows[:i], station_rows[i + 1 :])
            )
            neighbours = {
                "before": select_columns(station_rows[i - 1], BIKES) if i else None,
                "coming": next(iter(following), None),
            }
            aggregates = {
                "total": sum(preceding),
                "record": max(preceding, default=None),
            }
            expected.append(row | neighbours | aggregates | {"label": "kept"})
    assert_same_rows(result.rows, expected)


def test_trailing_sums(sliced, walks):
    hour = timedelta(hours=1)
    expected = [
        row
        | {
            "recent": sum(
                timedelta(0) <= row["snapshot_ts"] - other["snapshot_ts"] <= hour
                for other in station_rows
            )
        }
        for station_rows in walks
        for row in station_rows
    ]
    assert_same_rows(sliced.trailing_sums(clock.HOUR, recent=F.lit(1)), expected)


def test_runs(sliced, walks):
    runs = []
    for station_rows in walks:
        for prev_row, row, next_row in zip(
            [None, *station_rows], station_rows, [*station_rows[1:], {}]
        ):
            snapshot_ts = row["snapshot_ts"]
            if (
                not prev_row
                or prev_row[BIKES] != row[BIKES]
                or snapshot_ts - prev_row["snapshot_ts"] > timedelta(minutes=30)
            ):
                runs.append(
                    select_columns(row, "station_id", BIKES)
                    | {"start_ts": snapshot_ts, "length": 0}
                )
            runs[-1] |= {
                "end_ts": snapshot_ts,
                "length": runs[-1]["length"] + 1,
                "next_ts": next_row.get("snapshot_ts"),
            }
    result_df = sliced.runs(
        [BIKES], max_gap=30 * clock.MINUTE, keep=F.col("length") != 2
    )
    assert_same_rows(result_df, [run for run in runs if run["length"] != 2])


def test_slice_size_is_bounded_with_hot_key_and_many_duplicates(spark):
    bucket = F.col("id") % 3
    skewed_df = spark.range(300_000).select(
        "id",
        F.when(bucket < 2, bucket).otherwise(F.col("id") % 1000 + 2).alias("key"),
        F.when(bucket == 0, 0).otherwise(F.col("id") * F.col("id")).alias("time"),
    )
    slice_sizes_df = (
        Series.of_last_copies(skewed_df, ["key"], ["time"], version="id")
        .sliced.groupBy("key", SLICE_COLUMN)
        .count()
    )
    total_rows, max_slice_rows = slice_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 200_001 and max_slice_rows < 10_000
