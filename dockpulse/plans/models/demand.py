"""Estimate the rides and returns that stations lose while they are empty or full.

The feeds do not record unmet demand, and a station can run out and recover between two polls. The bike count is
therefore modelled as a birth-death queue bounded at empty and full, with departure and arrival rates that depend on
the day type and hour. For any pair of rates and interval length, the model gives the likelihood of a transition
between two readings and the expected fraction of the interval spent empty or full. Lost demand is that time
multiplied by the rates inferred from the transitions.
"""

from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.operators.series import previous_row
from dockpulse.operators.skew import repartition_across_cores
from dockpulse.operators.snapshots import MAX_READING_AGE, station_readings
from dockpulse.plans.history.movement import bike_delta, time_delta_micros
from dockpulse.schemas import BIKES, DOCKS, FLAGS
from dockpulse.session import runs_on_executors

# Grid of candidate rates, in riders per hour.
CANDIDATE_RATES = 0.2 * 1.55 ** np.arange(13)
# Gaps between readings are rounded to the nearest of these lengths in hours, or their halves, quarters and so on.
LONGEST_GAPS, GAP_HALVINGS = (1, 5 / 6, 2 / 3), 6
# Bike and free dock counts are capped at this value.
MAX_QUEUE_LENGTH = 27
# Standard deviation of the hourly change in log rate, and the probability of a jump to an arbitrary rate.
HOURLY_DRIFT, JUMP_CHANCE = 0.45, 0.003
# Probability of a transition not caused by riders, such as a truck visit.
OUTLIER_PROBABILITY = 2e-4

_RESULT_COLUMNS = (
    "open_hours",
    "unobserved_hours",
    "empty_hours",
    "full_hours",
    "lost_rides",
    "lost_returns",
)


def unmet_demand(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each station's observed open hours, estimated hours empty and full, and lost rides and returns.

    Closed periods are excluded, and a station that was never open has no row. Reporting gaps of over an hour are
    excluded from the estimate and reported as ``unobserved_hours``.
    """
    queue = _QueueModel()
    schema = ", ".join(
        ["station_id bigint", *(f"{name} double" for name in _RESULT_COLUMNS)]
    )
    transitions = repartition_across_cores(
        _count_transitions(status, stations), "station_id"
    )
    return transitions.groupBy("station_id").applyInPandas(
        lambda rows: _estimate_station_demand(rows, queue), schema
    )


def _count_transitions(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Count transitions between readings by their features. The features are bounded, which limits rows per station."""
    flagged = status.withColumn("is_open", F.least(*FLAGS, F.lit(True)))
    series = station_readings(flagged, stations, DOCKS, "is_open")
    series = series.with_columns(
        room=F.coalesce(DOCKS, F.col("capacity") - F.col(BIKES))
    )
    transitions = series.look_up(
        before=previous_row("snapshot_ts", BIKES, "room", "is_open")
    ).rows
    transitions = transitions.where(F.col("is_open") & F.col("before.is_open"))
    previous = F.col("before")

    def clamp(value: Column, lower_bound: int = 0) -> Column:
        return F.greatest(F.least(value, F.lit(MAX_QUEUE_LENGTH)), F.lit(lower_bound))

    grouped = transitions.groupBy(
        "station_id",
        (time_delta_micros() <= MAX_READING_AGE).alias("observed"),
        (
            24 * clock.is_weekend(previous.snapshot_ts).cast("int")
            + F.hour(previous.snapshot_ts)
        ).alias("cell"),
        F.least(F.rint(time_delta_micros() / clock.MINUTE), F.lit(60)).alias("minutes"),
        clamp(previous[BIKES]).alias("bikes"),
        clamp(previous.room).alias("room"),
        clamp(bike_delta(), -MAX_QUEUE_LENGTH).alias("change"),
    )
    return grouped.agg(
        F.count("*").alias("steps"),
        (F.sum(time_delta_micros()) / clock.HOUR).alias("hours"),
    )


class _QueueModel:
    """Birth-death queue bounded at zero, tabulated for every departure rate, arrival rate and gap length."""

    gaps = np.outer(2.0 ** np.arange(-GAP_HALVINGS, 1), LONGEST_GAPS).ravel()

    @cached_property
    def tables(self) -> np.ndarray:
        """Transition probability and fraction of time at zero per rate pair, indexed by gap, start and end state."""
        identity = np.eye(MAX_QUEUE_LENGTH + 1)
        down = np.eye(MAX_QUEUE_LENGTH + 1, k=-1)
        up = np.eye(MAX_QUEUE_LENGTH + 1, k=1)
        rates = (
            CANDIDATE_RATES[:, None, None, None] * down
            + CANDIDATE_RATES[:, None, None] * up
        )
        dt = np.reshape(LONGEST_GAPS, (-1, 1, 1, 1, 1)) / 2**12
        prob = identity + dt * (rates - identity * rates.sum(axis=-1, keepdims=True))
        at_zero = prob * (identity[0] + identity[:, :1]) / 2
        tables = []
        for halvings in reversed(range(12)):
            prob, at_zero = prob @ prob, (prob @ at_zero + at_zero @ prob) / 2
            if halvings <= GAP_HALVINGS:
                tables.append(
                    np.stack(
                        [prob, at_zero / np.maximum(prob, 1e-300)],
                        axis=1,
                        dtype=np.float32,
                    )
                )
        return np.ascontiguousarray(np.concatenate(tables).transpose(0, 4, 5, 1, 2, 3))

    def judge(
        self, minutes: np.ndarray, start: np.ndarray, change: np.ndarray
    ) -> np.ndarray:
        """Look up transitions in both tables, shifting down any that would end above ``MAX_QUEUE_LENGTH``."""
        gap_index = np.abs(60 * self.gaps - minutes[:, None]).argmin(axis=1)
        start = np.minimum(start, MAX_QUEUE_LENGTH - change)
        return self.tables[gap_index, start, np.maximum(start + change, 0)].swapaxes(
            0, 1
        )


@runs_on_executors
def _estimate_station_demand(rows: pd.DataFrame, queue: _QueueModel) -> pd.DataFrame:
    observed = rows[rows["observed"]]
    hour_bucket, minutes, bikes, free_docks, change, counts, hours = (
        observed[name].to_numpy()
        for name in ("cell", "minutes", "bikes", "room", "change", "steps", "hours")
    )
    # The last two axes are the departure and arrival rates. Capping around half of MAX_QUEUE_LENGTH keeps
    # transitions away from the model's upper bound.
    near_empty = queue.judge(
        minutes,
        np.minimum(bikes, MAX_QUEUE_LENGTH // 2 - np.minimum(change, 0) // 2),
        change,
    )
    near_full = queue.judge(
        minutes,
        np.minimum(free_docks, MAX_QUEUE_LENGTH // 2 + np.maximum(change, 0) // 2),
        -change,
    ).swapaxes(2, 3)
    likelihood = np.where(
        (bikes <= free_docks - change)[:, None, None], near_empty[0], near_full[0]
    )

    bucket_mask = hour_bucket == np.arange(48)[:, None]
    posterior = _smooth_over_hours(
        np.tensordot(bucket_mask * counts, np.log(likelihood + OUTLIER_PROBABILITY), 1)
    )
    empty, full = (
        posterior * np.tensordot(bucket_mask * hours, side[1], 1)
        for side in (near_empty, near_full)
    )
    lost_demand = _estimate_lost_demand(empty.sum(axis=2)), _estimate_lost_demand(
        full.sum(axis=1)
    )
    totals = (hours, rows["hours"][~rows["observed"]], empty, full, *lost_demand)
    return rows[["station_id"]][:1].assign(
        **{name: total.sum() for name, total in zip(_RESULT_COLUMNS, totals)}
    )


def _estimate_lost_demand(blocked_hours: np.ndarray) -> np.ndarray:
    """Estimate the riders lost in each hour bucket from the distribution of blocked hours over the candidate rates.

    Uses the geometric mean of the rates, because a station that stays empty gives no upper bound on its demand.
    """
    hours = blocked_hours.sum(axis=1)
    return hours * np.exp(
        blocked_hours @ np.log(CANDIDATE_RATES) / np.maximum(hours, 1e-300)
    )


def _smooth_over_hours(log_likelihood: np.ndarray) -> np.ndarray:
    """Compute each hour's posterior over rate pairs by forward-backward smoothing over the 24-hour cycle.

    An hour that a station spends empty carries little information, so its estimate relies on the adjacent hours.
    """
    likelihood = np.exp(log_likelihood - log_likelihood.max(axis=(1, 2), keepdims=True))
    likelihood = likelihood.reshape(2, 24, len(CANDIDATE_RATES), len(CANDIDATE_RATES))
    drift = (
        np.exp(
            -0.5
            * (np.log(CANDIDATE_RATES[:, None] / CANDIDATE_RATES) / HOURLY_DRIFT) ** 2
        )
        + JUMP_CHANCE
    )
    drift /= drift.sum(axis=1, keepdims=True)
    posterior = likelihood.copy()
    for direction in (1, -1):
        prior = np.ones_like(likelihood[:, 0])
        # The first 24 steps are a warm-up pass that carries the prior across midnight.
        for step in range(48):
            hour = direction * step % 24
            if step >= 24:
                posterior[:, hour] *= prior
            prior = drift.T @ (prior * likelihood[:, hour]) @ drift
            prior /= prior.sum(axis=(1, 2), keepdims=True)
    return (posterior / posterior.sum(axis=(2, 3), keepdims=True)).reshape(
        log_likelihood.shape
    )
