"""Forecast next-hour occupancy and the risk that it is critical.

A station's hourly occupancy is that of its last reading in the hour. Per-station historical averages are the features
of one small regression shared by all stations. Stations without history therefore still get a forecast, and the model
size does not depend on the network size. The last days of the history are held out for evaluation and excluded from
both the averages and the regression training data.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.functions.occupancy import DEFAULT_THRESHOLDS, alert_type, exact_pct
from dockpulse.operators.sizing import task_count_for_rows
from dockpulse.operators.snapshots import (
    max_snapshot_ts,
    get_last_hourly_readings,
    join_station_capacity,
)
from dockpulse.session import materialize
from dockpulse.sources.store import Table

HELD_OUT_DAYS = 2
# Prior for a station's hourly forecast RMSE, in percentage points. Its weight falls as history accumulates.
PRIOR_SPREAD_PCT = 10.0

FORECASTS = Table("next_hour_forecast")
RISKS = Table("next_hour_risk")


def forecast_occupancy(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Predict each station's occupancy (``predicted_pct``) for every hour that follows an observed hour."""
    examples = materialize(_build_features(status, stations))
    previous = F.col("previous_pct")
    headroom = (
        F.when(F.col("usual_change") > 0, 100 - previous).otherwise(previous) / 100
    )
    features = [
        F.col("usual_change"),
        F.col("usual_change") * headroom,
        F.col("usual_gap"),
        F.col("last_change"),
        previous,
    ]
    regression = LinearRegression(solver="normal", regParam=1e-4)
    predicted_change = _fit(
        regression,
        examples.where("is_training"),
        features,
        F.col("actual_pct") - previous,
    )
    upper_bound = F.greatest(previous, F.lit(100))
    return examples.withColumn(
        "predicted_pct",
        F.greatest(F.least(previous + predicted_change, upper_bound), F.lit(0)),
    )


def critical_risk(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Predict each station's ``risk`` of becoming critical for every hour that follows a non-critical hour.

    The main feature is the forecast's margin to the nearest threshold, divided by the station's forecast RMSE.
    """
    error = F.col("actual_pct") - F.col("predicted_pct")
    rmse = F.sqrt(
        _leave_one_out_mean(
            error * error,
            Window.partitionBy("station_id"),
            prior=F.lit(PRIOR_SPREAD_PCT**2),
        )
    )
    forecasts = forecast_occupancy(status, stations)
    forecasts = forecasts.repartition(
        task_count_for_rows(forecasts), "station_id"
    ).withColumn("spread", rmse)
    examples = materialize(forecasts.where(alert_type("previous_pct").isNull()))

    def margin(pct_col: str) -> Column:
        return F.least(
            F.col(pct_col) - DEFAULT_THRESHOLDS.low,
            DEFAULT_THRESHOLDS.high - F.col(pct_col),
        ) / F.col("spread")

    expected_margin = margin("predicted_pct")
    features = [
        expected_margin,
        F.asinh(expected_margin),
        F.asinh(margin("previous_pct")),
        F.col("usual_risk"),
    ]
    regression = LogisticRegression(maxIter=25, regParam=1e-4, tol=1e-4)
    log_odds = _fit(
        regression, examples.where("is_training"), features, F.col("became_critical")
    )
    return examples.withColumn("risk", 1 / (1 + F.exp(-log_odds)))


def held_out(predictions: DataFrame, *columns: str) -> DataFrame:
    """Return the predictions for held-out hours with a known outcome."""
    test_set = predictions.where(
        ~F.col("is_training") & F.col("actual_pct").isNotNull()
    )
    return test_set.select("station_id", "hour_start", "previous_pct", *columns)


def coming(predictions: DataFrame, column: str) -> DataFrame:
    """Return the prediction for the hour after each station's last observed hour."""
    return predictions.where("is_coming").select(
        "station_id", "hour_start", "previous_pct", column
    )


def _build_features(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Build one feature row for the hour after each observed hour.

    A station has at most one row per hour, so windows partitioned by station stay small.
    """
    by_station = get_last_hourly_readings(status).repartition(
        task_count_for_rows(status), "station_id"
    )
    hourly = join_station_capacity(by_station, stations).select(
        "station_id", "hour", exact_pct().alias("previous_pct")
    )
    station_window = Window.partitionBy("station_id").orderBy("hour")
    previous = F.col("previous_pct")
    actual = F.col("actual_pct")

    def occupancy_at(offset: int) -> Column:
        is_adjacent = (
            F.lead("hour", offset).over(station_window) == F.col("hour") + offset
        )
        return F.when(is_adjacent, F.lead(previous, offset).over(station_window))

    examples = hourly.select(
        "station_id",
        clock.period_start(F.col("hour") + 1, clock.HOUR).alias("hour_start"),
        previous,
        occupancy_at(1).alias("actual_pct"),
        F.coalesce(previous - occupancy_at(-1), F.lit(0)).alias("last_change"),
        F.lead("hour").over(station_window).isNull().alias("is_coming"),
    )
    before_holdout = clock.date_of("hour_start") < F.date_sub(
        clock.date_of(max_snapshot_ts(status)), HELD_OUT_DAYS
    )
    examples = examples.withColumns(
        {
            "is_training": before_holdout & actual.isNotNull(),
            "became_critical": alert_type(actual).isNotNull(),
        }
    )

    seasonal_window = Window.partitionBy(
        "station_id", clock.is_weekend("hour_start"), F.hour("hour_start")
    )
    return examples.withColumns(
        {
            "usual_change": _leave_one_out_mean(
                actual - previous, seasonal_window, prior=F.lit(0)
            ),
            "usual_gap": _leave_one_out_mean(actual, seasonal_window, prior=previous)
            - previous,
            "usual_risk": _leave_one_out_mean(
                F.col("became_critical").cast("int"), seasonal_window, prior=F.lit(0)
            ),
        }
    )


def _leave_one_out_mean(value: Column, peers: WindowSpec, prior: Column) -> Column:
    """Average the window's training rows and one ``prior`` value, excluding the current row to avoid target leakage."""
    training_value = F.when(F.col("is_training"), value).otherwise(0)
    weight = F.col("is_training").cast("int")
    return (F.sum(training_value).over(peers) - training_value + prior) / (
        F.sum(weight).over(peers) - weight + 1
    )


def _fit(
    regression: LinearRegression | LogisticRegression,
    rows: DataFrame,
    features: list[Column],
    label: Column,
) -> Column:
    """Fit a regression and return its linear predictor as a column expression, or 0 if there are no training rows."""
    if rows.isEmpty():
        return F.lit(0.0)
    vector = array_to_vector(F.array(*features))
    model = regression.fit(
        rows.select(vector.alias("features"), label.cast("double").alias("label"))
    )
    weights = model.coefficients.toArray().tolist()
    return sum(
        (feature * weight for feature, weight in zip(features, weights)),
        F.lit(model.intercept),
    )
