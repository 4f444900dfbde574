"""Ingestion quality metrics based on the run ledger and the snapshot history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.operators.quantiles import weighted_quantiles
from dockpulse.operators.series import Series, max_before
from dockpulse.operators.snapshots import count_snapshots_where

LOAD_GAP_THRESHOLD = clock.HOUR
LATE_AFTER_SECONDS = 300
LAG_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def ledger_reconciliation(runs: DataFrame, status: DataFrame) -> DataFrame:
    """Reconcile the ledger with the stored snapshots, returning each inconsistent run with its first failed check."""
    row_counts = (
        status.dropna(subset="run_id")
        .groupBy("run_id")
        .agg(F.count("*").alias("rows_found"))
    )
    joined = (
        runs.withColumn("in_ledger", F.lit(True))
        .join(row_counts, "run_id", "full")
        .fillna(0, "rows_found")
    )
    received = F.col("records_received")
    inserted = F.col("records_inserted")
    problem = (
        F.when(F.col("in_ledger").isNull(), "unknown_run")
        .when(
            (F.col("status") != "success") | F.col("finished_at").isNull(),
            "not_finished",
        )
        .when(received.isNull() | inserted.isNull(), "no_counter")
        .when(inserted != F.col("rows_found"), "rows_differ")
        .when(received != inserted, "counters_differ")
    )
    checked = joined.select(
        "run_id", "source", received, inserted, "rows_found", problem.alias("problem")
    )
    return checked.dropna(subset="problem")


def ingestion_health(runs: DataFrame) -> DataFrame:
    """Summarize run counts, inserted records and gaps between successful runs per source and day."""
    succeeded = F.col("status") == "success"
    series = Series.of(runs, ["source"], ["started_at", "run_id"])
    with_last_success = series.look_up(
        last_success=max_before(F.when(succeeded, F.col("started_at")))
    ).rows
    gap = F.when(succeeded, clock.elapsed_micros("last_success", "started_at"))
    return with_last_success.groupBy(
        "source", clock.date_of("started_at").alias("run_date")
    ).agg(
        F.count("*").alias("runs"),
        F.count_if(succeeded).alias("successful_runs"),
        F.count_if(succeeded & (F.col("records_inserted") == 0)).alias("empty_runs"),
        F.coalesce(F.sum(F.when(succeeded, F.col("records_inserted"))), F.lit(0)).alias(
            "records_inserted"
        ),
        (F.max(gap) / clock.SECOND).alias("longest_pause_seconds"),
        F.count_if(gap > LOAD_GAP_THRESHOLD).alias("long_pauses"),
    )


def load_lag_quantiles(status: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute ingestion lag quantiles per source. Snapshots without a known run are grouped under ''.

    Nearly all snapshots in a run have the same lag, so they are pre-aggregated by lag before the join with the ledger.
    """
    lag = (clock.elapsed_micros("snapshot_ts", "ingested_at") / clock.SECOND).alias(
        "lag"
    )
    lag_counts = status.groupBy("run_id", lag).agg(F.count("*").alias("snapshots"))
    with_source = lag_counts.join(
        runs.select("run_id", "source"), "run_id", "left"
    ).fillna("", "source")
    late_count = count_snapshots_where(F.col("lag") > LATE_AFTER_SECONDS).alias(
        "late_snapshots"
    )
    max_lag = F.max("lag").alias("max_lag_seconds")
    return weighted_quantiles(
        with_source, ["source"], "lag", "snapshots", LAG_QUANTILES, late_count, max_lag
    )
