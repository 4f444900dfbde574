"""Data quality queries over the tables in a data directory. Each run writes its output to a new scratch location."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.plans.quality import constraints, loads, snapshots
from dockpulse.session import scratch_folder
from dockpulse.sources.store import save
from dockpulse.sources.tables import Tables, read_status_and_stations
from dockpulse.sources.warehouse import save_by_snapshot_date


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keys of rows that violate a constraint and return the violation count for every constraint."""
    catalog = Tables(spark, data_dir)
    tables = {name: catalog.read(name) for name in constraints.PRIMARY_KEYS}
    violations = save(
        constraints.find_constraint_violations(tables),
        scratch_folder(spark, "reports"),
        constraints.CONSTRAINT_VIOLATIONS,
    )
    return constraints.summarize_constraints(tables, violations)


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ingestion runs that fail ledger reconciliation."""
    tables = Tables(spark, data_dir)
    return loads.ledger_reconciliation(tables.ingestion_runs, tables.station_status)


def ingestion_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ingestion health metrics for each source."""
    return loads.ingestion_health(Tables(spark, data_dir).ingestion_runs)


def load_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingestion lag quantiles for each source."""
    tables = Tables(spark, data_dir)
    return loads.load_lag_quantiles(tables.station_status, tables.ingestion_runs)


def snapshot_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the snapshots that fail consistency checks for each station."""
    return snapshots.snapshot_consistency(*read_status_and_stations(spark, data_dir))


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated snapshot history."""
    deduplicated = snapshots.deduplicate_history(Tables(spark, data_dir).station_status)
    return save_by_snapshot_date(
        deduplicated,
        scratch_folder(spark, "export"),
        "compacted_history",
        gathered=True,
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reporting gaps longer than two hours."""
    return snapshots.reporting_gaps(Tables(spark, data_dir).station_status)


def frozen_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which a station's counters appear to be frozen."""
    return snapshots.frozen_counters(Tables(spark, data_dir).station_status)
