"""Load jobs. Each updates the stations, history and ledger tables in a single atomic commit."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions import clock, object_keys
from dockpulse.plans.ingest import zones
from dockpulse.plans.kpis.views import refresh_views
from dockpulse.plans.load import curated, steps
from dockpulse.session import cached
from dockpulse.sources.landed import filter_files_by_keys, spread
from dockpulse.sources.store import Change, Store, collect_partition_values
from dockpulse.sources.warehouse import (
    HISTORY,
    LATEST,
    LEDGER,
    REFUSALS,
    STATIONS,
    VIOLATIONS,
    Warehouse,
    apply_history_layout,
    get_latest_per_station,
)


def load_latest(
    files: DataFrame, warehouse_root: str, load_time: datetime | None = None
) -> Warehouse:
    """Load each network's latest curated file, even if it was already loaded.

    If that file is invalid, its network is left unchanged, with no fallback to an older file. Raises
    ``FileNotFoundError`` if there are no files at all.
    """
    latest_files = curated.get_latest_files(curated.require_files(files))
    return load(
        curated.deliveries_from_files(latest_files),
        Warehouse.create(files.sparkSession, warehouse_root),
        load_time,
    )


def load_pending(
    files: DataFrame, warehouse_root: str, load_time: datetime | None = None
) -> Warehouse:
    """Load every curated file that is not in the ledger yet, so that reruns and restarts are idempotent."""
    warehouse = Warehouse.create(files.sparkSession, warehouse_root)
    if "landed_at" not in files.columns:
        files = files.withColumn("landed_at", clock.timestamp_literal(clock.utc_now()))
    pending_files = get_pending_files(files, warehouse)
    return load(
        curated.deliveries_from_files(spread(pending_files)),
        warehouse,
        load_time,
        landed=pending_files,
    )


def get_pending_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the curated files that the warehouse has neither loaded nor refused, selected by key only."""
    if not warehouse.has(VIOLATIONS):
        return files
    pending_files = _exclude_loaded(curated.with_poll_columns(files), warehouse)
    if warehouse.has(REFUSALS):
        pending_files = pending_files.join(
            warehouse.read(REFUSALS), ["object_key", "landed_at"], "left_anti"
        )
    return filter_files_by_keys(files, pending_files)


def load_zone(
    zone_store: Store, warehouse_root: str, load_time: datetime | None = None
) -> Warehouse:
    """Incrementally load the curated zone's polls that are not in the ledger yet.

    The warehouse tracks the last zone version it read, so the cost scales with new data rather than total zone size.
    """
    warehouse = Warehouse.create(zone_store.spark, warehouse_root)
    deliveries, notes = get_pending_polls(zone_store, warehouse)
    return load(deliveries, warehouse, load_time, **notes)


def get_pending_polls(
    zone_store: Store, warehouse: Warehouse
) -> tuple[DataFrame, dict]:
    """Return deliveries for the zone's polls that were neither loaded nor refused, along with their commit metadata.

    Compaction can make old polls appear new without their rows, so previously refused polls must not be revalidated.
    """
    last_read_versions = warehouse.notes.get("zone_versions", {})
    since = last_read_versions.get(zone_store.url, 0)
    key = object_keys.object_key(object_keys.CURATED_DATASET)
    polls = zone_store.read(zones.POLLS, since=since)
    # Rows of loaded and refused polls are also read, so include them in the row count.
    row_count = polls.agg(F.sum("curated_rows")).first()[0] or 0
    polls = _exclude_loaded(polls.withColumn("object_key", key), warehouse)
    if warehouse.has(VIOLATIONS):
        polls = polls.join(warehouse.read(VIOLATIONS), "object_key", "left_anti")
    deliveries = curated.deliveries_from_zone(
        polls, zone_store.read(zones.CURATED, since=since), row_count
    )
    return deliveries, {
        "zone_versions": last_read_versions | {zone_store.url: zone_store.version}
    }


def run_cycle(
    files: DataFrame,
    zones_root: str,
    warehouse_root: str,
    load_time: datetime | None = None,
) -> Warehouse:
    """Ingest landed feed files, then load the curated zone. Safe to rerun after an interruption at any point."""
    return load_zone(zones.ingest(files, zones_root), warehouse_root, load_time)


def load(
    deliveries: DataFrame,
    warehouse: Warehouse,
    load_time: datetime | None = None,
    landed: DataFrame | None = None,
    **notes,
) -> Warehouse:
    """Load the valid deliveries and record the violations of the invalid ones in the ``load_violations`` table.

    If the deliveries' source files are passed as ``landed``, the refused files are recorded as well.
    """
    load_time = load_time or clock.utc_now()
    with cached(curated.validate_deliveries(deliveries)) as validated:
        violations, reports = curated.violations(validated), []
        if landed is not None:
            refused_files = landed.select("object_key", "landed_at").join(
                violations, "object_key", "left_semi"
            )
            reports.append(REFUSALS.append(refused_files))
        if warehouse.has(VIOLATIONS):
            violations = violations.join(
                warehouse.read(VIOLATIONS), ["object_key", "pos", "rule"], "left_anti"
            )
        reports.append(VIOLATIONS.append(violations))

        valid_deliveries = curated.filter_valid_deliveries(validated)
        agg_exprs = (
            F.count("*"),
            F.sum("size"),
            F.size(F.collect_set(clock.date_of("poll_ts"))),
        )
        file_count, record_count, date_count = valid_deliveries.agg(*agg_exprs).first()
        if file_count:
            last_run_id = warehouse.notes["last_run_id"]
            last_id = warehouse.notes["last_id"]
            notes |= {
                "last_run_id": last_run_id + file_count,
                "last_id": last_id + record_count,
            }
            num_partitions = curated.estimate_record_tasks(
                warehouse.spark, record_count
            )
            with (
                cached(
                    steps.assign_run_ids(valid_deliveries, last_run_id, last_id)
                ) as runs,
                cached(
                    steps.compute_station_changes(valid_deliveries, num_partitions)
                ) as station_changes,
            ):
                snapshots = steps.build_snapshot_rows(
                    valid_deliveries, runs, load_time, num_partitions
                )
                changes = _build_table_changes(
                    warehouse, snapshots, runs, station_changes, load_time
                )
                warehouse.commit(
                    HISTORY.append(apply_history_layout(snapshots, date_count)),
                    *changes,
                    *reports,
                    **notes,
                )
            refresh_views(warehouse)
        elif not all(report.rows.isEmpty() for report in reports):
            warehouse.commit(*reports, **notes)
    return warehouse


def _build_table_changes(
    warehouse: Warehouse,
    snapshots: DataFrame,
    runs: DataFrame,
    station_changes: DataFrame,
    load_time: datetime,
) -> Iterator[Change]:
    existing_stations = warehouse.read(STATIONS)
    yield STATIONS.replace(
        steps.upsert_stations(existing_stations, station_changes, load_time)
    )
    yield LEDGER.append(
        steps.build_ledger_rows(runs, station_changes, existing_stations, load_time)
    )
    if warehouse.has(LATEST):
        yield LATEST.replace(
            get_latest_per_station(snapshots.unionByName(warehouse.read(LATEST)))
        )


def _exclude_loaded(polls: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Drop rows whose ``object_key`` is already loaded, reading only the ledger partitions for their poll dates."""
    if not warehouse.partitions(LEDGER):
        return polls
    poll_dates = collect_partition_values(
        polls.withColumn("poll_date", clock.date_of("poll_ts")), "poll_date"
    )
    # Skip the first version: it only creates the tables, and the runs it adopted have no object key.
    return polls.join(
        warehouse.read(LEDGER, poll_dates, since=1), "object_key", "left_anti"
    )
