"""KPIs over the full snapshot history.

Snapshots do not store capacity, so historical occupancy uses current capacity. The history is therefore aggregated to
bike counts before joining the stations table: the join stays small, and stored counts stay valid if capacity changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.functions.occupancy import (
    NEARLY_EMPTY,
    NEARLY_FULL,
    exact_state,
    mean_occupancy_pct,
    occupancy_pct,
)
from dockpulse.operators.skew import salted_join
from dockpulse.operators.snapshots import build_bike_histogram, count_snapshots_where
from dockpulse.schemas import BIKES, DOCKS
from dockpulse.session import cached
from dockpulse.sources.store import Store, Table, collect_partition_values
from dockpulse.sources.warehouse import HISTORY, Warehouse

TREND_KEY_COLUMNS = ("station_id", "day_of_week", "hour_of_day")
STORED_TREND = Table("hourly_trend_counts", ("day_of_week",))
# Bitmap of the snapshot ids already merged into the counts, stored as 64-bit words.
MERGED_IDS = Table("merged_snapshots", ("load_date",))

_TREND_SUMS = ("nb_snapshots", "readings", "total_bikes")


def hourly_trend(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each station's mean occupancy by weekday (Sunday is 0) and UTC hour, to anticipate commuter flows."""
    return trend_from_counts(compute_trend_counts(status), stations)


def compute_trend_counts(status: DataFrame) -> DataFrame:
    """Compute the hourly trend's partial aggregates, which are additive across loads."""
    return status.groupBy("station_id", *clock.day_and_hour_columns("snapshot_ts")).agg(
        F.count("*").alias("nb_snapshots"),
        F.count(BIKES).alias("readings"),
        F.sum(BIKES).alias("total_bikes"),
    )


def trend_counts_from_histogram(histogram: DataFrame) -> DataFrame:
    """Compute the same aggregates as ``compute_trend_counts`` from a bike count histogram by weekday and hour."""
    return histogram.groupBy(*TREND_KEY_COLUMNS).agg(
        F.sum("snapshots").alias("nb_snapshots"),
        count_snapshots_where(F.col(BIKES).isNotNull()).alias("readings"),
        F.sum(F.col(BIKES) * F.col("snapshots")).alias("total_bikes"),
    )


def trend_from_counts(counts: DataFrame, stations: DataFrame) -> DataFrame:
    """Derive the hourly trend from the output of ``compute_trend_counts``, using current station capacities."""
    joined = counts.join(stations.select("station_id", "capacity"), "station_id")
    return joined.select(
        *TREND_KEY_COLUMNS,
        mean_occupancy_pct("total_bikes", "readings").alias("avg_occupancy_pct"),
        "nb_snapshots",
    )


def update_stored_trend(status: DataFrame, root: str, **commit_metadata) -> Store:
    """Merge unprocessed snapshots from ``status`` into the trend counts stored at ``root``.

    The store tracks merged ids by load date, so batches may arrive out of order, overlap or be replayed, and only the
    ids for a batch's own load dates are read. Late-arriving snapshots count toward their original weekday and hour.
    """
    store = Store(status.sparkSession, root)
    bitmap_keys = ["load_date", "id_word"]
    bit_mask = F.expr("shiftleft(1L, int(id & 63))")
    new_snapshots = status.withColumns(
        {"load_date": clock.date_of("ingested_at"), "id_word": F.shiftright("id", 6)}
    )
    if store.has(MERGED_IDS):
        merged_bitmap = store.read(
            MERGED_IDS, collect_partition_values(new_snapshots, "load_date")
        )
        merged_bitmap = merged_bitmap.groupBy(bitmap_keys).agg(
            F.bit_or("bits").alias("bits")
        )
        new_snapshots = new_snapshots.join(merged_bitmap, bitmap_keys, "left").where(
            F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) == 0
        )

    with cached(
        new_snapshots.select(
            *bitmap_keys, bit_mask.alias("bit"), "station_id", "snapshot_ts", BIKES
        )
    ) as new_snapshots:
        if not (store.has(STORED_TREND) and new_snapshots.isEmpty()):
            new_bitmap = (
                new_snapshots.groupBy(bitmap_keys)
                .agg(F.bit_or("bit").alias("bits"))
                .hint("rebalance", "load_date")
            )
            store.commit(
                store.merge(
                    STORED_TREND, compute_trend_counts(new_snapshots), _sum_trend_counts
                ),
                MERGED_IDS.append(new_bitmap),
                **commit_metadata,
            )
    return store


def sync_trend_from_warehouse(warehouse: Warehouse, root: str) -> Store:
    """Update the stored trend incrementally, reading only the warehouse files written since the last sync."""
    synced_versions = Store(warehouse.spark, root).notes.get("warehouse_versions", {})
    status = warehouse.read(HISTORY, since=synced_versions.get(warehouse.url, 0))
    return update_stored_trend(
        status,
        root,
        warehouse_versions=synced_versions | {warehouse.url: warehouse.version},
    )


def _sum_trend_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*TREND_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _TREND_SUMS)
    )


def compute_trend_changes(old_trend: DataFrame, new_trend: DataFrame) -> DataFrame:
    """Return the rows where ``new_trend`` has more snapshots than ``old_trend``, with both old and new metrics."""
    old_trend = old_trend.withColumnsRenamed(
        {
            "nb_snapshots": "old_nb_snapshots",
            "avg_occupancy_pct": "old_avg_occupancy_pct",
        }
    )
    joined = new_trend.join(old_trend, list(TREND_KEY_COLUMNS), "left").fillna(
        0, "old_nb_snapshots"
    )
    changed = joined.where(F.col("nb_snapshots") > F.col("old_nb_snapshots"))
    return changed.select(
        *TREND_KEY_COLUMNS,
        "old_nb_snapshots",
        "old_avg_occupancy_pct",
        "nb_snapshots",
        "avg_occupancy_pct",
    )


def critical_duration(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Count each station's nearly empty and nearly full snapshots to identify problem stations."""
    return critical_counts_from_histogram(build_bike_histogram(status), stations)


def critical_counts_from_histogram(
    histogram: DataFrame, stations: DataFrame
) -> DataFrame:
    """Count each station's nearly empty, nearly full and total snapshots from any ``build_bike_histogram`` output."""
    joined = histogram.join(
        stations.select("station_id", "name", "commune", "capacity"), "station_id"
    )
    grouped = joined.groupBy("station_id", "name", "commune")
    return grouped.agg(
        count_snapshots_where(exact_state() == NEARLY_EMPTY).alias(
            "snapshots_quasi_vide"
        ),
        count_snapshots_where(exact_state() == NEARLY_FULL).alias(
            "snapshots_quasi_pleine"
        ),
        F.sum("snapshots").alias("total_snapshots"),
    )


def status_history(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Enrich every snapshot of a known station with attributes, calendar fields and occupancy for analysts.

    The output is clustered by date. Rows are shuffled only once, before the stations' string columns widen them.
    """
    return salted_join(
        status,
        stations,
        "station_id",
        spread_by="id",
        gather_by=clock.date_of("snapshot_ts"),
    ).select(
        "id",
        "station_id",
        "snapshot_ts",
        BIKES,
        DOCKS,
        "name",
        "commune",
        "capacity",
        *clock.day_and_hour_columns("snapshot_ts"),
        occupancy_pct().alias("occupancy_pct"),
    )
