"""Warehouse tables: current stations, snapshot history and the ingestion ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.operators.snapshots import latest_snapshots
from dockpulse.schemas import COLUMNS, ddl
from dockpulse.sources.filesystem import Folder
from dockpulse.sources.store import Store, Table, repartition_by_date, save

STATIONS = Table("stations")
HISTORY = Table("station_status", ("snapshot_date",))
LEDGER = Table("ingestion_runs", ("poll_date",))
VIOLATIONS = Table("load_violations")
# Rejected input files. They are not reprocessed unless they are redelivered.
REFUSALS = Table("refused_loads")
# Latest snapshot per station, maintained by the loader so that current-state queries avoid scanning the history.
LATEST = Table("latest_status")

# Public columns plus loader metadata, such as the poll that last set each station and the file that each run loaded.
STORED_SCHEMAS = {
    STATIONS: ddl("stations", poll_ts="timestamp_ntz", network="string"),
    HISTORY: ddl("station_status", snapshot_date="date"),
    LEDGER: ddl(
        "ingestion_runs",
        object_key="string",
        stations_inserted="bigint",
        stations_updated="bigint",
        poll_date="date",
    ),
}


class Warehouse(Store):
    """A consistent view of the stations, history and ledger tables, all as of the same load."""

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        adopt_from: str | None = None,
        keep_latest: bool = True,
    ) -> "Warehouse":
        """Open the warehouse at ``root``, first creating its tables if they are missing.

        A new warehouse starts empty, or with the tables in the folder ``adopt_from``. Those are read in place and
        never modified, so importing a large history copies no data. ``keep_latest`` builds ``latest_status`` with one
        extra scan of the history, which pays off unless the warehouse is short-lived.
        """
        warehouse = cls(spark, root)
        if warehouse.has(STATIONS):
            return warehouse
        paths = {
            table: adopt_from and f"{adopt_from}/{table.name}.parquet"
            for table in STORED_SCHEMAS
        }
        changes = {
            table: table.adopt(spark, schema, paths[table])
            for table, schema in STORED_SCHEMAS.items()
        }
        history = changes[HISTORY].rows
        ledger = changes[LEDGER].rows
        if keep_latest:
            changes[LATEST] = LATEST.replace(get_latest_per_station(history))
        warehouse.commit(
            *changes.values(),
            last_id=_max_or_zero(history, "id"),
            last_run_id=_max_or_zero(ledger, "run_id"),
        )
        return warehouse

    def public(self, name: str) -> DataFrame:
        """Read a table without the loader's internal columns."""
        return self.read(name).select(*COLUMNS[name])

    @property
    def stations(self) -> DataFrame:
        """One row per station, with its current attributes."""
        return self.public(STATIONS.name)

    @property
    def station_status(self) -> DataFrame:
        """One row per loaded snapshot."""
        return self.public(HISTORY.name)

    @property
    def ingestion_runs(self) -> DataFrame:
        """One row per loaded file."""
        return self.public(LEDGER.name)

    def feed_new_snapshots(self, feed_dir: str) -> None:
        """Incrementally export new snapshots to ``feed_dir`` as plain Parquet for a file stream to consume.

        Streaming directly from the history table's directories would also pick up uncommitted loads.
        """
        feed = Folder(self.spark, feed_dir)
        _, exported_version, last_exported_id = (
            feed.last_match("until-*") or "until-0-0"
        ).split("-")
        if int(last_exported_id) < self.notes["last_id"]:
            new_snapshots = self.read(HISTORY, since=int(exported_version)).where(
                F.col("id") > int(last_exported_id)
            )
            staging_name = feed.draft_name()
            new_snapshots.drop("snapshot_date").write.parquet(
                f"{feed.url}/{staging_name}"
            )
            feed.publish(
                staging_name, f"until-{self.version:010}-{self.notes['last_id']}"
            )


def get_latest_per_station(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per station, as stored in the ``latest_status`` table."""
    return latest_snapshots(
        snapshots, *(name for name in COLUMNS[HISTORY.name] if name != "station_id")
    )


def apply_history_layout(snapshots: DataFrame, num_dates: int = 1) -> DataFrame:
    """Repartition and sort snapshots for appending to the history. Sorted files enable data skipping by station."""
    partitioned = repartition_by_date(
        _with_snapshot_date(snapshots), "snapshot_date", num_dates
    )
    return partitioned.sortWithinPartitions(
        "snapshot_date", "station_id", "snapshot_ts"
    )


def save_by_snapshot_date(
    df: DataFrame, root: str, name: str, gathered: bool = False
) -> DataFrame:
    """Write snapshots to a table partitioned by date like the history, and return them as read back.

    Set ``gathered`` if the input is already partitioned by date, to avoid another shuffle.
    """
    dated_df = (
        _with_snapshot_date(df)
        if gathered
        else _with_snapshot_date(df).hint("rebalance", "snapshot_date")
    )
    return save(dated_df, root, Table(name, HISTORY.partition_by)).drop("snapshot_date")


def _with_snapshot_date(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("snapshot_date", clock.date_of("snapshot_ts"))


def _max_or_zero(df: DataFrame, column: str) -> int:
    return df.agg(F.max(column)).first()[0] or 0
