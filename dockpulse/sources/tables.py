"""Read input tables by name, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.sources.filesystem import Folder
from dockpulse.sources.landed import read_landed, stream_landed
from dockpulse.sources.parquet import read_parquet, stream_parquet
from dockpulse.sources.warehouse import HISTORY, LATEST, Warehouse

_LANDED_TABLES = ("feed_files", "curated_files")


class Tables:
    """Table reader for a folder that holds either a warehouse or ``NAME.parquet`` files or directories.

    Feed and curated files may also be stored as raw files under ``NAME``, with their object keys as relative paths.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._warehouse = Warehouse(spark, data_dir)

    def path(self, name: str) -> str:
        """Return the path of a non-warehouse table."""
        has_raw_dir = name in _LANDED_TABLES and Folder(
            self._spark, self._warehouse.url
        ).glob(name)
        return f"{self._warehouse.url}/{name}{'' if has_raw_dir else '.parquet'}"

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        if name in self._warehouse.tables:
            return self._warehouse.public(name)
        if name in _LANDED_TABLES:
            return read_landed(self._spark, self.path(name))
        return read_parquet(self._spark, self.path(name), name)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a non-warehouse table as a file stream."""
        if name in _LANDED_TABLES:
            return stream_landed(self._spark, self.path(name), max_files_per_trigger)
        return stream_parquet(self._spark, self.path(name), name, max_files_per_trigger)

    @property
    def stations(self) -> DataFrame:
        """One row per station, with its current attributes."""
        return self.read("stations")

    @property
    def station_status(self) -> DataFrame:
        """One row per loaded snapshot."""
        return self.read("station_status")

    @property
    def dated_status(self) -> DataFrame:
        """``station_status``, plus ``snapshot_date`` for partition pruning when read from a warehouse."""
        return (
            self._warehouse.read(HISTORY)
            if self._warehouse.has(HISTORY)
            else self.station_status
        )

    @property
    def latest_status(self) -> DataFrame | None:
        """The latest snapshot per station, or None if the folder has no such warehouse table."""
        return self._warehouse.read(LATEST) if self._warehouse.has(LATEST) else None

    @property
    def current_status(self) -> DataFrame:
        """Snapshots that include each station's latest: ``latest_status`` if available, else the full history."""
        return (
            self._warehouse.read(LATEST)
            if self._warehouse.has(LATEST)
            else self.station_status
        )

    @property
    def ingestion_runs(self) -> DataFrame:
        """One row per load."""
        return self.read("ingestion_runs")


def read_status_and_stations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read ``station_status`` and ``stations``, the inputs of most jobs, as of the same version."""
    tables = Tables(spark, data_dir)
    return tables.station_status, tables.stations


def read_current_status_and_stations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read ``current_status`` and ``stations`` as of the same version, for jobs that need only the latest snapshots."""
    tables = Tables(spark, data_dir)
    return tables.current_status, tables.stations
