"""A file-based store of Parquet or JSON tables with atomic multi-table commits.

Plain files have no transactions, but a load must update three tables atomically. Spark therefore writes each change to
a new folder, and a small manifest, written last, lists the folders that make up each table::

    ROOT/stations/part=v0000000007-3f9.../...
    ROOT/station_status/part=v0000000007-3f9.../snapshot_date=2025-04-08/...
    ROOT/commits/0000000007.json

Readers use the latest manifest, so they never see partial output from a failed job. Files are never overwritten or
deleted, which also keeps concurrent reads safe. A store supports only one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any, Literal

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockpulse.sources.filesystem import Folder

COMMITS = "commits"
ADOPTED = "adopted"
# Up to this many dates, writing one file per task and date is cheaper than a shuffle.
REPARTITION_DATE_THRESHOLD = 3

# By default, the JSON writer omits null fields and truncates timestamps to milliseconds.
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
}


@dataclass(frozen=True)
class Table:
    """The name and file layout of a table. A *partition* is a value of its last ``partition_by`` column."""

    name: str
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"

    def append(self, df: DataFrame, **notes: Any) -> "Change":
        """Return a change that appends ``df`` to the table and merges ``notes`` into the store's metadata."""
        return Change(self, df, "append", notes=notes)

    def replace(self, df: DataFrame) -> "Change":
        """Return a change that overwrites the table with ``df``."""
        return Change(self, df, "replace")

    def replace_partitions(self, df: DataFrame, also: Iterable = ()) -> "Change":
        """Return a change that overwrites the partitions in ``df``, plus those in ``also`` even if they get no rows."""
        return Change(self, df, "replace_partitions", frozenset(map(str, also)))

    def adopt(self, spark: SparkSession, schema: str, path: str | None) -> "Change":
        """Return a metadata-only change that creates the table, empty or over external Parquet files at ``path``."""
        if not path:
            return Change(
                self, create_empty_df(spark, StructType.fromDDL(schema)), "adopt"
            )
        return Change(
            self,
            spark.read.schema(schema).parquet(path),
            "adopt",
            adopted=Folder(spark, path).url,
        )


@dataclass(frozen=True)
class Change:
    """A pending write to one table, applied on commit."""

    table: Table
    rows: DataFrame
    mode: Literal["append", "replace", "replace_partitions", "adopt"]
    partitions: frozenset[str] = frozenset()
    adopted: str | None = None
    notes: dict[str, Any] = field(default_factory=dict)


class Store:
    """A snapshot of the tables under ``root``: the latest commit when opened, plus this instance's own commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.url = self._folder.url
        latest_manifest_path = self._folder.last_match(f"{COMMITS}/*.json")
        empty_manifest = {"version": 0, "tables": {}, "notes": {}}
        self._manifest = (
            json.loads(self._folder.read_text(latest_manifest_path))
            if latest_manifest_path
            else empty_manifest
        )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    @property
    def notes(self) -> dict[str, Any]:
        """Small metadata values committed together with the data, such as the last assigned ID."""
        return self._manifest["notes"]

    @property
    def tables(self) -> dict[str, Table]:
        """The committed tables, keyed by name."""
        entries = self._manifest["tables"].items()
        return {
            name: Table(name, tuple(entry["partition_by"]), entry["format"])
            for name, entry in entries
        }

    def has(self, table: Table) -> bool:
        """Return whether the table has been committed, even if it is empty."""
        return table.name in self._manifest["tables"]

    def partitions(self, table: Table) -> set[str]:
        """Return the table's non-empty partitions."""
        return set(
            map(_parse_partition_value, self._manifest["tables"][table.name]["folders"])
        )

    def adopted_path(self, table: Table) -> str | None:
        """Return the path of any external files that the table still references; see ``Table.adopt``."""
        return self._manifest["tables"][table.name].get(ADOPTED)

    def present_and_later_manifests(self) -> str:
        """Return a glob pattern matching the current manifest and all later ones."""
        return f"{self.url}/{COMMITS}/{_newer_versions_glob(self.version - 1)}.json"

    def present_and_later_parts(self, table: Table) -> list[str]:
        """Return table-relative glob patterns for the current version's folders and any added by later versions."""
        return [
            *self._manifest["tables"][table.name]["folders"],
            f"part=v{_newer_versions_glob(self.version)}-*",
        ]

    def read(
        self, table: Table | str, partitions: Collection | None = None, since: int = 0
    ) -> DataFrame:
        """Read a table, optionally pruned to ``partitions`` or to files written after version ``since``.

        Pruned folders are never listed. Either filter may return extra rows: compaction rewrites old rows, and adopted
        external files are unpartitioned, so they are read in full unless ``since`` excludes them.
        """
        name = table if isinstance(table, str) else table.name
        if name not in self._manifest["tables"]:
            raise FileNotFoundError(
                f"No table {name} has been committed under {self.url}"
            )
        df = self._written_rows(name, partitions, since)
        adopted_path = self._manifest["tables"][name].get(ADOPTED)
        if adopted_path and not since:
            df = df.unionByName(
                self.spark.read.schema(df.schema)
                .parquet(adopted_path)
                .select(df.columns)
            )
        return df

    def _written_rows(
        self, name: str, partitions: Collection | None, since: int = 0
    ) -> DataFrame:
        entry = self._manifest["tables"][name]
        schema = StructType.fromJson(entry["schema"])
        partition_filter = None if partitions is None else set(map(str, partitions))
        folders = [
            folder
            for folder in entry["folders"]
            if partition_filter is None
            or _parse_partition_value(folder) in partition_filter
        ]
        folders = [folder for folder in folders if folder >= _part_prefix(since + 1)]

        if not folders:
            return create_empty_df(self.spark, schema)
        base_path = f"{self.url}/{name}"
        reader = self.spark.read.option("basePath", base_path)
        return reader.load(
            [f"{base_path}/{folder}" for folder in folders], entry["format"], schema
        ).select(schema.names)

    def commit(self, *changes: Change, **notes: Any) -> None:
        """Write the changes concurrently, then publish them and ``notes`` atomically."""
        part = f"{_part_prefix(self.version + 1)}-{uuid.uuid4().hex[:12]}"
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(self._write), c, part)
                for c in changes
            ]
        notes |= {
            key: value for change in changes for key, value in change.notes.items()
        }
        self._publish(
            {
                change.table.name: future.result()
                for change, future in zip(changes, futures)
            },
            notes,
        )

    def merge(
        self,
        table: Table,
        updates: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> Change:
        """Return a change that upserts ``updates`` into the affected partitions, without reading the others.

        ``combine`` reduces existing and new rows to one per key. ``updates`` is evaluated twice, so cache it.
        """
        if not self.has(table):
            return table.replace(updates)
        existing = self._written_rows(
            table.name, collect_partition_values(updates, table.partition_by[-1])
        )
        return table.replace_partitions(combine(existing.unionByName(updates)))

    def compact(self) -> None:
        """Compact partitions that appends have fragmented across multiple folders into a few well-sized files."""
        changes = []
        for name, table in self.tables.items():
            folders = self._manifest["tables"][name]["folders"]
            if not table.partition_by:
                if len(folders) > 1:
                    changes.append(table.replace(self.read(table).hint("rebalance")))
                continue
            folder_counts = Counter(folder.partition("/")[2] for folder in folders)
            fragmented_partitions = {
                _parse_partition_value(path)
                for path, count in folder_counts.items()
                if count > 1
            }
            if fragmented_partitions:
                df = self._written_rows(name, fragmented_partitions).hint(
                    "rebalance", *table.partition_by
                )
                changes.append(table.replace_partitions(df))
        if changes:
            self.commit(*changes)

    def obsolete_paths(self) -> list[str]:
        """List folders and manifests unreferenced by this version. Delete them only while no job is using the store."""
        paths = [
            path
            for path in self._folder.glob(f"{COMMITS}/*.json")
            if path < _manifest_path(self.version)
        ]
        for name, table in self.tables.items():
            live_folders = set(self._manifest["tables"][name]["folders"])
            paths += [
                f"{name}/{folder}"
                for folder in self._folders_of(table, "part=v*")
                if folder not in live_folders
            ]
        return [f"{self.url}/{path}" for path in paths]

    def _folders_of(self, table: Table, part: str) -> list[str]:
        pattern = "/".join(
            [table.name, part, *(f"{column}=*" for column in table.partition_by)]
        )
        return [
            path.removeprefix(f"{table.name}/") for path in self._folder.glob(pattern)
        ]

    def _write(self, change: Change, part: str) -> dict:
        """Write a change's rows to a new folder and return the table's next manifest entry."""
        table = change.table
        if change.mode == "adopt":
            return _manifest_entry(table, change.rows.schema, [], change.adopted)
        writer = change.rows.write.format(table.format).options(
            **_WRITE_OPTIONS[table.format]
        )
        writer.partitionBy(*table.partition_by).save(f"{self.url}/{table.name}/{part}")
        new_folders = self._folders_of(table, part)

        previous_entry = (
            {}
            if change.mode == "replace"
            else self._manifest["tables"].get(table.name, {})
        )
        retained_folders = previous_entry.get("folders", [])
        if change.mode == "replace_partitions":
            replaced_partitions = change.partitions | set(
                map(_parse_partition_value, new_folders)
            )
            retained_folders = [
                folder
                for folder in retained_folders
                if _parse_partition_value(folder) not in replaced_partitions
            ]
        return _manifest_entry(
            table,
            change.rows.schema,
            retained_folders + new_folders,
            previous_entry.get(ADOPTED),
        )

    def _publish(self, entries: dict[str, dict], notes: dict[str, Any]) -> None:
        manifest = {
            "version": self.version + 1,
            "tables": self._manifest["tables"] | entries,
            "notes": self.notes | notes,
        }
        self._folder.create_text(
            _manifest_path(manifest["version"]), json.dumps(manifest)
        )
        self._manifest = manifest


def save(df: DataFrame, root: str, table: Table) -> DataFrame:
    """Overwrite a table under ``root`` with ``df`` and return the committed data, read back from the store."""
    store = Store(df.sparkSession, root)
    store.commit(table.replace(df))
    return store.read(table)


def collect_partition_values(df: DataFrame, column: str) -> list:
    """Collect a partition column's distinct non-null values. These are dates or weekdays, so cardinality is low."""
    return [value for (value,) in df.select(column).dropna().distinct().collect()]


def repartition_by_date(df: DataFrame, column: str, num_dates: int) -> DataFrame:
    """Rebalance by date if ``num_dates`` exceeds the threshold, so backfills do not write a file per task and date."""
    return (
        df.hint("rebalance", column) if num_dates > REPARTITION_DATE_THRESHOLD else df
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def _manifest_entry(
    table: Table, schema: StructType, folders: list[str], adopted_path: str | None
) -> dict:
    layout = {"format": table.format, "partition_by": table.partition_by}
    entry = layout | {"schema": schema.jsonValue(), "folders": folders}
    return entry | {ADOPTED: adopted_path} if adopted_path else entry


def _manifest_path(version: int) -> str:
    return f"{COMMITS}/{version:010}.json"


def _part_prefix(version: int) -> str:
    return f"part=v{version:010}"


def _newer_versions_glob(version: int) -> str:
    """Build a glob pattern for versions above ``version`` by matching a common prefix followed by a greater digit."""
    digits = f"{version:010}"
    patterns = (
        f"{digits[:i]}[{int(digit) + 1}-9]{'?' * (9 - i)}"
        for i, digit in enumerate(digits)
        if digit < "9"
    )
    return f"{{{','.join(patterns)}}}"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
