"""SQL views over the warehouse's three tables and six KPIs.

The views are defined as SQL over the warehouse's directories. Spark resolves such a view on every query, so it picks
up later loads from any process without a refresh. A DataFrame-backed view would keep its initial file listing.

A view lists only the directories that were live when it was published, plus later ones. Each load republishes it where
possible, so that a query reads a single manifest and lists no obsolete versions.
"""

from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.occupancy import (
    DEFAULT_THRESHOLDS,
    NEARLY_EMPTY,
    NEARLY_FULL,
    to_tenths,
)
from dockpulse.schemas import COLUMNS, COUNTS
from dockpulse.sources.filesystem import Folder
from dockpulse.sources.store import ADOPTED, Table
from dockpulse.sources.warehouse import HISTORY, LATEST, STORED_SCHEMAS, Warehouse

_LOW = DEFAULT_THRESHOLDS.low
_HIGH = DEFAULT_THRESHOLDS.high
# History view that exposes ``snapshot_date``, so that filtering on it prunes partitions.
DATED_HISTORY = "station_status_by_date"
# Warehouse subdirectory with an empty marker file for each database the views are published in.
_PUBLISHED_DATABASES_DIR = "published_in"
# Session config key that records which warehouse the temporary views point to.
_TEMP_VIEW_WAREHOUSE_SETTING = "dockpulse.views.warehouse"
_EMPTY_PARTITION = "part=no-rows"


def _percent(numerator: str, denominator: str, guard: str) -> str:
    decimal_pct = (
        f"try_divide(CAST({numerator} AS DECIMAL(20, 0)) * 100, {denominator})"
    )
    return f"if({guard} > 0, CAST(round({decimal_pct}, 1) AS DOUBLE), 0)"


# Listed in dependency order. {db} is the prefix of the database the views are published in, and
# {current_status} is the smallest table that contains each station's latest snapshot.
KPI_VIEWS = {
    "v_station_occupancy": f"""
        WITH latest AS (
          SELECT station_id, max_by(struct({", ".join(COUNTS)}, snapshot_ts), struct(snapshot_ts, id)) AS newest
          FROM {{db}}{{current_status}} GROUP BY station_id)
        SELECT station_id, name, capacity, lat, lon, commune, newest.*,
               {_percent("newest.num_bikes_available", "capacity", guard="capacity")} AS occupancy_pct
        FROM {{db}}stations JOIN latest USING (station_id)""",
    "v_critical_stations": f"""
        SELECT *, if(occupancy_pct < {_LOW}, '{NEARLY_EMPTY}', '{NEARLY_FULL}') AS alert_type
        FROM {{db}}v_station_occupancy WHERE occupancy_pct NOT BETWEEN {_LOW} AND {_HIGH}""",
    "v_hourly_trend": f"""
        WITH cells AS (
          SELECT station_id, dayofweek(snapshot_ts) - 1 AS day_of_week, hour(snapshot_ts) AS hour_of_day,
                 sum(num_bikes_available) AS bikes, count(num_bikes_available) AS readings, count(*) AS nb_snapshots
          FROM {{db}}station_status GROUP BY ALL)
        SELECT station_id, day_of_week, hour_of_day,
               {_percent("bikes", "readings * capacity", guard="capacity")} AS avg_occupancy_pct, nb_snapshots
        FROM cells JOIN {{db}}stations USING (station_id)""",
    "v_critical_duration": f"""
        WITH histogram AS (
          SELECT station_id, num_bikes_available AS bikes, count(*) AS snapshots
          FROM {{db}}station_status GROUP BY ALL),
        levels AS (
          SELECT station_id, name, commune, snapshots, if(capacity > 0, try_divide(100D * bikes, capacity), 0) AS pct
          FROM histogram JOIN {{db}}stations USING (station_id))
        SELECT station_id, name, commune,
               sum(if(pct < {_LOW}, snapshots, 0)) AS snapshots_quasi_vide,
               sum(if(pct > {_HIGH}, snapshots, 0)) AS snapshots_quasi_pleine,
               sum(snapshots) AS total_snapshots
        FROM levels GROUP BY ALL""",
    "v_bike_type_ratio": f"""
        SELECT station_id, name, mechanical_available, ebike_available, num_bikes_available,
               {_percent("ebike_available", "num_bikes_available", guard="num_bikes_available")} AS ebike_pct,
               snapshot_ts
        FROM {{db}}v_station_occupancy""",
    "v_global_summary": f"""
        SELECT count(*) AS total_stations, sum(num_bikes_available) AS total_bikes,
               sum(mechanical_available) AS total_mechanical, sum(ebike_available) AS total_ebike,
               sum(num_docks_available) AS total_docks,
               count_if(occupancy_pct < {_LOW}) AS stations_quasi_vides,
               count_if(occupancy_pct > {_HIGH}) AS stations_quasi_pleines,
               round(avg(rint(occupancy_pct * 10))) / 10 AS avg_occupancy_pct
        FROM {{db}}v_station_occupancy""",
}

_CONTROL_MEASURES = {
    "v_station_occupancy": "occupancy_pct",
    "v_critical_stations": "occupancy_pct",
    "v_hourly_trend": "avg_occupancy_pct",
    "v_critical_duration": "snapshots_quasi_vide + snapshots_quasi_pleine",
    "v_bike_type_ratio": "ebike_pct",
    "v_global_summary": "avg_occupancy_pct",
}


def publish_views(
    spark: SparkSession, warehouse_root: str, database: str | None = None
) -> None:
    """Create the warehouse if it is missing and register its tables and KPIs as views. Idempotent.

    With a ``database``, the views are permanent and visible to all sessions sharing the catalog; otherwise temporary.
    """
    warehouse = Warehouse.create(spark, warehouse_root)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        if database not in _list_published_databases(warehouse):
            Folder(spark, warehouse.url).create_text(
                f"{_PUBLISHED_DATABASES_DIR}/{database}", ""
            )
    else:
        spark.conf.set(_TEMP_VIEW_WAREHOUSE_SETTING, warehouse.url)
    _create_table_views(warehouse, database)
    current_status = LATEST if warehouse.has(LATEST) else HISTORY
    for name, query in KPI_VIEWS.items():
        _create_view(
            warehouse,
            database,
            name,
            query.format(
                db=_database_prefix(database), current_status=current_status.name
            ),
        )


def refresh_views(warehouse: Warehouse) -> None:
    """Recreate the warehouse's table views in this session and its catalog so that they skip obsolete versions."""
    catalog = warehouse.spark.catalog
    if warehouse.spark.conf.get(_TEMP_VIEW_WAREHOUSE_SETTING, None) == warehouse.url:
        _create_table_views(warehouse, None)
    for database in _list_published_databases(warehouse):
        view_name = _database_prefix(database) + DATED_HISTORY
        if catalog.tableExists(view_name) and catalog.getTable(
            view_name
        ).description == _view_comment(warehouse):
            _create_table_views(warehouse, database)


def compute_control_totals(
    spark: SparkSession, database: str | None = None
) -> DataFrame:
    """Return each published KPI view's row count and the sum of its main measure, for validating a deployment."""

    def aggregate_view(view: str, measure: str) -> DataFrame:
        return spark.table(_database_prefix(database) + view).agg(
            F.lit(view).alias("view_name"),
            F.count("*").alias("row_count"),
            (F.coalesce(F.sum(to_tenths(F.expr(measure))), F.lit(0)) / 10).alias(
                "control_total"
            ),
        )

    return reduce(
        DataFrame.unionByName,
        (aggregate_view(view, measure) for view, measure in _CONTROL_MEASURES.items()),
    )


def _database_prefix(database: str | None) -> str:
    return f"`{database}`." if database else ""


def _view_comment(warehouse: Warehouse) -> str:
    return f"From the warehouse at {quote(warehouse.url, safe='/:')}"


def _list_published_databases(warehouse: Warehouse) -> list[str]:
    return [
        path.partition("/")[2]
        for path in Folder(warehouse.spark, warehouse.url).glob(
            f"{_PUBLISHED_DATABASES_DIR}/*"
        )
    ]


def _create_view(
    warehouse: Warehouse, database: str | None, name: str, query: str
) -> None:
    view_type = "VIEW" if database else "TEMPORARY VIEW"
    warehouse.spark.sql(
        f"CREATE OR REPLACE {view_type} {_database_prefix(database)}{name} COMMENT '{_view_comment(warehouse)}' AS {query}"
    )


def _create_table_views(warehouse: Warehouse, database: str | None) -> None:
    for table in filter(warehouse.has, [*STORED_SCHEMAS, LATEST]):
        _ensure_schema_file(warehouse, table)
        _create_view(
            warehouse, database, table.name, _committed_rows_sql(warehouse, table)
        )
    _create_view(
        warehouse,
        database,
        DATED_HISTORY,
        _committed_rows_sql(warehouse, HISTORY, dated=True),
    )


def _committed_rows_sql(warehouse: Warehouse, table: Table, dated: bool = False) -> str:
    """Build the query for a table's committed rows, as listed in the latest manifest.

    The manifest is resolved before the data files are listed, so all files of any load it references are found.
    """
    columns = ", ".join(COLUMNS[HISTORY.name if table == LATEST else table.name])
    partition_path_expr = " || ".join(
        ["part", *(f"'/{column}=' || {column}" for column in table.partition_by)]
    )
    base_path = f"{warehouse.url}/{table.name}"
    parts = ",".join([_EMPTY_PARTITION, *warehouse.present_and_later_parts(table)])
    query = f"""
        WITH manifest AS (
          SELECT get_json_object(max_by(value, _metadata.file_name), '$.tables.{table.name}') AS entry
          FROM text.`{warehouse.present_and_later_manifests()}`)
        SELECT {columns}{", snapshot_date" if dated else ""}
        FROM parquet.`{base_path}/{{{parts}}}` WITH (basePath = r"{base_path}")
        WHERE contains((SELECT entry FROM manifest), {partition_path_expr})"""
    if adopted_path := warehouse.adopted_path(table):
        query += f"""
        UNION ALL
        SELECT {columns}{", date(snapshot_ts)" if dated else ""} FROM parquet.`{adopted_path}`
        WHERE (SELECT get_json_object(entry, '$.{ADOPTED}') IS NOT NULL FROM manifest)"""
    return query


def _ensure_schema_file(warehouse: Warehouse, table: Table) -> None:
    """Ensure the table has an empty Parquet file, not listed in any manifest, for Spark SQL's schema inference."""
    partition_path = "/".join(
        [
            table.name,
            _EMPTY_PARTITION,
            *(f"{column}=1970-01-01" for column in table.partition_by),
        ]
    )
    if not Folder(warehouse.spark, warehouse.url).glob(f"{partition_path}/*.parquet"):
        empty_df = (
            warehouse.read(table, partitions=()).limit(0).drop(*table.partition_by)
        )
        empty_df.write.mode("append").parquet(f"{warehouse.url}/{partition_path}")
