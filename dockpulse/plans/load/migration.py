"""Migrate per-network data lakes into a single warehouse, rebuilt from their raw and curated files."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions import object_keys
from dockpulse.plans.ingest import feeds, zones
from dockpulse.plans.ingest.curate import ACCEPTED
from dockpulse.plans.load import curated, loader
from dockpulse.schemas import POLL
from dockpulse.session import materialize
from dockpulse.sources.landed import normalize_lake_keys, read_landed, spread
from dockpulse.sources.warehouse import LEDGER, Warehouse


class Lake(NamedTuple):
    """A network's data lake: files in ``YYYY/MM/DD`` directories under ``paths``, and its curated dataset name."""

    network: str
    paths: Sequence[str]
    curated_name: str = object_keys.CURATED_DATASET


def read_lakes(
    spark: SparkSession, lakes: Sequence[Lake]
) -> tuple[DataFrame, DataFrame]:
    """Return the lakes' feed files (including unrecognized files) and curated files, with network-qualified keys."""
    file_dfs = [
        normalize_lake_keys(read_landed(spark, path), network, name)
        for network, paths, name in lakes
        for path in paths
    ]
    files = reduce(DataFrame.unionByName, file_dfs)
    is_curated = object_keys.poll_columns(object_keys.CURATED_DATASET)[
        "poll_ts"
    ].isNotNull()
    return files.where(~is_curated), files.where(is_curated)


def migrate(
    feed_files: DataFrame,
    curated_files: DataFrame,
    zones_root: str,
    warehouse_root: str,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load every poll once, ordered by time and network, and return the outcome of each.

    A poll's curated file takes precedence if it exists; otherwise its feed files are ingested through the zones. The
    ``outcome`` is ``rejected`` (by ingest), ``refused`` (by the load) or ``loaded``. Failure reasons and unrecognized
    files are recorded in the standard zone and warehouse report tables. Source files are never modified, and the job
    is safe to rerun after an interruption.
    """
    curated_polls = materialize(
        curated.with_poll_columns(curated_files).select(*POLL).dropna()
    )
    superseded_keys = (
        feeds.filter_poll_files(feed_files)
        .join(curated_polls, list(POLL), "left_semi")
        .select("object_key")
    )
    zone_store = zones.ingest(
        feed_files.join(materialize(superseded_keys), "object_key", "left_anti"),
        zones_root,
    )

    warehouse = Warehouse.create(feed_files.sparkSession, warehouse_root)
    zone_deliveries, notes = loader.get_pending_polls(zone_store, warehouse)
    pending_files = loader.get_pending_files(curated_files, warehouse)
    zone_deliveries = zone_deliveries.join(curated_polls, list(POLL), "left_anti")
    deliveries = curated.deliveries_from_files(spread(pending_files)).unionByName(
        zone_deliveries
    )
    loader.load(deliveries, warehouse, load_time, landed=pending_files, **notes)

    raw_polls = zones.build_poll_report(zone_store).select(
        *POLL, (F.col("outcome") != ACCEPTED).alias("rejected")
    )
    polls = raw_polls.join(
        curated_polls.withColumn("origin", F.lit("curated")), list(POLL), "full"
    )
    keyed_polls = polls.fillna("raw", "origin").withColumn(
        "object_key", object_keys.object_key(object_keys.CURATED_DATASET)
    )
    outcome = (
        F.when(F.col("run_id").isNotNull(), "loaded")
        .when(F.col("rejected") & (F.col("origin") == "raw"), "rejected")
        .otherwise("refused")
    )
    return keyed_polls.join(warehouse.read(LEDGER), "object_key", "left").select(
        *POLL,
        "origin",
        outcome.alias("outcome"),
        "run_id",
        F.coalesce("records_inserted", F.lit(0)).alias("snapshots_added"),
        F.coalesce("stations_inserted", F.lit(0)).alias("stations_inserted"),
    )
