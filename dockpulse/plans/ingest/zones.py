"""Ingest landed feed files into the raw, staging and curated zones.

The zones are date-partitioned JSON Lines tables in one store, so a poll is committed to all of them atomically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.json_fields import parse_document
from dockpulse.plans.ingest import curate, feeds
from dockpulse.schemas import POLL
from dockpulse.session import cached
from dockpulse.sources.landed import filter_files_by_keys
from dockpulse.sources.store import (
    Change,
    Store,
    Table,
    repartition_by_date,
    collect_partition_values,
)

# Every valid JSON document, byte for byte. It has the same columns as landed files, so it can be re-ingested.
RAW = Table("raw", ("feed", "poll_date"), "json")
STAGING = {
    "information": Table("staging_stations", ("poll_date",), "json"),
    "status": Table("staging_statuses", ("poll_date",), "json"),
}
CURATED = Table("curated", ("poll_date",), "json")
# The final outcome of every poll that has both of its files.
POLLS = Table("polls", ("poll_date",), "json")
# Unpaired files, pending until the poll's other file lands.
WAITING = Table("waiting_files", ("poll_date",))
# Files excluded from the archive, with the rejection reason.
REFUSED = Table("refused_files", format="json")

_FILE_KEY_COLUMNS = [*POLL, "feed"]


def ingest(files: DataFrame, zones_root: str) -> Store:
    """Ingest the polls in ``files`` that have not been processed yet, and return the zone store.

    An invalid poll is rejected in full and its reason recorded, without blocking other polls. An unpaired file stays
    pending until a later call supplies the other file. The job is idempotent and accepts full or incremental input in
    any order.
    """
    store = Store(files.sparkSession, zones_root)
    incoming_files = feeds.filter_poll_files(files)
    dates = collect_partition_values(incoming_files, "poll_date")
    pending_files = incoming_files.limit(0)
    if store.has(POLLS):
        pending_files = store.read(WAITING, dates)
        new_files = incoming_files.join(
            store.read(POLLS, dates), list(POLL), "left_anti"
        ).join(pending_files, _FILE_KEY_COLUMNS, "left_anti")
        incoming_files = filter_files_by_keys(incoming_files, new_files).unionByName(
            pending_files
        )

    polls = feeds.parse_polls(feeds.pair_files(incoming_files))
    with cached(polls), cached(curate.validate_entries(polls)) as entries:
        is_incomplete = F.col("fault").eqNullSafe("missing_file")
        rows_by_table = {
            table: curate.stage_feed_entries(polls, feed)
            for feed, table in STAGING.items()
        }
        rows_by_table |= {
            CURATED: curate.curated(entries),
            POLLS: curate.get_poll_outcomes(entries.where(~is_incomplete)),
        }
        store.commit(
            *_build_archive_changes(
                files,
                curate.explode_poll_files(polls).join(
                    pending_files, _FILE_KEY_COLUMNS, "left_anti"
                ),
                store,
                dates,
            ),
            *(
                table.append(repartition_by_date(df, "poll_date", len(dates)))
                for table, df in rows_by_table.items()
            ),
            WAITING.replace_partitions(
                curate.explode_poll_files(polls.where(is_incomplete)).drop("is_json"),
                also=dates,
            ),
        )
    return store


def archive(files: DataFrame, archive_root: str) -> Store:
    """Archive files to a standalone raw zone, separate from any written by ``ingest``. Files need not be paired."""
    store = Store(files.sparkSession, archive_root)
    incoming_files = feeds.filter_poll_files(files)
    dates = collect_partition_values(incoming_files, "poll_date")
    if store.has(RAW):
        incoming_files = filter_files_by_keys(
            incoming_files,
            incoming_files.join(store.read(RAW, dates), _FILE_KEY_COLUMNS, "left_anti"),
        )
    with cached(
        incoming_files.withColumn("is_json", parse_document("body").isNotNull())
    ) as documents:
        store.commit(*_build_archive_changes(files, documents, store, dates))
    return store


def _build_archive_changes(
    files: DataFrame, documents: DataFrame, store: Store, dates: list
) -> tuple[Change, Change]:
    """Build changes that archive valid JSON ``documents`` and reject the rest, plus ``files`` with unrecognized keys."""
    unrecognized = (
        feeds.with_poll_columns(files)
        .where("poll_ts IS NULL")
        .select("object_key", F.lit("stray_key").alias("reason"))
    )
    rejected = unrecognized.union(
        documents.where("NOT is_json").select("object_key", F.lit("not_json"))
    )
    if store.has(REFUSED):
        rejected = rejected.join(store.read(REFUSED), "object_key", "left_anti")
    archived = repartition_by_date(
        documents.where("is_json").drop("is_json"), "poll_date", len(dates)
    )
    return RAW.append(archived), REFUSED.append(rejected)


def curated_rows(store: Store) -> DataFrame:
    """Read the curated zone without its metadata columns."""
    return store.read(CURATED).drop("has_info", "poll_date")


def build_poll_report(store: Store) -> DataFrame:
    """Return the outcome of every poll in the store, including those still missing a file."""
    incomplete_polls = store.read(WAITING).select(
        *POLL, F.lit("missing_file"), F.lit(0)
    )
    return (
        store.read(POLLS)
        .select(*POLL, "outcome", "curated_rows")
        .union(incomplete_polls)
    )
