"""Helpers for starting streaming queries and committing each micro-batch exactly once."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dockpulse.session import cached
from dockpulse.sources.store import Change, Store

POLL_INTERVAL = "5 minutes"
# Sentinel interval for the availableNow trigger: process all available data, then stop.
DRAIN = "drain"
# About once a day at the default trigger interval.
COMPACT_EVERY_BATCHES = 288


def start(
    stream: DataFrame,
    root: str,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
    every: str,
    output_mode: str = "append",
    other_roots: Sequence[str] = (),
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` for every micro-batch. The last batch may be replayed on restart.

    The checkpoint is stored with the output under ``root``, so restarting with the same root resumes the query. As the
    only writer to that store and to those in ``other_roots``, the query also compacts them periodically.
    """

    def process_and_compact(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id)
        if (batch_id + 1) % COMPACT_EVERY_BATCHES == 0:
            for store_root in (root, *other_roots):
                Store(batch.sparkSession, store_root).compact()

    trigger = {"availableNow": True} if every == DRAIN else {"processingTime": every}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{root}/checkpoints/{name}"
    )
    return writer.trigger(**trigger).foreachBatch(process_and_compact).start()


def start_commit_stream(
    stream: DataFrame,
    root: str,
    name: str,
    build_changes: Callable[[DataFrame, Store], Sequence[Change]],
    every: str,
    output_mode: str = "append",
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that commits each micro-batch's changes to the store at ``root`` exactly once.

    ``build_changes`` receives the batch itself, or the cached result of ``prepare`` if given. Pass ``prepare`` when the
    input is read more than once. The batch ID is committed with the data so that replayed batches can be detected.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, root)
        last_committed = store.notes.get(name, -1)
        if batch_id < last_committed:
            raise RuntimeError(
                f"The checkpoint of {name} is older than its tables under {store.url}"
            )
        if batch_id == last_committed:
            # A replayed batch must still run so that Spark can rebuild its state, even though the output is discarded.
            batch.write.format("noop").mode("append").save()
            return
        with cached(prepare(batch)) if prepare else nullcontext(batch) as df:
            store.commit(*build_changes(df, store), **{name: batch_id})

    return start(stream, root, name, process_batch, every, output_mode)
