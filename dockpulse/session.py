"""Spark session setup and shared storage for intermediate results."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_MERGE_CACHED_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def get_session(app_name: str = "dockpulse") -> SparkSession:
    """Get or create a session for CLI jobs. Master, memory and partition counts come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="dockpulse-")
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/dockpulse/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read it back, to truncate lineage and survive executor loss.

    Unlike a checkpoint, a table gives the planner accurate size statistics, so estimates do not compound in a loop.
    """
    path = scratch_folder(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions within a ``with`` block. Lost cache blocks are recomputed from lineage.

    By default a cached plan keeps all of its shuffle partitions, so a small batch would be written as many tiny files.
    To avoid this, adaptive query execution is allowed to coalesce the partitions of this plan.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_MERGE_CACHED_PARTITIONS)
    conf.set(_MERGE_CACHED_PARTITIONS, "true")
    try:
        rows.persist()
    finally:
        conf.set(_MERGE_CACHED_PARTITIONS, previous_value)
    try:
        # Populate the cache eagerly so that concurrent jobs do not each compute it.
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def runs_on_executors[Function: Callable](function: Function) -> Function:
    """Register a function's module for pickling by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
