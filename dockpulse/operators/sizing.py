"""Scale shuffle partition counts with data volume, so that more data produces more tasks instead of larger ones.

Spark sizes scans and shuffles by compressed bytes. Narrow rows and JSON compress so well that a task sized this way
would sort, hash or cache many times its nominal input size.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 1_000_000
# Maximum factor by which tasks may shrink below the target size to use idle cores.
FINEST_SPLIT = 8


def task_count(spark: SparkSession, size: int, per_task: int) -> int:
    """Return the number of tasks for ``size`` rows or bytes, with at most ``per_task`` in each."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        1, ceil(size / per_task), min(cores, ceil(size * FINEST_SPLIT / per_task))
    )


def task_count_for_rows(rows: DataFrame) -> int:
    """Return the number of tasks for ``rows``. Triggers a count, which uses only Parquet footers if there is no filter."""
    return task_count(rows.sparkSession, rows.count(), ROWS_PER_TASK)


def repartition_by_key_range(rows: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by ``keys``, so grouping by them or partitioning a write by the first needs no further shuffle."""
    return rows.repartitionByRange(task_count_for_rows(rows), *keys)
