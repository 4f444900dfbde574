"""Hot key detection and salted joins for keys that are too large for one task.

Hot keys are detected from a random sample, much as Spark determines range bounds for a sort. The sample only affects
partitioning: every row is processed, and any sample gives the same result.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from dockpulse.operators import sizing

DRAWS_PER_PARTITION = 32
# Sampled rows are embedded in query plans as literals, which every task has to deserialize.
MAX_SAMPLE_ROWS = 20_000
MIN_ROWS_PER_DRAW = 500
# A key sampled this many times would fill about a quarter of a shuffle partition by itself.
HOT_KEY_SAMPLE_THRESHOLD = 8


def sample_hot_keys(
    rows: DataFrame, keys: Sequence[str], *columns: str, size: int | None = None
) -> tuple[Column, list[tuple]]:
    """Return a predicate that matches hot keys, and the sampled rows of those keys as (key, JSON) pairs.

    The sample is capped at about ``MAX_SAMPLE_ROWS`` rows regardless of input size. Keys are hashed unless they are a
    single integer column. Pass an approximate row count as ``size`` to skip the counting pass.
    """
    is_integer_key = len(keys) == 1 and isinstance(
        rows.schema[keys[0]].dataType, IntegralType
    )
    key = F.col(keys[0]) if is_integer_key else F.xxhash64(F.lit(0), *keys)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = rows.count() if size is None else size
    sample_size = min(
        num_partitions * DRAWS_PER_PARTITION, MAX_SAMPLE_ROWS, size / MIN_ROWS_PER_DRAW
    )
    if sample_size < HOT_KEY_SAMPLE_THRESHOLD:
        return F.lit(False), []
    samples = rows.select(*keys, *columns).sample(fraction=sample_size / size, seed=0)
    samples = (
        samples.select(key, F.to_json(F.struct(*keys, *columns))).dropna().collect()
    )
    hot_keys = {
        value
        for value, count in Counter(value for value, _ in samples).items()
        if count >= HOT_KEY_SAMPLE_THRESHOLD
    }
    return key.isin(sorted(hot_keys)), [
        (value, row) for value, row in samples if value in hot_keys
    ]


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    spread_by: str,
    how: str = "inner",
    gather_by: Column | None = None,
) -> DataFrame:
    """Inner or left join ``rows`` to a table with few rows per key, salting hot keys to spread them across tasks.

    Only hot-key rows of ``lookup_df`` are replicated. The salt is a hash of ``spread_by``, so partitioning is
    deterministic across task retries.

    ``gather_by`` is a low-cardinality expression on ``rows``, such as a date. If given, the join's shuffle also
    co-locates each value's rows in as few partitions as their count allows, ready for a partitioned write. This
    replicates ``lookup_df`` at most once per value.
    """
    keys = [key] if isinstance(key, str) else list(key)
    is_hot, samples = sample_hot_keys(rows, keys)
    num_salts = F.when(
        is_hot, max(Counter(value for value, _ in samples).values(), default=1)
    ).otherwise(1)
    return _join_with_salts(rows, lookup_df, keys, spread_by, num_salts, how, gather_by)


def uniform_salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, num_salts: int = 32
) -> DataFrame:
    """Inner join with ``num_salts`` salt values for every key. Avoids sampling, but replicates all of ``lookup_df``."""
    return _join_with_salts(
        rows, lookup_df, [key], spread_by, F.lit(num_salts), "inner"
    )


def _join_with_salts(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    spread_by: str,
    num_salts: Column,
    how: str,
    gather_by: Column | None = None,
) -> DataFrame:
    salted = rows.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    temp_cols = ["_salt"]
    if gather_by is not None:
        salted, replicated = _repartition_by_group(
            salted, replicated, F.hash(*keys, "_salt"), gather_by
        )
        temp_cols.append("_task")
    return salted.join(replicated, [*keys, *temp_cols], how).drop(*temp_cols)


def _repartition_by_group(
    rows: DataFrame, lookup_df: DataFrame, key_hash: Column, group: Column
) -> tuple[DataFrame, DataFrame]:
    """Co-partition both sides by a new ``_task`` column. Large groups span several partitions; small groups share one."""
    spark = rows.sparkSession
    rows = rows.withColumn("_group", F.hash(group))
    group_sizes = sorted(rows.groupBy("_group").count().collect())
    total_rows = sum(size for _, size in group_sizes)
    num_tasks = sizing.task_count(spark, total_rows, sizing.ROWS_PER_TASK)
    ends = [
        cumulative_rows * num_tasks // total_rows
        for cumulative_rows in accumulate(size for _, size in group_sizes)
    ]
    spans = [
        (value, start, max(end - start, 1))
        for (value, _), start, end in zip(group_sizes, [0, *ends], ends)
    ]

    assigned = rows.join(
        F.broadcast(spark.createDataFrame(spans, "_group int, _first int, _width int")),
        "_group",
    )
    assigned = assigned.withColumn(
        "_task", F.col("_first") + F.pmod(key_hash, "_width")
    ).drop("_group", "_first", "_width")
    distinct_spans = F.lit(
        [list(span) for span in sorted({span[1:] for span in spans})]
    ).cast("array<array<int>>")
    partition_ids = F.array_distinct(
        F.transform(distinct_spans, lambda span: span[0] + F.pmod(key_hash, span[1]))
    )
    replicated = lookup_df.withColumn("_task", F.explode(partition_ids))
    return assigned.repartitionById(num_tasks, "_task"), replicated.repartitionById(
        num_tasks, "_task"
    )


def repartition_across_cores(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition small but compute-heavy data across all cores. AQE sizes by bytes and would coalesce it into one task."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *columns)
