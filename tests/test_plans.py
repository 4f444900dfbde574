"""Test the jobs' physical plans with automatic broadcast joins disabled to simulate large tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.catalog import QUERIES
from dockpulse.functions import geo
from dockpulse.operators.proximity import find_nearest_neighbours
from dockpulse.operators.skew import salted_join
from dockpulse.plans.alerts import bot
from dockpulse.plans.ingest import curate, feeds
from dockpulse.plans.load import curated
from dockpulse.session import materialize
from dockpulse.sources.tables import Tables
from dockpulse.sources.warehouse import Warehouse
from tests.made_up import minutes_after_start, make_snapshot, make_station
from tests.support import settings, write_tables


@pytest.fixture(autouse=True)
def large_tables(spark):
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides | {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        plan = capsys.readouterr().out
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
        return plan

    return explain


def test_curation_shuffles_once_and_parses_each_feed_once(spark, sample_dir, plan_of):
    polls_df = feeds.read_polls(Tables(spark, sample_dir).read("feed_files"))
    plan = plan_of(curate.curated(curate.validate_entries(polls_df)))
    assert plan.count("Exchange") == 1 and plan.count("parseJson") == 2


def test_curated_validation_parses_once_and_does_not_shuffle(
    spark, sample_dir, plan_of
):
    deliveries_df = curated.deliveries_from_files(
        Tables(spark, sample_dir).read("curated_files")
    )
    plan = plan_of(
        curated.records(
            curated.filter_valid_deliveries(curated.validate_deliveries(deliveries_df))
        )
    )
    assert "Exchange" not in plan and plan.count("parseJson") == 1


@pytest.mark.parametrize(
    "name, columns",
    [
        ("top_critical", {"id", "station_id", "snapshot_ts", "num_bikes_available"}),
        ("hourly_trend", {"station_id", "snapshot_ts", "num_bikes_available"}),
        ("critical_duration", {"station_id", "num_bikes_available"}),
    ],
)
def test_kpis_prune_columns_and_partially_aggregate_before_shuffle(
    spark, sample_dir, plan_of, name, columns
):
    lines = plan_of(QUERIES[name](spark, sample_dir)).splitlines()
    (scan_index,) = (
        n for n, line in enumerate(lines) if "station_status.parquet" in line
    )
    assert (
        set(re.findall(r"(\w+):", lines[scan_index].partition("ReadSchema: ")[2]))
        == columns
    )
    assert "partial_" in next(
        line
        for line in reversed(lines[:scan_index])
        if re.search("Exchange|Aggregate", line)
    )


@pytest.mark.parametrize(
    "name",
    ["critical_episodes", "critical_time_daily", "rolling_occupancy", "truck_visits"],
)
def test_raw_readings_are_never_partitioned_by_station_id_alone(
    spark, sample_dir, plan_of, name
):
    lines = plan_of(QUERIES[name](spark, sample_dir)).splitlines()
    for line, child in zip(lines, lines[1:]):
        if re.search(r"Exchange hashpartitioning\(station_id#\w+, \d+\)", line):
            assert re.search(r"Aggregate\(keys?=\[station_id#\w+, _slice#\w+\]", child)


def test_current_state_queries_do_not_scan_warehouse_history(
    spark, sample_dir, tmp_path, plan_of
):
    warehouse = Warehouse.create(spark, str(tmp_path), adopt_from=sample_dir)
    assert "station_status" not in plan_of(
        QUERIES["top_critical"](spark, warehouse.url)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(80_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)
    )
    joined_df = salted_join(
        skewed_df,
        spark.range(1000).select(F.col("id").alias("key")),
        "key",
        spread_by="id",
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 80_000 and max(partition_sizes) < 20_000


def measure_max_shuffle_share(df: DataFrame) -> float:
    """Execute the plan and return the largest share of any shuffle's bytes in one partition, ignoring tiny shuffles."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    shares = []
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "ShuffleQueryStage" and node.mapStats().isDefined():
            partition_bytes = list(node.mapStats().get().bytesByPartitionId())
            shares += (
                [max(partition_bytes) / sum(partition_bytes)]
                if sum(partition_bytes) > 10_000
                else []
            )
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            stack.append(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return max(shares)


def test_hot_search_terms_and_large_station_cluster_do_not_cause_skew(spark, tmp_path):
    keys = range(1, 6001)
    searches = ("/station e", "/station gare", "/station gare de")
    input_dir = write_tables(
        tmp_path,
        stations=[
            make_station(key, name=f"Gare de {key}", lat=48 + key % 40 / 400, lon=2.0)
            for key in keys
        ],
        station_status=[
            make_snapshot(key, key, minutes_after_start(0), 0) for key in keys
        ],
        bot_messages=[
            {
                "update_id": key,
                "chat_id": key,
                "sent_at": minutes_after_start(0),
                "message_text": searches[key % 3],
            }
            for key in keys
        ],
    )
    commands_df = bot.parse_commands(Tables(spark, input_dir).read("bot_messages"))
    assert (
        measure_max_shuffle_share(
            bot.build_replies(
                commands_df, QUERIES["station_occupancy"](spark, input_dir)
            )
        )
        < 0.22
    )
    assert (
        measure_max_shuffle_share(QUERIES["critical_clusters"](spark, input_dir)) < 0.22
    )


def test_many_query_points_in_one_grid_cell_do_not_cause_skew(spark):
    dense_points_df = spark.range(20_000).withColumns(
        {"lat": 48 + F.col("id") / 1e8, "lon": F.lit(2.0)}
    )
    query_points_df = materialize(
        dense_points_df.select("id", geo.place(), F.lit(True).alias("kind"))
    )
    assert (
        measure_max_shuffle_share(
            find_nearest_neighbours(
                query_points_df, query_points_df.where("id < 5"), 1, 1000
            )
        )
        < 0.17
    )
