"""Test store commits and scratch directory configuration."""

import shutil
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dockpulse import session
from dockpulse.sources.store import Store, Table

DAILY_TABLE = Table("daily", ("day",))
UNPARTITIONED_TABLE = Table("whole", format="json")


def create_daily_df(spark, first_day: int, last_day: int, label: str):
    day = F.make_date(F.lit(2025), F.lit(4), "id")
    return spark.range(first_day, last_day + 1).select(
        F.lit(label).alias("label"), day.alias("day")
    )


def collect_day_labels(df) -> list[str]:
    return sorted(f"{label}{day.day}" for label, day in df.collect())


def test_append_replace_and_replace_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(
        DAILY_TABLE.append(create_daily_df(spark, 1, 3, "a")),
        UNPARTITIONED_TABLE.append(create_daily_df(spark, 1, 1, "a")),
        step=1,
    )
    earlier_snapshot = Store(spark, str(tmp_path))
    store.commit(DAILY_TABLE.append(create_daily_df(spark, 3, 4, "b")))
    partition_overwrite = DAILY_TABLE.replace_partitions(
        create_daily_df(spark, 4, 5, "c"), also=[date(2025, 4, 1)]
    )
    store.commit(
        partition_overwrite,
        UNPARTITIONED_TABLE.replace(create_daily_df(spark, 1, 0, "c")),
    )

    reopened = Store(spark, str(tmp_path))
    assert collect_day_labels(reopened.read(DAILY_TABLE)) == [
        "a2",
        "a3",
        "b3",
        "c4",
        "c5",
    ]
    assert collect_day_labels(
        reopened.read(DAILY_TABLE, [date(2025, 4, 3), date(2025, 4, 9)])
    ) == ["a3", "b3"]
    assert collect_day_labels(reopened.read(DAILY_TABLE, since=1)) == ["b3", "c4", "c5"]
    assert collect_day_labels(
        reopened.read(UNPARTITIONED_TABLE)
    ) == [] and reopened.notes == {"step": 1}
    assert collect_day_labels(earlier_snapshot.read(DAILY_TABLE)) == ["a1", "a2", "a3"]


def test_failed_write_leaves_all_tables_unchanged(spark, tmp_path):
    failing_df = create_daily_df(spark, 1, 1, "b").withColumn(
        "label", F.raise_error("simulated fault").cast("string")
    )
    with pytest.raises(Exception, match="simulated fault"):
        Store(spark, str(tmp_path)).commit(
            DAILY_TABLE.append(create_daily_df(spark, 1, 1, "a")),
            UNPARTITIONED_TABLE.append(failing_df),
        )
    assert not Store(spark, str(tmp_path)).tables


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit(UNPARTITIONED_TABLE.append(create_daily_df(spark, 1, 1, "a")))
    with pytest.raises(FileExistsError):
        second_writer.commit(
            UNPARTITIONED_TABLE.append(create_daily_df(spark, 1, 1, "b"))
        )
    assert collect_day_labels(
        Store(spark, str(tmp_path)).read(UNPARTITIONED_TABLE)
    ) == ["a1"]


def test_compacted_store_retains_all_rows_without_obsolete_paths(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    for first_day, label in ((1, "a"), (2, "b")):
        store.commit(
            DAILY_TABLE.append(create_daily_df(spark, first_day, first_day + 1, label)),
            UNPARTITIONED_TABLE.append(
                create_daily_df(spark, first_day, first_day, label)
            ),
        )
    store.compact()
    obsolete_paths = store.obsolete_paths()

    def ignore_obsolete(directory: str, names: list[str]) -> list[str]:
        return [name for name in names if f"file:{directory}/{name}" in obsolete_paths]

    store_copy = Store(
        spark,
        str(
            shutil.copytree(
                tmp_path / "store", tmp_path / "copy", ignore=ignore_obsolete
            )
        ),
    )
    assert collect_day_labels(store_copy.read(DAILY_TABLE)) == [
        "a1",
        "a2",
        "b2",
        "b3",
    ] and collect_day_labels(store_copy.read(UNPARTITIONED_TABLE)) == ["a1", "b2"]
    assert (
        len(list(tmp_path.glob("copy/daily/*/day=*"))) == 3
        and not store_copy.obsolete_paths()
    )


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert session.scratch_folder(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:/shared/"}), "x"
    ).startswith("hdfs:/shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(make_cluster_session({}))
