"""Tests for partitioned datasets and upsert tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gaugemill import files
from gaugemill.sinks import folders
from gaugemill.sinks.change_log import ChangeLog
from gaugemill.sinks.upsert import UpsertTable
from tests.building import make_df
from tests.comparing import assert_rows, collect_rows

COUNTS_SCHEMA = "day int, key string, n long"


def add_up(rows):
    return rows.groupBy("day", "key").agg(F.sum("n").alias("n"))


def get_data_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


@pytest.fixture
def table(spark, folder):
    table = UpsertTable(spark, folder, ["day"])
    table.merge(
        make_df(spark, [(1, "a", 1), (1, None, 1), (2, "a", 1)], COUNTS_SCHEMA),
        "first",
        add_up,
    )
    return table


def test_merge_rewrites_only_affected_partitions(spark, folder, table):
    initial_mtimes = get_data_file_mtimes(f"{folder}/day=2")
    merged_df = table.merge(
        make_df(spark, [(1, None, 5), (-3, "b", 1)], COUNTS_SCHEMA), "second", add_up
    )
    assert_rows(merged_df, [(1, "a", 1), (1, None, 6), (-3, "b", 1)])
    assert_rows(table.read(), [(1, "a", 1), (1, None, 6), (2, "a", 1), (-3, "b", 1)])
    assert get_data_file_mtimes(f"{folder}/day=2") == initial_mtimes


def test_merge_is_idempotent_for_replayed_batch(spark, folder, table):
    changes = make_df(spark, [(2, "a", 1)], COUNTS_SCHEMA)
    table.merge(changes, "second", add_up, progress=["x"])
    reopened_table = UpsertTable(spark, folder, ["day"])
    assert_rows(
        reopened_table.merge(changes, "second", add_up, progress=["x"]), [(2, "a", 2)]
    )
    assert reopened_table.progress() == ["x"]


def test_failed_commit_leaves_table_unchanged(spark, table, monkeypatch):
    write_text = files.write_text

    def fail_mid_write(spark, path, text):
        write_text(spark, path, text[: len(text) // 2])
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(files, "write_text", fail_mid_write)
        table.merge(
            make_df(spark, [(2, "a", 10), (9, "z", 1)], COUNTS_SCHEMA), "lost", add_up
        )
    assert_rows(table.read(), [(1, "a", 1), (1, None, 1), (2, "a", 1)])

    table.merge(make_df(spark, [(2, "b", 1)], COUNTS_SCHEMA), "other", add_up)
    assert_rows(table.read().filter("day > 1"), [(2, "a", 1), (2, "b", 1)])


def test_old_versions_are_cleaned_up(spark, folder, table):
    for batch_id in range(4):
        table.merge(make_df(spark, [(2, "a", 1)], COUNTS_SCHEMA), str(batch_id), add_up)
    assert_rows(table.read().filter("day = 2"), [(2, "a", 5)])
    assert len(list(Path(folder, "day=2").iterdir())) == 3


@pytest.mark.parametrize("folder_columns", [[], ["day"]])
def test_empty_first_batch_creates_empty_table(spark, folder, folder_columns):
    table = UpsertTable(spark, folder, folder_columns)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.merge(make_df(spark, [], COUNTS_SCHEMA), "first", add_up)
    assert table.read().columns == ["day", "key", "n"]
    assert table.read().isEmpty()


def test_write_batch_overwrites_only_matching_batch(spark, folder):
    for batch_id, n in [("a", 1), ("b", 2), ("a", 3)]:
        folders.write_batch(make_df(spark, [(n,)], "n long"), folder, batch_id)
    folders.write_batch_if_nonempty(make_df(spark, [], "n long"), folder, "c")
    assert_rows(folders.read_batches(spark, folder), [(2,), (3,)])
    assert not Path(folder, "batch=c").exists()


@pytest.mark.parametrize(("limit", "file_counts"), [(4000, [10]), (25_000, [2])])
def test_compaction_scans_once_and_splits_only_skewed_partition_into_multiple_files(
    spark, folder, limit, file_counts
):
    day = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 20 + 1)
    df = spark.range(60_000, numPartitions=20).withColumn("day", day)
    compacted_df = folders.compact_for_write(df, ["day"], limit)
    assert (
        compacted_df._jdf.queryExecution().executedPlan().toString().count("Range (")
        == 1
    )
    folders.write_partitions(compacted_df, folder, ["day"], max_rows_per_file=limit)
    assert len(get_data_file_mtimes(f"{folder}/day=0")) in file_counts
    assert {
        len(get_data_file_mtimes(f"{folder}/day={day}")) for day in range(1, 21)
    } == {1}
    assert_rows(spark.read.parquet(folder), collect_rows(df))


def test_small_appends_do_not_rewrite_large_log_and_keep_manifest_bounded(
    spark, folder
):
    def make_batch(count):
        return spark.range(0, count, 1, 1).selectExpr(
            "1 AS day", "string(id) AS key", "1L AS n"
        )

    log = ChangeLog(spark, folder, add_up)
    log.append(make_batch(200_000), "load")
    initial_mtimes = get_data_file_mtimes(folder)
    log.append(make_batch(10), "0")
    new_files = [
        str(path)
        for path in get_data_file_mtimes(folder).keys() - initial_mtimes.keys()
    ]
    assert spark.read.parquet(*new_files).count() == 10

    for batch_id in range(32):
        log.append(make_batch(10), str(batch_id))
    assert initial_mtimes.items() <= get_data_file_mtimes(folder).items()
    assert len(log.changes().inputFiles()) <= 9
    assert len(list(Path(folder).glob("segment-*"))) <= 20
    assert_rows(log.read().groupBy("n").count(), [(33, 10), (1, 199_990)])
