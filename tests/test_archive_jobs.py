"""Tests for the hourly rollup and archive maintenance jobs."""

import json
import uuid
from pathlib import Path

import pytest

from gaugemill.jobs import hourly_rollup
from gaugemill.operators.hourly import compute_hourly_stats
from gaugemill.operators.samples import flatten, nest
from gaugemill.sinks.folders import read_batches
from gaugemill.sources.archive import read_archive
from tests.building import NAN, START, sample, make_samples
from tests.comparing import assert_rows


def unique_archive_name():
    return f"archive_{uuid.uuid4().hex}"


def publish(spark, folder, rows, **options):
    table = unique_archive_name()
    nest(make_samples(spark, rows)).createTempView(table)
    hourly_rollup.publish_hourly_rollup(
        spark, table, f"{folder}/out", f"{folder}/bad", **options
    )
    return hourly_rollup.read_hourly_rollup(spark, f"{folder}/out")


def test_rollup_writes_json_lines_to_unpadded_partitions(spark, folder):
    rows = [
        sample(0, 7),
        sample(3599, 50),
        sample(3600, 1234.5, ""),
        sample(0, None, None),
    ]
    rollup_df = publish(spark, folder, [*rows, sample(0, 1, timestamp=None)])
    assert_rows(
        rollup_df,
        [
            (
                "host_cpu",
                "2024-01-01 00:00:00",
                "7.00",
                "50.00",
                "28.50",
                2024,
                1,
                1,
                0,
            ),
            (None, "2024-01-01 00:00:00", None, None, None, 2024, 1, 1, 0),
            (
                "",
                "2024-01-01 01:00:00",
                "1,234.50",
                "1,234.50",
                "1,234.50",
                2024,
                1,
                1,
                1,
            ),
        ],
    )
    [file] = Path(folder, "out/year=2024/month=1/day=1/hour=1").glob("*.json")
    assert list(json.loads(file.read_text())) == [
        "name",
        "timestamp",
        "min",
        "max",
        "avg",
    ]
    assert read_batches(spark, f"{folder}/bad").count() == 1


def test_rerun_overwrites_and_repairs_only_affected_partitions(spark, folder):
    publish(spark, folder, [sample(0, 1, "old"), sample(3600, 1, "old")])
    # Simulate a truncated file left by a failed write.
    Path(folder, "out/year=2024/month=1/day=1/hour=1/part-9.json").write_text(
        '{"name":"cut o'
    )
    for _ in range(2):
        rollup_df = publish(spark, folder, [sample(3600, 2, "new")])
        assert_rows(rollup_df.select("name", "hour"), [("old", 0), ("new", 1)])
    assert publish(spark, folder, [sample(3600, 2, "new")], append=True).count() == 3


def test_read_archive_rejects_schema_mismatch(spark):
    table = unique_archive_name()
    spark.sql("SELECT 'a' AS name, '7' AS timestamp").createTempView(table)
    with pytest.raises(
        ValueError, match="timestamp is string; fields.usage_average is missing"
    ):
        read_archive(spark, table)


def test_repeated_dst_hour_aggregates_to_one_row(spark):
    rows = [sample(0, 1, timestamp=1729989000), sample(0, NAN, timestamp=1729992600)]
    stats_df = compute_hourly_stats(make_samples(spark, rows), "Europe/Madrid")
    assert_rows(
        stats_df,
        [("host_cpu", "2024-10-27 02:00:00", 2024, 10, 27, 2, 2, 1.0, NAN, NAN)],
    )


def test_incremental_rollup_defers_incomplete_partitions(spark, folder):
    archive_df = nest(make_samples(spark, [sample(0, 1), sample(1, 3, hour="01")]))
    rollup = hourly_rollup.IncrementalRollup(spark, folder)
    for complete_until, mean in [(START + 7199, 1.0), (START + 7200, 2.0)]:
        rollup.catch_up(archive_df, complete_until)
        assert_rows(rollup.read().select("avg"), [(mean,)])
