"""Tests that raw-sample shuffle partitions scale with archive size, regardless of session config."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from gaugemill.operators.samples import nest
from gaugemill.plans.catalog import all_plans
from gaugemill.session import session_settings
from gaugemill.sources import tables
from tests.building import START, payload, record, records, sample, make_samples
from tests.comparing import assert_rows

CONFIGURED_TASKS = 2

# The test data is small, so AQE must be prevented from coalescing its partitions.
FEW_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": str(CONFIGURED_TASKS),
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# AQE would coalesce each shuffle into one partition, although none is below the minimum size.
AQE_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    """Write the tables twice, padding the second archive with random bytes in an unused column."""
    num_partitions = 2 * (spark.sparkContext.defaultParallelism // 2) + 4
    rows = nest(make_samples(spark, 2 * [sample(i**5, i) for i in range(13)])).toArrow()
    noise = [random.Random(3).randbytes(num_partitions << 22)] + [None] * (
        len(rows) - 1
    )
    stream = records(spark, [record(1, 0, payload(source="h1", cpu="total"))]).toArrow()
    folders = [tmp_path_factory.mktemp(name) for name in ("small", "large")]
    for folder, table in zip(
        folders, (rows, rows.append_column("noise", [noise])), strict=True
    ):
        pq.write_table(table, folder / "metric_archive.parquet")
        pq.write_table(stream, folder / "stream_records.parquet")
    return *map(str, folders), num_partitions


@pytest.mark.parametrize(
    "setting",
    [
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    ],
)
@pytest.mark.parametrize("width", [1, 5000])
def test_partition_count_is_raised_but_never_lowered(
    spark, archives, capsys, setting, width
):
    _, large_dir, num_partitions = archives
    with session_settings(spark, {setting: str(width)}):
        tables.read_samples_for_shuffle(spark, large_dir).groupBy(
            "timestamp"
        ).count().explain()
    plan = capsys.readouterr().out
    assert f", {max(width, num_partitions)}), ENSURE_REQUIREMENTS" in plan
    assert plan.index("Exchange") < plan.index("partial_count")


@pytest.fixture(scope="module")
def many_series(spark, archives, tmp_path_factory):
    """Write a padded archive with series in every partition, each with a gap over midnight."""
    *_, num_partitions = archives
    readings = [(-4800, 1), (-4200, 1), (-3600, 2), (3600, 4)]
    sources = [f"h{i}" for i in range(50 * num_partitions)]
    samples = [
        sample(at, value, source=source) for source in sources for at, value in readings
    ]
    table = nest(make_samples(spark, samples)).toArrow()
    noise = [random.Random(3).randbytes(num_partitions << 22)] + [None] * (
        len(table) - 1
    )
    folder = tmp_path_factory.mktemp("many")
    pq.write_table(
        table.append_column("noise", [noise]), folder / "metric_archive.parquet"
    )
    return str(folder), sources, num_partitions


ROWS_PER_SERIES = {
    "series_hourly_fill": [
        (START - 3600, 2.0, False),
        (START, 3.0, True),
        (START + 3600, 4.0, False),
    ],
    "series_gaps": [(START - 3600, START + 3600, 600, 11)],
    "time_weighted_daily": [
        (date(2023, 12, 31), 4800, 1.75),
        (date(2024, 1, 1), 3600, 4.0),
    ],
}


@pytest.mark.parametrize("name", ROWS_PER_SERIES)
def test_aqe_does_not_coalesce_scaled_shuffles(spark, many_series, name):
    (folder, sources, num_partitions), sc, group = (
        many_series,
        spark.sparkContext,
        f"merging {name}",
    )
    series_rows = ROWS_PER_SERIES[name]
    expected = [
        ("host_cpu", source, "total", *row) for source in sources for row in series_rows
    ]
    with session_settings(spark, AQE_COALESCE_CONF):
        result_df = all_plans()[name](spark, folder)
        sc.setLocalProperty("spark.jobGroup.id", group)
        try:
            assert_rows(result_df, expected)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert min(stage.numTasks for stage in stages if stage) >= num_partitions


@pytest.mark.parametrize("fewest", [1, 5000])
def test_aqe_min_partition_num_is_raised_but_never_lowered(spark, archives, fewest):
    (_, large_dir, num_partitions), setting = (
        archives,
        "spark.sql.adaptive.coalescePartitions.minPartitionNum",
    )
    with session_settings(spark, {setting: str(fewest)}):
        scaled_session = tables.read_samples_for_shuffle(spark, large_dir).sparkSession
        assert spark.conf.get(setting) == str(fewest)
    assert scaled_session.conf.get(setting) == str(max(fewest, num_partitions))
