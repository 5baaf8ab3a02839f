"""Tests that the number of samples per task stays bounded for any archive file layout."""

from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugemill.operators.samples import nest, series_points
from gaugemill.plans import series
from gaugemill.session import session_settings
from tests.building import START, sample, make_samples
from tests.comparing import assert_rows, collect_rows

READINGS = [(-4800, 1), (-4200, 1), (-3600, 0), (-3600, 2), (3600, 4)]

RESULTS = {
    "series_gaps": [(START - 3600, START + 3600, 600, 11)],
    "time_weighted_daily": [
        (date(2023, 12, 31), 4800, 1.75),
        (date(2024, 1, 1), 3600, 4.0),
    ],
}


def make_duplicate_readings(spark, count):
    """Return ``count`` archive rows that repeat a synthetic series with a gap over midnight."""
    table = nest(
        make_samples(spark, [sample(at, value) for at, value in READINGS])
    ).toArrow()
    return table.take(np.arange(count) * len(table) // count)


def expected_rows(name):
    return [("host_cpu", "h1", "total", *row) for row in RESULTS[name]]


@pytest.fixture(scope="module")
def one_row_group(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("compacted")
    count = 2_000_005
    path = folder / "metric_archive.parquet"
    pq.write_table(make_duplicate_readings(spark, count), path, row_group_size=count)
    return str(folder)


@pytest.mark.parametrize("name", RESULTS)
def test_large_row_group_is_split_across_tasks(spark, one_row_group, monkeypatch, name):
    row_counts = []

    def series_points_spy(df):
        row_counts.extend(
            n for _, n in collect_rows(df.groupBy(F.spark_partition_id()).count())
        )
        return series_points(df)

    monkeypatch.setattr(series, "series_points", series_points_spy)
    assert_rows(getattr(series, name)(spark, one_row_group), expected_rows(name))
    assert sorted(row_counts) == [1_000_002, 1_000_003]


def test_empty_archive_has_no_gaps(spark, folder):
    pq.write_table(
        make_duplicate_readings(spark, 1)[:0], f"{folder}/metric_archive.parquet"
    )
    assert_rows(series.series_gaps(spark, folder), [])


def test_shuffle_partitions_scale_with_row_count_of_compressed_archive(
    spark, tmp_path, capsys
):
    num_files = spark.sparkContext.defaultParallelism + 1
    table = make_duplicate_readings(spark, 750_000)
    archive = tmp_path / "metric_archive.parquet"
    archive.mkdir()
    for i in range(num_files):
        pq.write_table(table, archive / f"{i}.parquet")

    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        original_conf = spark.conf.getAll
        daily_df = series.time_weighted_daily(spark, str(tmp_path))
        daily_df.explain()
        assert spark.conf.getAll == original_conf

    exchanges = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert exchanges and all(f", {num_files}), " in line for line in exchanges)
    assert_rows(daily_df, expected_rows("time_weighted_daily"))
