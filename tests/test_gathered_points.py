"""Tests that reports that co-locate points in a single shuffle preserve results and handle skew."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugemill.operators.partitions import split_off_skewed_partitions
from gaugemill.operators.samples import WHOLE_SERIES, nest, series_points
from gaugemill.plans.catalog import all_plans
from gaugemill.plans.expected import expected_sql
from gaugemill.reports.moving import compute_rolling_stats
from gaugemill.reports.series import CHART_BUCKET_SECONDS, downsample_for_chart
from gaugemill.schemas import SERIES_KEYS
from tests.building import INFINITY, NAN, START, sample, make_samples
from tests.comparing import assert_matches_sql, assert_rows, collect_rows

PLANS = ["series_rolling_stats", "series_chart_points"]


@pytest.fixture(scope="module")
def odd_samples(spark):
    """Synthetic samples with null and empty keys, ties, duplicates, long gaps and invalid rows."""
    rng = random.Random(5)
    offsets = [
        -START,
        -1,
        0,
        1,
        10_799,
        10_800,
        21_599,
        21_600,
        86_399,
        86_400,
        40 * 86_400,
    ]
    keys = [
        {"name": name, "source": source, "cpu": cpu}
        for name in ("host_cpu", "", None)
        for source in ("h1", "H1", "", None)
        for cpu in ("total", "", None)
    ]
    values = [-3, 0, 1, 1, 7.5, None, NAN, INFINITY]
    rows = [
        sample(at, rng.choice(values), **key)
        for key in keys
        for at in rng.choices(offsets, k=30)
    ]
    invalid_timestamp_rows = [
        sample(0, 1, timestamp=ts) for ts in (None, -1, START * 1000)
    ]
    return make_samples(spark, rows + invalid_timestamp_rows)


@pytest.fixture(scope="module")
def flooded_samples(spark, odd_samples):
    """``odd_samples`` plus a skewed series that repeats six timestamps with varying values."""
    skewed_df = spark.range(150_000, numPartitions=4).selectExpr(
        "'host_mem' AS name",
        "'flood' AS source",
        f"{START} + id % 6 * 3000 AS timestamp",
        "double(id) AS usage_average",
    )
    return odd_samples.unionByName(skewed_df, allowMissingColumns=True)


def write_archive(df, folder):
    pq.write_table(nest(df).toArrow(), f"{folder}/metric_archive.parquet")


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANS)
def test_samples_are_shuffled_once(spark, odd_samples, folder, name):
    write_archive(odd_samples, folder)
    assert physical_plan(all_plans()[name](spark, folder)).count("Exchange") == 1


@pytest.mark.parametrize("name", PLANS)
@pytest.mark.parametrize("rows", ["odd_samples", "flooded_samples"])
def test_plans_match_sql_on_edge_cases_and_skewed_data(
    spark, request, folder, name, rows
):
    write_archive(request.getfixturevalue(rows), folder)
    assert_matches_sql(all_plans()[name](spark, folder), expected_sql()[name], folder)


@pytest.mark.parametrize("name", PLANS)
def test_empty_archive_returns_no_rows(spark, odd_samples, folder, name):
    write_archive(odd_samples.limit(0), folder)
    assert_rows(all_plans()[name](spark, folder), [])


def test_skew_split_matches_spark_hash_partitioning(flooded_samples):
    def get_partition_ids(df):
        return set(
            collect_rows(df.repartition(5, *SERIES_KEYS).select(F.spark_partition_id()))
        )

    balanced_df, skewed_df = split_off_skewed_partitions(
        flooded_samples, 5, SERIES_KEYS
    )
    assert len(get_partition_ids(skewed_df)) == 1
    assert get_partition_ids(balanced_df).isdisjoint(get_partition_ids(skewed_df))
    assert balanced_df.count() + skewed_df.count() == flooded_samples.count()


def test_only_non_skewed_series_are_colocated(flooded_samples):
    colocated_df = series_points(flooded_samples, gather_series=True).filter(
        WHOLE_SERIES
    )
    assert_rows(colocated_df.select("source").distinct(), [("h1",), ("H1",), ("",)])


@pytest.mark.parametrize("span", [1, 7000, 200_000])
def test_colocating_series_preserves_rolling_stats(flooded_samples, span):
    stats_df = compute_rolling_stats(
        series_points(flooded_samples, gather_series=True), span
    )
    assert_rows(
        stats_df,
        collect_rows(compute_rolling_stats(series_points(flooded_samples), span)),
    )


def test_downsampling_reuses_sort_order_of_colocated_points(odd_samples):
    chart_df = downsample_for_chart(
        series_points(odd_samples, gather_seconds=CHART_BUCKET_SECONDS)
    )
    assert physical_plan(chart_df).count("Sort [") == 1


def test_skewed_time_bucket_is_deduplicated_before_shuffle(flooded_samples):
    plan = physical_plan(
        series_points(flooded_samples, gather_seconds=CHART_BUCKET_SECONDS)
    )
    assert plan.rindex("Exchange") < plan.index("partial_max")


@pytest.mark.parametrize("seconds", [7000, CHART_BUCKET_SECONDS])
def test_lower_valued_duplicate_is_not_reported_as_minimum(spark, seconds):
    readings = [(0, 5), (1, -9), (1, 8), (8000, 2), (8000, 2), (8001, 2)]
    df = make_samples(spark, [sample(at, value, cpu=None) for at, value in readings])
    assert_rows(
        downsample_for_chart(series_points(df, gather_seconds=seconds)).drop(
            *SERIES_KEYS
        ),
        [
            (START, 5.0, True, False, False, False),
            (START + 1, 8.0, False, False, False, True),
            (START + 8000, 2.0, False, False, True, False),
            (START + 8001, 2.0, False, True, False, False),
        ],
    )
