"""Tests that sketch-based estimates stay within their error bounds of the exact values."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gaugemill.operators.ingest import parse_typed_samples
from gaugemill.operators.samples import (
    filter_valid_timestamps,
    hour_start,
    filter_valid_measurements,
)
from gaugemill.plans.estate import approx_active_sources
from gaugemill.plans.live import stream_approx_cardinality
from gaugemill.plans.rollups import approx_hourly_percentiles
from gaugemill.reports import estate
from gaugemill.sinks.folders import read_batches
from gaugemill.sources.tables import read_archived_samples
from gaugemill.streaming.windowed import start_tag_cardinality
from tests.building import (
    NAN,
    START,
    datetime_at,
    epoch_millis_at,
    payload,
    record,
    records,
    sample,
    make_samples,
)
from tests.comparing import collect_rows


def is_near(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_percentiles_are_near(row, values):
    values = sorted(values)
    assert row.n == len(values)
    for quantile, estimate in [(0.5, row.p50), (0.95, row.p95), (0.99, row.p99)]:
        min_rank = max(1, math.floor((quantile - 0.005) * row.n))
        max_rank = min(row.n, math.ceil((quantile + 0.005) * row.n) + 1)
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def assert_frequent_tags_are_found(report, tag_sets):
    exact = Counter(
        (k, str(v)) for tags in tag_sets for k, v in tags.items() if v is not None
    )
    actual = {row[:2]: row for row in report.collect()}
    total = len(tag_sets)
    assert actual.keys() >= {
        pair for pair, count in exact.items() if count >= 0.01 * total
    }
    for pair, row in actual.items():
        assert row.n_total == total
        assert exact[pair] >= 0.005 * total
        assert abs(row.n_estimate - exact[pair]) <= 0.0025 * total


def assert_distinct_counts_are_near(report, values_by_key):
    """Check rows of three keys, a count and a distinct estimate against ``values_by_key``."""
    actual = {row[:3]: row[3:] for row in report.collect()}
    assert actual.keys() == values_by_key.keys()
    for key, (count, estimate) in actual.items():
        assert count == len(values_by_key[key])
        assert is_near(estimate, len(set(values_by_key[key])))


def sources_by_scope(observations):
    scopes = defaultdict(list)
    for cluster, timestamp, source in observations:
        date = datetime_at(timestamp - START).date()
        scopes["cluster_day", cluster, date].append(source)
        scopes["cluster", cluster, None].append(source)
        scopes["day", None, date].append(source)
        scopes["all", None, None].append(source)
    return scopes


def test_percentile_rank_error_is_within_half_a_percent(spark):
    rng = random.Random(1)
    long_tailed = [rng.lognormvariate(0, 2) for _ in range(60_000)]
    groups = {"hot": long_tailed, None: [3.0], "": [1.0] * 9}
    rows = [
        sample(0, value, name)
        for name, values in groups.items()
        for value in [*values, NAN]
    ]
    actual = estate.compute_hourly_percentiles(
        make_samples(spark, rows).repartition(5)
    ).collect()
    assert {(row.name, row.hour_start) for row in actual} == {
        (name, START) for name in groups
    }
    for row in actual:
        assert_percentiles_are_near(row, groups[row.name])


def test_stored_sketches_merge_without_double_counting_sources(spark):
    seen = [
        ("big", day, f"s{n}") for day in (0, 1) for n in range(day * 10_000, 30_000)
    ]
    seen += [(None, 0, ""), (None, 0, ""), (None, 1, "s1")]
    rows = [
        sample(day * 86_400, None, source=source, clustername=c)
        for c, day, source in seen
    ]
    sketches = estate.build_source_sketches(
        make_samples(spark, [*rows, sample(0, 1, source=None)])
    )
    assert max(len(row.sources) for row in sketches.collect()) < 17_000

    report = estate.estimate_active_sources(sketches)
    observations = [
        (row["clustername"], row["timestamp"], row["source"]) for row in rows
    ]
    assert_distinct_counts_are_near(report, sources_by_scope(observations))
    assert (
        report.filter("scope = 'cluster' AND clustername IS NULL").first().n_sources
        == 2
    )


def test_tag_cardinality_is_estimated_across_a_restart(spark, folder, feed):
    def make_tagged_records(ids, first_seq=0):
        payloads = (payload(name=None, id=n, rack=n % 7, empty="") for n in ids)
        return [record(seq, 1, text) for seq, text in enumerate(payloads, first_seq)]

    feed.deliver(*make_tagged_records(range(20_000))).run(
        start_tag_cardinality, f"{folder}/out"
    )
    feed.deliver(*make_tagged_records(range(10_000, 30_000), first_seq=20_000))
    feed.run(start_tag_cardinality, f"{folder}/out", end=True)
    actual = {
        row.tag_key: row for row in read_batches(spark, f"{folder}/out").collect()
    }
    windows = {(row.name, row.window_end, row.n) for row in actual.values()}
    assert windows == {(None, epoch_millis_at(600), 40_000)}
    assert is_near(actual["id"].n_distinct, 30_000)
    assert (actual["rack"].n_distinct, actual["empty"].n_distinct) == (7, 1)


@pytest.mark.plans
def test_archive_estimates_are_within_error_bounds(spark, data_dir):
    archive = read_archived_samples(spark, data_dir)
    hourly_df = (
        filter_valid_measurements(archive)
        .groupBy("name", hour_start())
        .agg(F.collect_list("usage_average"))
    )
    values = {row[:2]: row[2] for row in hourly_df.collect()}
    for row in approx_hourly_percentiles(spark, data_dir).collect():
        assert_percentiles_are_near(row, values.pop(row[:2]))
    assert not values

    observations = (
        filter_valid_timestamps(archive)
        .dropna(subset="source")
        .select("clustername", "timestamp", "source")
    )
    exact = sources_by_scope(collect_rows(observations))
    assert_distinct_counts_are_near(approx_active_sources(spark, data_dir), exact)
