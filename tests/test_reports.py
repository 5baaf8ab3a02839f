"""Report tests with hand-computed results, covering ties, nulls and boundary values."""

import json

import pytest
from pyspark.sql import functions as F

from gaugemill.jobs.hourly_rollup import roll_up_daily
from gaugemill.models import host_anomalies
from gaugemill.models.memory_trend import fit_memory_trends
from gaugemill.reports import archive, estate, guests, hosts
from gaugemill.schemas import INDEX_DOCUMENT_SCHEMA
from tests.building import (
    INFINITY,
    NAN,
    START,
    make_df,
    datetime_at,
    epoch_millis_at,
    payload,
    record,
    records,
    sample,
    make_samples,
)
from tests.comparing import assert_rows

HOUR = 3600
DAY = 24 * HOUR


def dump(spark, *summaries):
    """Build index documents from (index name, window end in seconds, max, min, avg) tuples."""
    keys = ("timestamp", "maxCPU", "minCPU", "avgCPU", "name")
    rows = [
        (
            i,
            index_name,
            datetime_at(0),
            json.dumps(
                dict(zip(keys, (epoch_millis_at(end), *stats, "m"), strict=True))
            ),
        )
        for i, (index_name, end, *stats) in enumerate(summaries)
    ]
    return make_df(spark, rows, INDEX_DOCUMENT_SCHEMA)


def test_rolls_up_published_hours_to_days(spark, folder):
    hours = [(0, 1, "0.00", "9,999.00", "99.00"), (0, 2, "1.00", "1,000.50", "9.00")]
    hours += [
        (0, 2, "0.50", "20.00", "10.00"),
        (1, 1, "NaN", None, "3.00"),
        (1, 1, "0", "0", None),
    ]
    rows = [
        (None, *stats, 2024, 1, 1, hour, datetime_at(offset))
        for hour, offset, *stats in hours
    ]
    schema = "name string, min string, max string, avg string, "
    schema += "year int, month int, day int, hour int, written_ts timestamp"
    hourly_df = make_df(spark, rows, schema).withColumn("timestamp", F.lit("unused"))
    daily_df = roll_up_daily(hourly_df, f"{folder}/hours", f"{folder}/days")
    assert_rows(daily_df, [(None, 2024, 1, 1, 2, 3, 1.0, 1000.5, 6.0)])


def test_summarize_partitions(spark):
    rows = [
        sample(0, NAN, ""),
        sample(HOUR - 1, None, None),
        sample(HOUR, 1),
        sample(DAY, 1),
    ]
    rows.append(sample(0, 1, "HOST_CPU", timestamp=-1))
    expected = [("2024", "01", "01", "00", 5, 4, 3, -1, START + DAY, 2)]
    assert_rows(archive.summarize_partitions(make_samples(spark, rows)), expected)


def test_delivery_quality(spark):
    tags = {"vcenter": "v", "dcname": "d", "clustername": "c"}
    rows = [sample(0, value, **tags) for value in (1, NAN, None)]
    rows += [sample(0, INFINITY, "", **tags), *[sample(0, 1, None, timestamp=None)] * 2]
    expected = [(None, "2024", "01", "01", 6, 3, 2, 1, 2, 2, 3)]
    assert_rows(archive.audit_delivery_quality(make_samples(spark, rows)), expected)


def test_reconciles_stream_with_archive(spark):
    def make_readings_df(*readings):
        return make_samples(
            spark, [sample(offset, value, cpu=None) for offset, value in readings]
        )

    archive_df = make_readings_df(
        (0, 1), (0, 2), (1, NAN), (2, 5), (3, 1), (4, 1), (HOUR, 1)
    )
    stream_df = make_readings_df((0, 2), (1, None), (2, None), (5, 1), (5, 1))
    expected = [("host_cpu", START, 2, 1, 1, 2), ("host_cpu", START + HOUR, 0, 0, 0, 1)]
    assert_rows(archive.reconcile(archive_df, stream_df), expected)


def test_rollup_depth_distinguishes_null_tag_from_subtotal(spark):
    rows = [
        sample(0, 1, vcenter="v", esxhostname="h"),
        sample(1, 5, vcenter="v"),
        sample(2, NAN),
    ]
    rollup_df = estate.topology_rollup(make_samples(spark, rows))
    subtotals = [
        (depth, "v" if depth else None, None, 2, 1.0, 3.0) for depth in range(4)
    ]
    assert_rows(
        rollup_df.select("depth", "vcenter", "esxhostname", "n", "min", "avg"),
        [*subtotals, (4, "v", "h", 1, 1.0, 1.0), (4, "v", None, 1, 5.0, 5.0)],
    )


def test_usage_heatmap(spark):
    rows = [
        sample(day * DAY, value) for day, value in enumerate([-3, 9.99, 10, 90, 250])
    ]
    rows += [sample(0, 50, cpu="0"), sample(0, 50, "host_net")]
    heatmap_df = estate.usage_heatmap(make_samples(spark, rows)).drop(
        "clustername", "name"
    )
    assert_rows(heatmap_df, [(0, 0, 2, 0.4), (0, 10, 1, 0.2), (0, 90, 2, 0.4)])


def test_day_over_day_compares_only_same_hour_of_previous_day(spark):
    readings = [(0, 1e-6), (DAY, 4), (2 * DAY, 6), (2 * DAY + HOUR, 1), (4 * DAY, 1)]
    report_df = estate.compare_day_over_day(
        make_samples(spark, [sample(*reading) for reading in readings])
    )
    assert_rows(
        report_df.select("avg", "previous_avg", "ratio"),
        [
            (1e-6, None, None),
            (4.0, 1e-6, None),
            (6.0, 4.0, 1.5),
            *[(1.0, None, None)] * 2,
        ],
    )


def test_busiest_hosts(spark):
    rows = [
        sample(offset, value, source="a")
        for offset, value in enumerate([*range(1, 20), 99])
    ]
    rows += [
        sample(0, 19, source="B"),
        sample(0, 18.9, source="c"),
        sample(0, 99, cpu="0"),
    ]
    report_df = hosts.busiest_hosts(make_samples(spark, rows), 2).drop(
        "clustername", "day"
    )
    assert_rows(report_df, [(1, "B", 1, 19.0, 19.0), (2, "a", 20, 19.0, 99.0)])


def test_pivot_hourly_host_usage(spark):
    rows = [sample(0, 10), sample(1, 20), sample(2, NAN), sample(0, 70, cpu="3")]
    rows += [sample(0, 99, cpu=None), sample(0, 5, "host_net")]
    rows += [sample(0, None, None, guest) for guest in ("g", "g", "G", None)]
    report_df = hosts.pivot_hourly_host_usage(
        make_samples(spark, [row | {"esxhostname": "h1"} for row in rows])
    )
    assert_rows(report_df, [("h1", START, 15.0, None, 5.0, None, 70.0, 2)])


def test_capacity_uses_latest_inventory_scan_as_of_hour_start(spark):
    scans = [
        ("a", 0, 4),
        ("a", 0, 8),
        ("a", 1, 64),
        ("b", -9, 16),
        ("b", -1, 0),
        ("c", -1, 2),
    ]
    inventory_df = make_df(
        spark,
        [
            (entry_id, host, datetime_at(offset), "cl", cores)
            for entry_id, (host, offset, cores) in enumerate(scans)
        ],
        "entry_id long, esxhostname string, seen_ts timestamp, clustername string, cores int",
    )
    load_by_host = {"a": 50, "b": 9, "c": 100, "d": 9}
    rows = [sample(9, load, source=host) for host, load in load_by_host.items()]
    assert_rows(
        hosts.compute_cluster_capacity(make_samples(spark, rows), inventory_df),
        [("cl", START, 3, 1, 10, 6.0, 60.0), (None, START, 1, 1, None, None, None)],
    )


def test_outlier_requires_three_hosts_and_deviation_from_median_above_twenty(spark):
    loads = [
        ("x", 9.99),
        ("x", 28),
        ("x", 32),
        ("x", 50.0000001),
        ("y", 0),
        ("y", 90),
        (None, 1),
    ]
    rows = [
        sample(0, load, source=str(load), clustername=cluster)
        for cluster, load in loads
    ]
    report_df = hosts.compute_peer_deviation(make_samples(spark, rows))
    assert_rows(
        report_df.select("n_hosts", "cluster_median"), [(4, 30.0)] * 4 + [(2, 45.0)] * 2
    )
    assert_rows(report_df.filter("outlier").select("avg"), [(9.99,)])


def test_placement_history(spark):
    placements = [
        (0, "a"),
        (5 * DAY, "a"),
        (6 * DAY, "a"),
        (6 * DAY, "B"),
        (7 * DAY, "a"),
        (9, "g"),
    ]
    rows = [
        sample(offset, None, source="g", esxhostname=host)
        for offset, host in placements
    ]
    day_5, day_6, day_7 = (START + day * DAY for day in (5, 6, 7))
    assert_rows(
        guests.build_placement_history(make_samples(spark, rows)).drop("source"),
        [
            (START, "a", day_5, day_6, None),
            (day_6, "B", day_6, day_7, "a"),
            (day_7, "a", day_7, None, "B"),
        ],
    )


def test_classify_guest_sizing(spark):
    loads = {
        "idle": [9.9] * 23 + [99],
        "fit": [10] * 24,
        "unknown": [1] * 23,
        "starved": [90],
    }
    rows = [
        sample(offset, v, "guest_cpu", name)
        for name in loads
        for offset, v in enumerate(loads[name])
    ]
    rows += [
        sample(0, 0, "guest_cpu", "unknown"),
        sample(0, 89.9, "guest_mem", "fit", cpu=None),
    ]
    assert_rows(
        guests.classify_guest_sizing(
            make_samples(spark, [*rows, sample(0, 90, "guest_mem", "short")])
        ),
        [
            ("idle", 24, 0, 9.9, 9.9, None, "idle"),
            ("fit", 24, 1, 10.0, 10.0, 89.9, "fit"),
            ("unknown", 23, 0, 1.0, 1.0, None, "unknown"),
            ("starved", 1, 0, 90.0, 90.0, None, "starved"),
            ("short", 0, 1, None, None, 90.0, "starved"),
        ],
    )


def test_resolve_object_identities(spark):
    aliases = [
        ("v", "b", "1"),
        ("v", "b", "2"),
        ("v", "b", "2"),
        ("v", "C", "2"),
        ("v", "1", "b"),
    ]
    aliases += [("w", "b", "1"), ("v", "b", None)]
    rows = [
        sample(0, 1, source=name, vcenter=vcenter, moid=moid)
        for vcenter, name, moid in aliases
    ]
    linked = [(*alias, "C", 3, 4) for alias in set(aliases[:4])]
    singletons = [("v", "1", "b", "1", 1, 1), ("w", "b", "1", "b", 1, 1)]
    assert_rows(
        guests.resolve_object_identities(make_samples(spark, rows)), linked + singletons
    )


def test_memory_trends(spark):
    trends = {"growing": (60, 2, 24), "flat": (50, 0.009, 24), "full": (91, -1, 24)}
    trends["too new"] = (1, 1, 23)
    rows = [
        sample(day * DAY, intercept + slope * day, "host_mem", name)
        for name, (intercept, slope, days) in trends.items()
        for day in [-31, *range(-30, days - 30), 0]
    ]
    assert_rows(
        fit_memory_trends(make_samples(spark, rows), START).drop("name", "n_points"),
        [
            ("growing", 2.0, 60.0, 15.0),
            ("flat", 0.009, 50.0, None),
            ("full", -1.0, 91.0, 0.0),
        ],
    )


@pytest.mark.parametrize(
    ("hours", "expected"), [(48, [(2.0, False), (18.0, True)]), (47, [])]
)
def test_flags_divergence_of_correlated_metrics_as_anomalous(spark, hours, expected):
    """CPU and memory vary together by +/-2, so the covariance matrix is [[5, 4], [4, 5]]."""
    loads = [(-hour, *[48 + 4 * (hour % 2)] * 2) for hour in range(1, hours + 1)]
    rows = [
        sample(hour * HOUR, value, name)
        for hour, *values in [*loads, (0, 53, 53), (1, 53, 47)]
        for name, value in zip(("host_cpu", "host_mem"), values, strict=True)
    ]
    history_df = make_samples(spark, [*rows, sample(2 * HOUR, 99)])
    models = host_anomalies.fit_load_models(history_df, START)
    scores_df = host_anomalies.score_loads(history_df, models, START)
    assert_rows(scores_df.select("score", "unusual"), expected)
