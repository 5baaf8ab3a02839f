"""Tests for the remaining streaming jobs: output between runs and recovery after a restart."""

import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from gaugemill.operators.ingest import parse_flat_samples
from gaugemill.operators.partitions import scanned_bytes
from gaugemill.operators.samples import flatten
from gaugemill.operators.windows import compute_window_summaries
from gaugemill.plans.expected import expected_sql
from gaugemill.schemas import ARCHIVED_SAMPLE_SCHEMA, RESHARDED_RECORD_SCHEMA
from gaugemill.sinks.folders import read_batches, read_dataset
from gaugemill.sources.feeds import read_shard_backlog, read_shard_stream
from gaugemill.sources.tables import read_table
from gaugemill.streaming import live_tables, windowed
from gaugemill.streaming.alerts import (
    AlertRule,
    ThresholdAlerts,
    compute_alert_segments,
)
from gaugemill.streaming.landing import start_archiving, start_sample_deduplication
from gaugemill.streaming.pacing import (
    PacedFeed,
    count_excluded_records,
    read_too_late_records,
)
from gaugemill.streaming.pressure import find_hot_hosts, start_pressure_pairs
from gaugemill.streaming.replay import replay
from gaugemill.streaming.resharding import ReshardedCapture
from gaugemill.streaming.run import StreamRun
from gaugemill.streaming.sessions import (
    read_reporting_sessions,
    start_reporting_sessions,
)
from tests import building
from tests.building import (
    START,
    FakeShardedStream,
    make_df,
    datetime_at,
    epoch_millis_at,
    payload,
    record,
)
from tests.comparing import assert_matches_sql, assert_rows, collect_rows


@pytest.fixture
def output(folder):
    return f"{folder}/output"


def make_sample_record(seq, at, value, name="host_cpu", source="h1", arrival=None):
    text = payload(value, name, at, source=source, cpu="total", esxhostname=source)
    return record(seq, at if arrival is None else arrival, text)


def count_state_rows(run):
    [operator] = [
        op for query in run.queries for op in query.lastProgress.stateOperators
    ]
    return operator.numRowsTotal


def test_replay_delivers_each_record_once_in_balanced_ordered_batches(
    spark, folder, feed
):
    seqs = [*range(89), 2**62]
    feed.deliver(*(record(seq, 0, "") for seq in reversed(seqs)))
    recording = read_shard_backlog(spark, feed.path)
    batches = []

    def start(run, stream):
        run.for_each_batch(
            "keep", stream, lambda batch_df, _: batches.append(batch_df.collect())
        )

    batch_bytes = scanned_bytes(recording) * 2 // 5
    assert replay(
        [recording], start, folder, "seq", bytes_per_instalment=batch_bytes
    ).has_ended()
    assert [row.seq for batch in batches for row in sorted(batch)] == seqs
    assert list(map(len, batches)) == pytest.approx([30, 30, 30], abs=6)


def start_arrival_summaries(run, records, path):
    paced = PacedFeed(run, records)
    watermarked_df = paced.watermarked(parse_flat_samples(paced.records), "arrival_ts")
    run.append(
        "summaries", compute_window_summaries(watermarked_df, "arrival_ts"), path
    )


def test_records_behind_watermark_persist_in_side_table_after_crash(
    spark, feed, output
):
    feed.deliver(
        make_sample_record(1, 0, 1),
        make_sample_record(2, 4, 3),
        make_sample_record(3, 100, 5),
        make_sample_record(4, 101, 5),
    )
    feed.run(start_arrival_summaries, output)
    first_window = ("host_cpu", 3.0, 1.0, 2.0, epoch_millis_at(5))
    assert_rows(read_batches(spark, output), [first_window])

    on_time = [make_sample_record(7, 41, 7), make_sample_record(8, 41, 7)]
    too_late = [make_sample_record(5, 2, 50), make_sample_record(6, 0, 9, arrival=40.9)]
    feed.deliver(*too_late, *on_time, make_sample_record(4, 101, 5))
    feed.run(start_arrival_summaries, output)
    feed.forget_last_commit("feed/intake")
    feed.run(start_arrival_summaries, output, end=True)
    run = feed.deliver(make_sample_record(9, 999, 1)).run(
        start_arrival_summaries, output
    )

    later_windows = [
        ("host_cpu", 7.0, 7.0, 7.0, epoch_millis_at(45)),
        ("host_cpu", 5.0, 5.0, 5.0, epoch_millis_at(105)),
    ]
    assert_rows(read_batches(spark, output), [first_window, *later_windows])
    late_rows = sorted(read_too_late_records(spark, run.side_table()).collect())
    assert [row.seq for row in late_rows] == [5, 6, 9]
    assert late_rows[0].payload == make_sample_record(5, 2, 50)["payload"]


def test_windows_wait_for_slowest_shard_until_max_lag_is_exceeded(spark, feed, output):
    feed.deliver(
        make_sample_record(1, 0, 1),
        make_sample_record(2, 9000, 1),
        record(1, 1, payload(3), "slow"),
    )
    feed.run(start_arrival_summaries, output)
    assert read_batches(spark, output).isEmpty()
    feed.deliver(record(2, 2, payload(8), "slow"))
    feed.run(start_arrival_summaries, output, max_lag_seconds=3600)
    assert_rows(
        read_batches(spark, output), [("host_cpu", 8.0, 1.0, 4.0, epoch_millis_at(5))]
    )


def test_final_summaries_count_all_excluded_records(spark, feed, output):
    delayed_records = [
        make_sample_record(seq, -900 - seq // 3, 1, arrival=0) for seq in (1, 2, 3)
    ]
    feed.deliver(*delayed_records, record(4, 0, "{"))
    run = feed.run(windowed.start_final_summaries, output, end=True)
    assert_rows(
        read_batches(spark, output),
        [("host_cpu", 1.0, 1.0, 1.0, epoch_millis_at(-895))],
    )
    assert count_excluded_records(spark, run.side_table()) == {
        "untimely": 1,
        "malformed": 1,
    }


def start_minutes(run, records, path):
    windowed.start_minute_cascade(run, records, f"{path}-2", path)


def start_union(run, records, path):
    start_sample_deduplication(run, [records], path, f"{path}-2")


CLOSING_JOBS = {
    "stream_final_summaries": windowed.start_final_summaries,
    "stream_sliding_clusters": windowed.start_sliding_figures,
    "stream_minute_cascade": start_minutes,
    "stream_cpu_mem_join": start_pressure_pairs,
    "cardinality": windowed.start_tag_cardinality,
    "sessions": start_reporting_sessions,
    "union": start_union,
}


@pytest.mark.plans
@pytest.mark.parametrize("name", CLOSING_JOBS)
def test_lagging_shard_does_not_change_results(spark, data_dir, folder, name):
    rows = read_table(spark, data_dir, "stream_records").toArrow().to_pylist()
    start = CLOSING_JOBS[name]
    num_shards = len({row["shard"] for row in rows})
    feed = FakeShardedStream(spark, f"{folder}/lagging")
    for is_last in (False, True):
        feed.deliver(
            *(row for row in rows if (row["shard"] == rows[0]["shard"]) == is_last)
        )
        run = feed.run(start, f"{folder}/result", end=is_last, shards=num_shards)
    assert read_too_late_records(spark, run.side_table()).isEmpty()

    result_df = read_batches(spark, f"{folder}/result")
    if sql := expected_sql().get(name):
        assert_matches_sql(result_df, sql, data_dir)
    else:
        FakeShardedStream(spark, f"{folder}/whole").deliver(*rows).run(
            start, f"{folder}/due", end=True
        )
        assert_rows(result_df, collect_rows(read_batches(spark, f"{folder}/due")))


@pytest.mark.parametrize("start", list(CLOSING_JOBS.values())[1:])
def test_end_of_stream_can_be_marked_with_or_after_last_batch(spark, folder, start):
    rows = [
        make_sample_record(1, 0, 1),
        make_sample_record(2, 3, 5),
        make_sample_record(3, 30, 3),
        make_sample_record(4, 1, 90, "host_mem"),
    ]
    single_run_feed, two_run_feed = (
        FakeShardedStream(spark, f"{folder}/{name}").deliver(*rows) for name in "ab"
    )
    single_run_feed.run(start, f"{folder}/together", end=True)
    two_run_feed.run(start, f"{folder}/apart")
    two_run_feed.run(start, f"{folder}/apart", end=True)

    expected = collect_rows(read_batches(spark, f"{folder}/together"))
    assert expected
    assert_rows(read_batches(spark, f"{folder}/apart"), expected)


def test_counters_are_published_per_batch_without_double_counting(spark, feed, output):
    counters = live_tables.IngestCounters(spark, output)
    feed.deliver(record(1, 0, '{"name":"é"}'), record(2, 1.0005, "broken")).run(
        counters.start
    )
    assert counters.read().count() == 2
    feed.forget_last_commit("ingest-counters")
    feed.deliver(record(3, 2, '{"name":"é"}')).run(counters.start)
    expected = [
        (True, "é", 2, 0, 26, epoch_millis_at(2)),
        (False, None, 1, 0, 6, epoch_millis_at(1)),
    ]
    assert_rows(counters.read(), expected)


def test_window_tables_handle_out_of_order_records(spark, folder, feed):
    first_samples = live_tables.FirstSamples(spark, f"{folder}/firsts")
    field_summaries = live_tables.FieldSummaries(spark, f"{folder}/fields")
    feed.deliver(
        make_sample_record(1, 3, 7), make_sample_record(2, 900_000, 1)
    ).deliver(make_sample_record(3, 2, None))
    for table in (first_samples, field_summaries):
        feed.run(table.start, batch_per_segment=True)
    assert_rows(first_samples.read(), [("host_cpu", epoch_millis_at(5), 2, 3, None)])
    assert_rows(
        field_summaries.read(),
        [("host_cpu", "usage_average", epoch_millis_at(5), 1, 7.0, 7.0, 7.0)],
    )


def test_late_sample_updates_hourly_stats_and_preserves_other_metrics(
    spark, feed, output
):
    hourly_stats = live_tables.LiveHourlyFigures(spark, output)
    feed.deliver(
        make_sample_record(1, 0, 1, "a"), make_sample_record(2, 0, "NaN", "b")
    ).run(hourly_stats.start)
    feed.forget_last_commit("hourly-figures")
    feed.deliver(make_sample_record(3, 9, 5, "a", arrival=900_000)).run(
        hourly_stats.start
    )
    hour = "2024-01-01 00:00:00"
    assert_rows(
        hourly_stats.read(),
        [("a", hour, 2, 2, 1.0, 5.0, 3.0), ("b", hour, 1, 0, *[None] * 3)],
    )


def test_late_and_resent_samples_do_not_overwrite_latest_value(spark, feed, output):
    latest_values = live_tables.LatestValues(spark, output)
    feed.deliver(make_sample_record(5, 10, 1), make_sample_record(6, 10, 2)).run(
        latest_values.start
    )
    feed.deliver(
        make_sample_record(7, 9, 3),
        make_sample_record(4, 10, 4),
        make_sample_record(8, 99, 5, arrival=0),
    )
    feed.run(latest_values.start)
    assert_rows(
        latest_values.read(), [("host_cpu", "h1", "total", 6, START + 10, 2.0, "h1")]
    )


def test_stream_merge_is_idempotent(spark, folder, output):
    merged = live_tables.MergedSamples(spark, output)
    archived = [
        building.sample(at, value)
        for at, value in [(-90_000, 1), (-90_000, 2), (0, 50)]
    ]
    for attempt in ("first", "second"):
        merged.load(building.make_samples(spark, archived))
        feed = FakeShardedStream(spark, f"{folder}/{attempt}")
        feed.deliver(make_sample_record(9, 0, 7)).deliver(
            make_sample_record(3, 0, 8), make_sample_record(4, 1, 9)
        )
        feed.run(merged.start, batch_per_segment=True)
    assert_rows(
        merged.read().select(F.col("timestamp") - START, "usage_average", "action"),
        [(-90_000, 2.0, "kept"), (0, 7.0, "matched"), (1, 9.0, "inserted")],
    )


def test_usage_is_attributed_to_owning_team_as_of_arrival(spark, feed, output):
    scans = [(1, 10, "red"), (3, 20, None), (2, 20, "blue")]
    inventory = make_df(
        spark,
        [(entry_id, "h1", datetime_at(at), team) for entry_id, at, team in scans],
        "entry_id long, esxhostname string, seen_ts timestamp, team string",
    )
    usage = live_tables.TeamUsage(spark, output, lambda: inventory)
    feed.deliver(*(make_sample_record(at, at, at) for at in (9, 10, 19, 20)))
    feed.run(usage.start)
    assert_rows(
        usage.read().select("known", "team", "n", "avg"),
        [(False, None, 1, 9.0), (True, "red", 2, 14.5), (True, None, 1, 20.0)],
    )


def test_alert_is_published_when_opened_and_updated_when_cleared(spark, feed, output):
    alerts = ThresholdAlerts(spark, output)

    def run_alerts(*rows):
        feed.deliver(*rows).run(alerts.start)
        return alerts.read().select(
            F.col("opened_ts") - START, F.col("cleared_ts") - START, "peak"
        )

    assert run_alerts(
        make_sample_record(1, 1, 99),
        make_sample_record(2, 2, 90),
        make_sample_record(3, 2, 95),
    ).isEmpty()
    assert_rows(
        run_alerts(make_sample_record(4, 0, 10), make_sample_record(5, 3, 91)),
        [(3, None, 91.0)],
    )
    feed.forget_last_commit("alerts")
    values = [80, 97, 79.9, 95, 95, 89, 95, 95, 92]
    assert_rows(
        run_alerts(
            *(
                make_sample_record(at, at, value)
                for at, value in enumerate(values, start=10)
            )
        ),
        [(3, 12, 97.0), (18, None, 92.0)],
    )


def reference_alerts(readings):
    alerts, streak, latest_ts = [], 0, -1
    for at, value in readings:
        if at <= latest_ts:
            continue
        latest_ts = at
        streak = streak + 1 if value >= 90 else 0
        if alerts and alerts[-1][1] is None:
            alerts[-1][1:] = at if value < 80 else None, max(alerts[-1][2], value)
        elif streak == 3:
            alerts.append([at, None, value])
    return alerts


def test_alerts_match_reference_state_machine_across_hours_and_batches(
    spark, feed, output
):
    rng, expected, rows = random.Random(0), [], []
    for source, step in [("dense", 60), ("sparse", 1500), ("rare", 4000)]:
        boundary_values = [79.9, 80.0, 89.9, 90.0]
        values = [
            rng.choice(boundary_values + [90 + rng.random()] * 5) for _ in range(600)
        ]
        readings = [
            (step * (i + rng.randint(0, 2)), value) for i, value in enumerate(values)
        ]
        rows.append(
            [make_sample_record(0, at, value, source=source) for at, value in readings]
        )
        expected += [(source, *alert) for alert in reference_alerts(readings)]
    rows = [
        row | {"seq": seq} for seq, row in enumerate(sum(zip(*rows, strict=True), ()))
    ]
    for start in range(0, len(rows), 450):
        feed.deliver(*rows[start : start + 450])

    alerts = ThresholdAlerts(spark, output)
    feed.run(alerts.start, batch_per_segment=True)
    time_cols = F.col("opened_ts") - START, F.col("cleared_ts") - START
    assert_rows(alerts.read().select("source", *time_cols, "peak"), expected)


def test_alert_segments_handle_flapping_series_of_a_million_readings(spark):
    cycle = [95.0, 99.0, 91.0, 85.0, 93.0, 10.0, 92.0]
    samples = spark.range(1_000_000).select(
        *(F.lit(name).alias(name) for name in ("name", "source", "cpu")),
        F.col("id").alias("seq"),
        F.col("id").alias("timestamp"),
        F.lit(cycle)[(F.col("id") % 7).cast("int")].alias("usage_average"),
    )
    segments_df = compute_alert_segments(samples, AlertRule()).filter(
        "opened_ts IS NOT NULL"
    )
    actual = sorted(collect_rows(segments_df.select("opened_ts", "cleared_ts", "peak")))
    assert list(map(list, actual)) == reference_alerts(
        (at, cycle[at % 7]) for at in range(1_000_000)
    )


def test_child_shards_wait_for_parent_shards_across_restart(spark, folder, output):
    # Shard 1 splits into 7 and 3 (empty), which merge into 2. Shards 8 and 9 form a cycle.
    edges = [
        (7, 1, 20, False),
        (3, 1, 20, False),
        (2, 7, 5, False),
        (2, 3, 99, True),
    ] * 2
    edges += [(8, 9, 0, True), (9, 8, 0, True), (4, 2, 50, False)]
    schema = "shard_id long, parent_id long, closing_seq long, parent_empty boolean"
    lineage = make_df(spark, edges, schema)
    capture = ReshardedCapture(spark, output, lambda: lineage)

    def run_capture(*rows):
        fetched = [
            (shard, seq, "h1", datetime_at(at), text) for shard, seq, at, text in rows
        ]
        make_df(spark, fetched, RESHARDED_RECORD_SCHEMA).write.mode("append").parquet(
            f"{folder}/fetched"
        )
        run = StreamRun(spark, f"{folder}/checkpoint")
        capture.start(
            run,
            spark.readStream.schema(RESHARDED_RECORD_SCHEMA).parquet(
                f"{folder}/fetched"
            ),
        )
        run.wait()
        return capture.released().select("payload", "generation", "position")

    first_batch = [
        (2, 1, 0, "d"),
        (7, 5, 0, "c"),
        (1, 10, 1, "a"),
        (1, 10, 1, "b"),
        (1, 10, 2, ""),
    ]
    assert_rows(run_capture(*first_batch, (8, 1, 0, "cycle")), [("a", 0, 1)])
    assert capture.held().count() == 3
    released_df = run_capture(
        (1, 20, 3, "b"), (7, 5, 3, "again"), (4, 1, 3, "orphan"), (2, 49, 3, "e")
    )
    assert_rows(
        released_df, [("a", 0, 1), ("b", 0, 2), ("c", 1, 3), ("d", 2, 4), ("e", 2, 5)]
    )
    assert_rows(capture.held().select("payload"), [("cycle",), ("orphan",)])


def test_salting_hot_host_does_not_change_join_results(spark, feed, output):
    rows = [make_sample_record(seq, 55, 1) for seq in range(40)] + [
        make_sample_record(40, 55, 1, source="h2")
    ]
    feed.deliver(
        *rows,
        make_sample_record(50, 65, 1, "host_mem"),
        make_sample_record(51, 60, 1, "host_mem", "h2"),
    )
    hot_hosts = find_hot_hosts(read_shard_backlog(spark, feed.path), per_minute=39)
    assert hot_hosts == ["h1"]
    feed.run(partial(start_pressure_pairs, hot_hosts=hot_hosts), output, end=True)
    pairs = read_batches(spark, output).select("cpu_seq", "mem_seq")
    assert_rows(pairs, [(seq, 50) for seq in range(40)] + [(40, 51)])


def test_session_times_out_without_another_record_from_its_source(spark, feed, output):
    feed.deliver(
        make_sample_record(1, 0, 1),
        make_sample_record(2, 600, 1),
        make_sample_record(3, 1250, 1, source="h2"),
    )
    feed.deliver(record(4, 1300, "broken")).run(start_reporting_sessions, output)
    timed_out_session = ("h1", epoch_millis_at(0), epoch_millis_at(600), 2, True)
    assert_rows(
        read_reporting_sessions(spark, output, stream_ended=False), [timed_out_session]
    )

    feed.deliver(
        make_sample_record(5, 1400, 1, source="h2"),
        make_sample_record(6, 1399, 1),
        record(7, 2000, "broken"),
    )
    feed.run(start_reporting_sessions, output, end=True)
    assert_rows(
        read_reporting_sessions(spark, output, stream_ended=True),
        [
            timed_out_session,
            ("h1", epoch_millis_at(1399), epoch_millis_at(1399), 1, True),
            ("h2", epoch_millis_at(1250), epoch_millis_at(1400), 2, False),
        ],
    )


def test_join_matches_across_minutes_and_restarts_and_evicts_old_state(
    spark, feed, output
):
    feed.deliver(make_sample_record(1, 55, 80), make_sample_record(2, 300, 99)).run(
        start_pressure_pairs, output
    )
    memory_readings = [(3, 65, 80), (4, 45, 79), (5, 66, 99)]
    feed.deliver(
        *(make_sample_record(*reading, "host_mem") for reading in memory_readings)
    )
    run = feed.run(start_pressure_pairs, output, end=True)
    assert_rows(
        read_batches(spark, output).select("cpu_seq", "mem_seq", "pressured"),
        [(1, 3, True), (1, 4, False), (2, None, False)],
    )
    assert count_state_rows(run) == 0


def test_deduplication_state_is_retained_until_slower_feed_catches_up(
    spark, folder, feed, output
):
    slow_feed = FakeShardedStream(spark, f"{folder}/slow")

    def start(run, records):
        streams = [records, read_shard_stream(spark, slow_feed.path)]
        start_sample_deduplication(run, streams, output, f"{folder}/quarantine")

    slow_feed.deliver(
        make_sample_record(1, 0, 1),
        make_sample_record(2, 0, None),
        make_sample_record(3, -901, 1, arrival=0),
    )
    feed.deliver(
        make_sample_record(1, 0, 1),
        make_sample_record(2, 5, 0.0),
        make_sample_record(3, 50_000, 1),
    ).run(start)
    slow_feed.deliver(
        make_sample_record(4, 5, "-0"),
        make_sample_record(5, 5, 2),
        make_sample_record(6, 50_000, "1.0"),
    )
    run = feed.deliver(make_sample_record(4, 50_000, 1)).run(start)

    assert_rows(
        read_batches(spark, output).select(F.col("timestamp") - START, "usage_average"),
        [(0, 1.0), (5, 0.0), (5, 2.0), (50_000, 1.0)],
    )
    assert count_state_rows(run) == 1
    rejected_df = read_batches(spark, f"{folder}/quarantine/rejected")
    assert_rows(rejected_df.select("seq", "reason"), [(2, "incomplete"), (3, "stale")])


def test_minute_cascade_writes_both_levels_with_weighted_mean(spark, folder, feed):
    values = [(0, 1), (1, 1), (2, 1), (55, 5), (59, 7), (30, 100)]
    feed.deliver(*(make_sample_record(at, at, value) for at, value in values))
    feed.run(
        windowed.start_minute_cascade,
        f"{folder}/windows",
        f"{folder}/minutes",
        end=True,
    )
    assert_rows(
        read_batches(spark, f"{folder}/windows"),
        [
            ("host_cpu", 1.0, 1.0, 1.0, epoch_millis_at(5)),
            ("host_cpu", 7.0, 5.0, 6.0, epoch_millis_at(60)),
        ],
    )
    minute_summary = ("host_cpu", epoch_millis_at(60), 2, 5, 7.0, 1.0, 3.0, 6.0)
    assert_rows(read_batches(spark, f"{folder}/minutes"), [minute_summary])


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_archive_writes_each_record_once_partitioned_by_arrival_time(
    spark, folder, feed, file_format
):
    sink_args = (f"{folder}/archive", f"{folder}/quarantine", file_format)
    feed.deliver(make_sample_record(1, -99_999, 1, arrival=3600), record(2, 0, ""))
    feed.run(start_archiving, *sink_args)
    feed.forget_last_commit("archive")
    feed.run(start_archiving, *sink_args)
    archived_df = flatten(
        read_dataset(spark, sink_args[0], ARCHIVED_SAMPLE_SCHEMA, file_format)
    )
    assert_rows(
        archived_df.select("source", "month", "day", "hour"), [("h1", "01", "01", "01")]
    )
    assert read_batches(spark, f"{folder}/quarantine/rejected").count() == 1
