"""Tests for the main streaming job. All malformed payloads are synthetic."""

import json
import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gaugemill.jobs import recovery
from gaugemill.sinks.change_log import ChangeLog
from gaugemill.sinks.folders import read_batches
from gaugemill.sinks.search_index import FolderIndex
from gaugemill.sources import feeds
from gaugemill.streaming.intake import read_late_records
from gaugemill.streaming.run import StreamRun
from gaugemill.streaming.shards import ShardLedger, start_capture
from gaugemill.streaming.summaries import (
    SummaryOptions,
    start_summaries,
    stop_when_idle,
)
from tests.building import (
    NAN,
    START,
    FakeShardedStream,
    make_df,
    datetime_at,
    epoch_millis_at,
    payload,
    record,
)
from tests.comparing import assert_rows


@pytest.fixture
def index(folder):
    return FolderIndex(f"{folder}/index")


@pytest.fixture
def quarantine(folder):
    return f"{folder}/quarantine"


@pytest.fixture
def ledger(spark, feed):
    return ShardLedger(spark, feed.checkpoint)


def test_shard_lagging_by_days_still_updates_its_windows(
    spark, feed, index, quarantine, ledger
):
    segment = [
        record(1, 0, payload(10)),
        record(2, 1, payload(20)),
        record(3, 900_000, payload(5)),
    ]
    feed.deliver(*segment, record(4, 2, "{")).run(start_summaries, index, quarantine)
    assert_rows(
        index.summaries(spark), [("host_cpu", 20.0, 10.0, 15.0, epoch_millis_at(5))]
    )

    feed.deliver(record(1, 4.999, payload(60), "slow"), segment[0])
    feed.run(start_summaries, index, quarantine)
    assert_rows(
        index.summaries(spark), [("host_cpu", 60.0, 10.0, 30.0, epoch_millis_at(5))]
    )
    rejected_df = read_batches(spark, f"{quarantine}/rejected").select(
        "seq", "reason", "payload"
    )
    assert_rows(rejected_df, [(4, "malformed", "{")])
    assert_rows(ledger.entries().select("shard", "position"), [("s0", 4), ("slow", 1)])
    assert ledger.totals() == {
        "n_read": 5,
        "n_skipped": 0,
        "n_rejected": 1,
        "n_late": 0,
    }


def test_arrival_time_mode_accepts_out_of_order_segments(
    spark, feed, index, quarantine
):
    feed.deliver(record(9, 4, payload(3))).deliver(record(1, 0, payload(1)))
    feed.run(start_summaries, index, quarantine, batch_per_segment=True)
    assert_rows(
        index.summaries(spark), [("host_cpu", 3.0, 1.0, 2.0, epoch_millis_at(5))]
    )


@pytest.mark.parametrize("batch_per_segment", [False, True])
def test_deduplicates_out_of_order_and_redelivered_segments(
    spark, folder, index, quarantine, batch_per_segment
):
    first, middle, last = ([record(seq, seq // 3, payload(seq))] for seq in (1, 5, 9))
    isolated_record = record(20, 60, payload(7))
    jobs = [(start_summaries, index, quarantine), (start_capture, f"{folder}/captured")]
    for i, job in enumerate(jobs):
        feed = FakeShardedStream(spark, f"{folder}/{i}")
        feed.deliver(isolated_record, *last, *first).deliver(
            isolated_record, *middle, *middle
        ).deliver(*middle)
        feed.run(*job, batch_per_segment=batch_per_segment)
        assert ShardLedger(spark, feed.checkpoint).totals()["n_read"] == 4
    assert_rows(
        index.summaries(spark), [("host_cpu", 9.0, 1.0, 5.0, epoch_millis_at(5))]
    )
    assert_rows(
        read_batches(spark, f"{folder}/captured").select("seq"),
        [(1,), (5,), (9,), (20,)],
    )


def test_event_time_mode_fails_on_out_of_order_seq_without_side_effects(
    spark, feed, index, quarantine, ledger
):
    feed.deliver(record(9, 0, payload())).deliver(
        record(9, 0, payload()), record(1, 0, payload())
    )
    options = SummaryOptions(clock="event")
    with pytest.raises(StreamingQueryException, match="Seq 1 of shard s0 came after"):
        feed.run(start_summaries, index, quarantine, options, batch_per_segment=True)
    assert index.summaries(spark).isEmpty()
    assert ledger.totals()["n_read"] == 1


def test_replay_merges_late_records_once_and_leaves_other_windows_unchanged(
    spark, feed, index, quarantine, monkeypatch
):
    def deliver_and_run(*readings):
        feed.deliver(
            *(
                record(seq, 99, payload(seq, at=offset), shard)
                for seq, offset, shard in readings
            )
        )
        feed.run(start_summaries, index, quarantine, SummaryOptions(clock="event"))

    def replay():
        recovery.replay_late_records(spark, feed.checkpoint, quarantine, index)

    deliver_and_run(
        *(
            (seq, offset, "s0")
            for seq, offset in enumerate([0, 1, 5, 20, 21, 2, 6, 11], start=1)
        )
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ChangeLog, "append", lambda *_: 1 / 0)
        replay()
    replay()
    replay()
    deliver_and_run((10, 12, "s0"), (11, 3, "s1"))
    replay()

    outcomes_df = recovery.get_replay_outcomes(index.summaries(spark), feed.checkpoint)
    assert_rows(
        outcomes_df.select("timestamp", "avgCPU", "n", "n_late", "action"),
        [
            (epoch_millis_at(5), 5.0, 4, 1, "corrected"),
            (epoch_millis_at(10), 5.0, 2, 1, "added"),
            (epoch_millis_at(15), 9.0, 2, 2, "added"),
            (epoch_millis_at(25), 4.5, 2, 0, "kept"),
        ],
    )
    assert (
        spark.read.json(index.path)
        .filter(f"body LIKE '%{epoch_millis_at(25)}%'")
        .count()
        == 1
    )


def test_redrive_recovers_repairable_records_once(
    spark, folder, feed, index, quarantine
):
    def make_json(timestamp, **overrides):
        defaults = {"timestamp": timestamp, "fields": {"x": "NaN"}, "tags": {"a": 7}}
        return json.dumps(defaults | overrides)

    recoverable = [
        make_json(epoch_millis_at(60) + 999),
        make_json(START, Name=[{}]),
        make_json(epoch_millis_at(1), extra=1),
    ]
    unrecoverable = [
        make_json(epoch_millis_at(61)),
        make_json(float(START), extra=1),
        make_json(START, name=1, extra=1),
        "[]",
    ]
    unrecoverable += [make_json(START, extra=1) + "x", make_json(None), make_json(-1)]
    feed.deliver(
        *(record(seq, 0, text) for seq, text in enumerate(recoverable + unrecoverable))
    )
    feed.run(start_summaries, index, quarantine, SummaryOptions(clock="event"))
    for _ in range(2):
        recovery.redrive_quarantine(spark, quarantine, f"{folder}/recovered")

    outcomes_df = recovery.get_redrive_outcomes(
        spark, quarantine, f"{folder}/recovered"
    )
    recovered_df = outcomes_df.filter("recovered").select(
        "seq", "timestamp", "fields.x", "tags.a"
    )
    assert_rows(
        recovered_df,
        [(seq, START + offset, NAN, "7") for seq, offset in enumerate([60, 0, 1])],
    )
    assert_rows(
        outcomes_df.filter("NOT recovered").select("payload"),
        [(text,) for text in unrecoverable],
    )


def test_checkpoint_cannot_be_resumed_with_different_window_size(
    feed, index, quarantine
):
    feed.run(start_summaries, index, quarantine)
    with pytest.raises(ValueError, match="use a new checkpoint"):
        feed.run(start_summaries, index, quarantine, SummaryOptions(window_seconds=10))


def test_output_is_exactly_once_despite_crashes_before_and_after_publish(
    spark, feed, index, quarantine, ledger
):
    feed.deliver(
        record(1, 0, payload(1)), record(2, 0, payload(3)), record(3, 7, payload(9))
    )
    failing_index = FolderIndex(
        index.path, client=lambda request, attempt: [503] * len(request)
    )
    with pytest.raises(StreamingQueryException, match="status 503"):
        feed.run(start_summaries, failing_index, quarantine)

    feed.run(start_summaries, index, quarantine)
    feed.forget_last_commit("intake")
    run = feed.run(start_summaries, index, quarantine)

    assert_rows(
        index.summaries(spark), [("host_cpu", 3.0, 1.0, 2.0, epoch_millis_at(5))]
    )
    assert ledger.totals()["n_read"] == 3
    [batch_dir] = Path(index.path).glob("batch=*")
    assert batch_dir.name == f"batch={run.queries[0].id}-0"


def test_strict_mode_fails_batch_without_side_effects(spark, feed, index, quarantine):
    feed.deliver(
        record(1, 0, payload()), record(2, 0, payload()), record(3, 0, '{"x":1}')
    )
    with pytest.raises(StreamingQueryException, match="shard=s0 seq=3: unknown_key"):
        feed.run(start_summaries, index, quarantine, SummaryOptions(strict=True))
    assert index.summaries(spark).isEmpty()


@pytest.mark.parametrize(
    ("allowed_delay", "batch_per_segment", "late", "first_window"),
    [
        (0, False, [(5, 5), (7, 12)], (8.0, 1.0, 4.0)),
        (0, True, [(5, 5), (7, 12)], (8.0, 1.0, 4.0)),
        (7, False, [(7, 12)], (8.0, 1.0, 4.25)),
    ],
)
def test_lateness_uses_per_shard_watermark_regardless_of_batching(
    spark,
    feed,
    index,
    quarantine,
    ledger,
    allowed_delay,
    batch_per_segment,
    late,
    first_window,
):
    def make_event(seq, offset, shard="s0"):
        return record(seq, 20, payload(seq, at=offset), shard)

    feed.deliver(
        make_event(1, 0), make_event(2, 81), make_event(3, 4), make_event(4, 5)
    )
    feed.deliver(
        make_event(5, 2), make_event(6, 12), make_event(7, 3), make_event(8, 1, "other")
    )
    options = SummaryOptions(clock="event", allowed_delay=allowed_delay)
    feed.run(
        start_summaries, index, quarantine, options, batch_per_segment=batch_per_segment
    )

    assert_rows(
        index.summaries(spark), [("host_cpu", *first_window, epoch_millis_at(5))]
    )
    late_rows = read_late_records(spark, quarantine).sort("seq").collect()
    assert [(row.seq, row.shard_clock - START) for row in late_rows] == late
    assert late_rows[-1].payload == payload(7, at=3)
    assert ledger.totals() == {
        "n_read": 8,
        "n_skipped": 0,
        "n_rejected": 1,
        "n_late": len(late),
    }


def test_wall_clock_mode_publishes_closed_window_without_new_input(
    spark, feed, index, quarantine, ledger
):
    feed.deliver(record(1, 0, payload(99)))
    ledger.attach_after(feeds.read_shard_backlog(spark, feed.path))
    payloads = [
        payload(1),
        payload(3),
        payload(5, "lone"),
        "",
        payload(7, None),
        payload(7, None),
    ]
    feed.deliver(
        *(record(seq, 1000 * seq, text) for seq, text in enumerate(payloads, start=2))
    )

    start_time = time.time()
    options = SummaryOptions(clock="wall", window_seconds=2)
    run = StreamRun(spark, feed.checkpoint, trigger_seconds=0.2)
    start_summaries(
        run, feeds.read_shard_stream(spark, feed.path), index, quarantine, options
    )
    stop_when_idle(run, options)

    summaries_df = index.summaries(spark).drop("timestamp")
    assert_rows(summaries_df, [("host_cpu", 3.0, 1.0, 2.0), (None, 7.0, 7.0, 7.0)])
    writes = spark.read.json(index.path).collect()
    assert len(writes) == 2
    for write in writes:
        window_end = json.loads(write.body)["timestamp"]
        assert window_end % 2000 == 0
        assert start_time * 1000 < window_end <= write.stored_us / 1000
    assert_rows(
        read_batches(spark, f"{quarantine}/rejected").select("reason"), [("empty",)]
    )
    assert_rows(ledger.accounts(), [("s0", 1, 7, 1, 6, 1)])


def test_input_files_are_windowed_by_arrival_time(spark, folder, index, quarantine):
    input_dir = Path(folder, "inbox")
    input_dir.mkdir()

    def write_file_and_run(name, arrival_offset, text):
        (input_dir / name).write_bytes(text.encode())
        os.utime(input_dir / name, (START + arrival_offset, START + arrival_offset))
        run = StreamRun(spark, f"{folder}/checkpoint")
        lines = feeds.read_line_feed(spark, str(input_dir))
        start_summaries(
            run, lines, index, quarantine, SummaryOptions(window_seconds=10)
        )
        run.wait()

    write_file_and_run("a", 9, f"{payload(1)}\r\n\nnot json\n")
    write_file_and_run("eight days on", 8 * 86_400, payload(0))
    write_file_and_run("b", 1, payload(5))
    assert_rows(
        index.summaries(spark), [("host_cpu", 5.0, 1.0, 3.0, epoch_millis_at(10))]
    )
    rejected_df = read_batches(spark, f"{quarantine}/rejected").select(
        "line_no", "reason"
    )
    assert_rows(rejected_df, [(2, "empty"), (3, "malformed")])


def test_latest_starting_position_is_resolved_only_once(spark, folder, feed, ledger):
    def attach_and_run():
        ledger.attach_after(feeds.read_shard_backlog(spark, feed.path))
        feed.run(start_capture, f"{folder}/captured")

    feed.deliver(record(10, 0, "old"), record(20, 0, "old"))
    attach_and_run()
    feed.deliver(record(30, -5, ""), record(1, 0, "new shard", "s1"))
    attach_and_run()
    feed.deliver(record(30, -5, ""), record(40, 9, "after a stop"))
    attach_and_run()
    captured_df = read_batches(spark, f"{folder}/captured").select("seq", "payload")
    assert_rows(captured_df, [(30, ""), (1, "new shard"), (40, "after a stop")])


def test_converts_kafka_messages_to_records(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = make_df(
        spark, [(b"c1", "é".encode(), "metrics", 3, 17, datetime_at(0))], schema
    )
    records_df = feeds.records_from_kafka(messages_df)
    assert_rows(
        records_df, [(17, "metrics-3", "c1", datetime_at(0).replace(tzinfo=None), "é")]
    )
