"""Window summary plans: the main job for each feed and clock mode, plus its variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugemill.functions.epochs import HOUR
from gaugemill.jobs import recovery
from gaugemill.operators.documents import to_summary_documents, with_bulk_action
from gaugemill.operators.ingest import parse_flat_samples
from gaugemill.operators.samples import samples_from_events
from gaugemill.operators.windows import WINDOW_SECONDS, compute_window_summaries
from gaugemill.schemas import VALUE
from gaugemill.session import new_work_dir
from gaugemill.sinks.folders import read_batches, save
from gaugemill.sinks.run_report import report_run_metrics
from gaugemill.sinks.search_index import FolderIndex
from gaugemill.sources.tables import (
    read_backlog_at,
    read_table,
    read_recording,
    read_recording_as_stream,
)
from gaugemill.streaming import windowed
from gaugemill.streaming.intake import EventClock, read_late_records, start_intake
from gaugemill.streaming.live_tables import FieldSummaries, FirstSamples, LiveTable
from gaugemill.streaming.pacing import count_excluded_records
from gaugemill.streaming.replay import replay, replay_live
from gaugemill.streaming.run import StreamRun
from gaugemill.streaming.shards import ShardLedger
from gaugemill.streaming.summaries import (
    LINE_WINDOW_SECONDS,
    SummaryOptions,
    start_summaries,
    stop_when_idle,
    wall_clock_batch_bytes,
)


def shard_stream_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the sharded stream in five-second arrival-time windows and return the index."""
    recording = read_table(spark, data_dir, "stream_records")
    return _replay_into_index(recording, "seq", SummaryOptions())


def line_stream_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the file feed in ten-second arrival-time windows and return the index."""
    lines = read_table(spark, data_dir, "feed_lines")
    return _replay_into_index(lines, "arrival_ts", SummaryOptions(LINE_WINDOW_SECONDS))


def event_time_stream_to_index(
    spark: SparkSession, data_dir: str, allowed_delay: int = 0
) -> DataFrame:
    """Summarise the sharded stream by event time, excluding late records."""
    options = SummaryOptions(clock="event", allowed_delay=allowed_delay)
    return _replay_into_index(
        read_table(spark, data_dir, "stream_records"), "seq", options
    )


def wall_clock_stream_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stream by processing time, waiting for the last window to close."""
    work_dir = new_work_dir(spark, "wall-clock-summaries")
    return _replay_on_wall_clock(spark, data_dir, work_dir).summaries(spark)


def live_consumer_ledger(
    spark: SparkSession, data_dir: str, attach_at: str = "2021-11-01 23:05"
) -> DataFrame:
    """Attach the processing-time job to the running stream and return record counts per shard."""
    work_dir = new_work_dir(spark, "live-consumer")
    ledger = ShardLedger(spark, f"{work_dir}/checkpoint")
    ledger.attach_after(read_backlog_at(spark, data_dir, attach_at))
    _replay_on_wall_clock(spark, data_dir, work_dir)
    return ledger.accounts()


def late_records_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event-time summaries, then merge the late records into their windows."""
    work_dir = new_work_dir(spark, "late-replay")
    options = SummaryOptions(clock="event")
    index = _publish_summaries(
        read_table(spark, data_dir, "stream_records"), "seq", options, work_dir
    )
    checkpoint_path = f"{work_dir}/checkpoint"
    recovery.replay_late_records(
        spark, checkpoint_path, f"{work_dir}/quarantine", index, options
    )
    return recovery.get_replay_outcomes(index.summaries(spark), checkpoint_path)


def quarantine_redrive(
    spark: SparkSession, data_dir: str, time_unit: str = "by-size"
) -> DataFrame:
    """Populate the event-time job's quarantine, then redrive the samples that can be repaired."""
    work_dir = new_work_dir(spark, "redrive")
    quarantine_path = _populate_quarantine(spark, data_dir, EventClock(), work_dir)
    recovered_path = f"{work_dir}/recovered"
    recovery.redrive_quarantine(spark, quarantine_path, recovered_path, time_unit)
    reason = F.when(F.col("reason") == "unusable_time", "bad_time").otherwise("invalid")
    return recovery.get_redrive_outcomes(spark, quarantine_path, recovered_path).select(
        "seq",
        reason.alias("reason"),
        "recovered",
        "name",
        "timestamp",
        f"fields.{VALUE}",
    )


def stream_late_records(
    spark: SparkSession, data_dir: str, allowed_delay: int = 0
) -> DataFrame:
    """Quarantine the late records that event-time windows would drop, for audit and replay."""
    work_dir = new_work_dir(spark, "late-records")
    quarantine_path = _populate_quarantine(
        spark, data_dir, EventClock(allowed_delay=allowed_delay), work_dir
    )
    return read_late_records(spark, quarantine_path).drop("arrival_ts", "payload")


def stream_final_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise on-time samples by event time, writing each window once, when it closes."""
    work_dir = new_work_dir(spark, "final-summaries")
    last_run = replay(
        [read_table(spark, data_dir, "stream_records")],
        lambda run, records: windowed.start_final_summaries(
            run, records, f"{work_dir}/summaries"
        ),
        work_dir,
    )
    report_run_metrics(
        spark,
        work_dir,
        "left_out",
        count_excluded_records(spark, last_run.side_table()),
    )
    return read_batches(spark, f"{work_dir}/summaries")


def window_first_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first sample of each published five-second window."""
    return _stream_into_table(spark, data_dir, FirstSamples)


def window_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every numeric sample field in five-second windows."""
    return _stream_into_table(spark, data_dir, FieldSummaries)


def summary_bulk_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the main job, returning the bulk action and JSON body of each final document."""
    summaries = compute_window_summaries(
        parse_flat_samples(read_recording(spark, data_dir)), "arrival_ts"
    )
    return with_bulk_action(to_summary_documents(summaries, WINDOW_SECONDS))


def mapped_events_summary(
    spark: SparkSession, data_dir: str, window_seconds: int = HOUR
) -> DataFrame:
    """Map a generic event table to the metric sample schema and compute its window summaries."""
    events = read_table(spark, data_dir, "events")
    samples = samples_from_events(events, name="event_type", value="value", time="ts")
    return compute_window_summaries(samples, "event_time", window_seconds)


def _replay_into_index(
    recording: DataFrame, order: str, options: SummaryOptions
) -> DataFrame:
    spark = recording.sparkSession
    return _publish_summaries(
        recording, order, options, new_work_dir(spark, "summaries")
    ).summaries(spark)


def _publish_summaries(
    recording: DataFrame, order: str, options: SummaryOptions, folder: str
) -> FolderIndex:
    spark = recording.sparkSession
    index = FolderIndex(f"{folder}/index")
    last_run = replay(
        [recording],
        lambda run, records: start_summaries(
            run, records, index, f"{folder}/quarantine", options
        ),
        folder,
        order,
    )
    report_run_metrics(
        spark, folder, "records", ShardLedger(spark, last_run.checkpoint).totals()
    )
    return index


def _replay_on_wall_clock(
    spark: SparkSession, data_dir: str, folder: str
) -> FolderIndex:
    index = FolderIndex(f"{folder}/index")
    options = SummaryOptions(clock="wall")

    def run_job(run: StreamRun, records: DataFrame) -> None:
        start_summaries(run, records, index, f"{folder}/quarantine", options)
        stop_when_idle(run, options)

    recording = read_table(spark, data_dir, "stream_records")
    replay_live(recording, run_job, folder, wall_clock_batch_bytes(spark))
    return index


def _populate_quarantine(
    spark: SparkSession, data_dir: str, clock: EventClock, folder: str
) -> str:
    """Run only the ingestion stage of the event-time job, and return its quarantine path."""
    quarantine_path = f"{folder}/quarantine"
    replay(
        [read_table(spark, data_dir, "stream_records")],
        lambda run, records: start_intake(
            run, records, quarantine_path, event_clock=clock
        ),
        folder,
        order="seq",
    )
    return quarantine_path


def _stream_into_table(
    spark: SparkSession, data_dir: str, kind: type[LiveTable]
) -> DataFrame:
    work_dir = new_work_dir(spark, "live-table")
    table = kind(spark, f"{work_dir}/table")
    run = StreamRun(spark, f"{work_dir}/checkpoint")
    table.start(run, read_recording_as_stream(spark, data_dir))
    run.wait()
    return table.read()
