"""Streaming aggregations, tables and alerts, run by replaying the recorded feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugemill.functions.epochs import epoch_seconds
from gaugemill.models.baselines import fit_baselines
from gaugemill.operators.partitions import scanned_bytes
from gaugemill.session import new_work_dir
from gaugemill.sinks.folders import read_batches, save
from gaugemill.sources.tables import read_table, read_samples_for_shuffle
from gaugemill.streaming import windowed
from gaugemill.streaming.alerts import ThresholdAlerts
from gaugemill.streaming.anomalies import start_anomaly_flags
from gaugemill.streaming.landing import (
    get_deduplication_settings,
    start_sample_deduplication,
)
from gaugemill.streaming.live_tables import LatestValues, LiveHourlyFigures, TeamUsage
from gaugemill.streaming.pressure import find_hot_hosts, start_pressure_pairs
from gaugemill.streaming.replay import replay, replay_to_dataset
from gaugemill.streaming.run import StreamRun
from gaugemill.streaming.sessions import (
    read_reporting_sessions,
    start_reporting_sessions,
)


def stream_union_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the sharded stream and the file feed into a table of deduplicated samples."""
    work_dir = new_work_dir(spark, "distinct-samples")
    output_path = f"{work_dir}/samples"
    quarantine_path = f"{work_dir}/quarantine"
    recordings = [
        _read_stream_records(spark, data_dir),
        read_table(spark, data_dir, "feed_lines"),
    ]
    replay(
        recordings,
        lambda run, *feeds: start_sample_deduplication(
            run, feeds, output_path, quarantine_path
        ),
        work_dir,
        settings=get_deduplication_settings(spark, sum(map(scanned_bytes, recordings))),
    )
    return read_batches(spark, output_path)


def stream_sliding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate per cluster and metric over five-minute event-time windows sliding every minute."""
    output_path = replay_to_dataset(
        _read_stream_records(spark, data_dir), windowed.start_sliding_figures
    )
    return read_batches(spark, output_path)


def stream_minute_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five-second and one-minute summaries in one job, and return the one-minute output."""
    work_dir = new_work_dir(spark, "minute-cascade")
    windows_path = f"{work_dir}/windows"
    minutes_path = f"{work_dir}/minutes"
    replay(
        [_read_stream_records(spark, data_dir)],
        lambda run, records: windowed.start_minute_cascade(
            run, records, windows_path, minutes_path
        ),
        work_dir,
    )
    return read_batches(spark, minutes_path)


def stream_approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct value count per metric, tag and ten-minute window."""
    output_path = replay_to_dataset(
        _read_stream_records(spark, data_dir), windowed.start_tag_cardinality
    )
    return read_batches(spark, output_path)


def stream_cpu_mem_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each host's CPU samples to its memory samples by event time."""
    recording = _read_stream_records(spark, data_dir)
    start_query = partial(start_pressure_pairs, hot_hosts=find_hot_hosts(recording))
    output_path = replay_to_dataset(recording, start_query)
    return read_batches(spark, output_path)


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize samples to show when each host or guest started and stopped reporting."""
    output_path = replay_to_dataset(
        _read_stream_records(spark, data_dir), start_reporting_sessions
    )
    return read_reporting_sessions(spark, output_path, stream_ended=True)


def stream_baseline_anomalies(
    spark: SparkSession, data_dir: str, learn_before: str = "2021-11-01 23:00"
) -> DataFrame:
    """Fit a baseline per series on the archive, then flag anomalous samples in the stream."""
    fitted_baselines = fit_baselines(
        read_samples_for_shuffle(spark, data_dir), epoch_seconds(learn_before)
    )
    baselines = save(fitted_baselines, new_work_dir(spark, "baselines"))

    def start_query(run: StreamRun, records: DataFrame, output_path: str) -> None:
        start_anomaly_flags(run, records, baselines, output_path)

    output_path = replay_to_dataset(_read_stream_records(spark, data_dir), start_query)
    return read_batches(spark, output_path)


def stream_hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the hourly rollup from the stream, updating earlier hours as late samples arrive."""
    work_dir = new_work_dir(spark, "live-hourly")
    hourly_stats = LiveHourlyFigures(spark, f"{work_dir}/hourly")
    replay([_read_stream_records(spark, data_dir)], hourly_stats.start, work_dir)
    return hourly_stats.read()


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each series."""
    work_dir = new_work_dir(spark, "latest-values")
    latest_values = LatestValues(spark, f"{work_dir}/values")
    replay([_read_stream_records(spark, data_dir)], latest_values.start, work_dir)
    return latest_values.read()


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and clear alerts on sustained high CPU or memory usage, without flapping."""
    work_dir = new_work_dir(spark, "alerts")
    alerts = ThresholdAlerts(spark, f"{work_dir}/alerts")
    replay([_read_stream_records(spark, data_dir)], alerts.start, work_dir, order="seq")
    return alerts.read()


def stream_team_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage per owning team and minute from streamed samples and the inventory."""
    work_dir = new_work_dir(spark, "team-usage")
    read_inventory = partial(read_table, spark, data_dir, "host_inventory")
    usage = TeamUsage(spark, f"{work_dir}/usage", read_inventory)
    replay([_read_stream_records(spark, data_dir)], usage.start, work_dir)
    return usage.read()


def _read_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_records")
