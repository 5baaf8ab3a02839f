"""Plans for reading, validating and monitoring the input streams."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from gaugemill.session import new_work_dir
from gaugemill.sinks.folders import read_batches
from gaugemill.sources.tables import read_backlog_at, read_table, read_recording
from gaugemill.streaming.live_tables import IngestCounters
from gaugemill.streaming.replay import replay
from gaugemill.streaming.resharding import ReshardedCapture
from gaugemill.streaming.shards import ShardLedger, start_capture


def shard_scan_from_latest(
    spark: SparkSession, data_dir: str, attach_at: str = "2021-11-01 23:05"
) -> DataFrame:
    """Start a consumer at the stream's latest offset and capture each later record exactly once."""
    work_dir = new_work_dir(spark, "capture")
    ShardLedger(spark, f"{work_dir}/checkpoint").attach_after(
        read_backlog_at(spark, data_dir, attach_at)
    )
    replay(
        [read_table(spark, data_dir, "stream_records")],
        lambda run, records: start_capture(run, records, f"{work_dir}/records"),
        work_dir,
        order="seq",
    )
    return read_batches(spark, f"{work_dir}/records").select(
        "seq", "shard", F.unix_millis("arrival_ts").alias("arrival_ms"), "payload"
    )


def stream_reshard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture records exactly once and in per-producer order across shard splits and merges."""
    work_dir = new_work_dir(spark, "resharded")
    read_lineage = partial(read_table, spark, data_dir, "shard_lineage")
    capture = ReshardedCapture(spark, f"{work_dir}/records", read_lineage)
    replay(
        [read_table(spark, data_dir, "reshard_records")],
        capture.start,
        work_dir,
        "fetched_ts",
    )
    return capture.released().unionByName(
        capture.held().drop("batch"), allowMissingColumns=True
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running record and byte counts per metric name."""
    work_dir = new_work_dir(spark, "ingest-counters")
    counters = IngestCounters(spark, f"{work_dir}/counters")
    replay([read_table(spark, data_dir, "stream_records")], counters.start, work_dir)
    return counters.read()
