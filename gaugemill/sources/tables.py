"""Readers for a data directory with one ``<table>.parquet`` file or subdirectory per table."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugemill.functions.epochs import epoch_seconds
from gaugemill.operators.partitions import (
    estimate_sample_tasks,
    split_scan_into_passes,
    scanned_bytes,
    count_scan_rows,
    repartition_small_scan,
)
from gaugemill.operators.samples import flatten
from gaugemill.schemas import (
    FEED_LINE_SCHEMA,
    INDEX_DOCUMENT_SCHEMA,
    STREAM_RECORD_SCHEMA,
)
from gaugemill.session import SAMPLE_ROWS_PER_TASK
from gaugemill.sources.feeds import read_shard_stream

# Tables with a fixed schema. The others, including the archive, infer theirs from the files.
_SCHEMAS = {
    "stream_records": STREAM_RECORD_SCHEMA,
    "feed_lines": FEED_LINE_SCHEMA,
    "index_documents": INDEX_DOCUMENT_SCHEMA,
}

# If the second is set, adaptive query execution (AQE) uses it instead of the first.
_SHUFFLE_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

# Prevents AQE from coalescing the extra shuffle partitions. The setting is deprecated, but lowering
# the advisory partition size instead would also make compaction write smaller files.
_MIN_COALESCED_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.minPartitionNum"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a data directory."""
    path = f"{data_dir}/{name}.parquet"
    if name == "metric_archive":
        return _read_in_small_splits(spark, path)
    reader = spark.read.schema(_SCHEMAS[name]) if name in _SCHEMAS else spark.read
    return reader.parquet(path)


def read_archived_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten the sample archive."""
    return flatten(read_table(spark, data_dir, "metric_archive"))


def read_samples_for_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`read_archived_samples`, for a job that shuffles about as many rows as it reads.

    Spark coalesces small shuffle partitions but never splits those of an aggregation or window, so
    with a fixed partition count, rows per task grow with the archive. A large archive is therefore
    read in a separate session with at least one shuffle partition per scan task. Unlike a
    repartition, this preserves map-side aggregation of duplicates. Row groups too large for one
    task are split across several, and for a highly compressed archive the partition count is based
    on row count rather than size in bytes.

    DataFrames derived from the result belong to that session too, as do their temporary views.
    """
    path = f"{data_dir}/metric_archive.parquet"
    samples = spark.read.parquet(path)
    if tasks_by_size := estimate_sample_tasks(samples):
        samples = (
            _session_with_tasks(spark, tasks_by_size)
            .read.schema(samples.schema)
            .parquet(path)
        )
    total_rows, max_task_rows = count_scan_rows(samples)
    tasks_by_rows = total_rows // SAMPLE_ROWS_PER_TASK
    if tasks_by_rows > (tasks_by_size or spark.sparkContext.defaultParallelism):
        samples = (
            _session_with_tasks(spark, tasks_by_rows)
            .read.schema(samples.schema)
            .parquet(path)
        )
        _, max_task_rows = count_scan_rows(samples)
    return reduce(
        DataFrame.unionByName,
        map(flatten, split_scan_into_passes(samples, max_task_rows)),
    )


def read_recording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded sharded stream for a batch job that parses its payloads."""
    return repartition_small_scan(read_table(spark, data_dir, "stream_records"))


def read_backlog_at(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    """Read the stream records that arrived before the ISO timestamp ``as_of``."""
    has_arrived = F.col("arrival_ts") < F.timestamp_seconds(F.lit(epoch_seconds(as_of)))
    return read_table(spark, data_dir, "stream_records").filter(has_arrived)


def read_recording_as_stream(
    spark: SparkSession, data_dir: str, max_batch_bytes: int = 64 * 1024**3
) -> DataFrame:
    """Stream the recording in place, for a job that does not depend on record order."""
    size_bytes = scanned_bytes(read_table(spark, data_dir, "stream_records"))
    # A streaming source path must be a glob to match a single file as well as a directory.
    pattern = f"{data_dir}/{{stream_records}}.parquet"
    return repartition_small_scan(
        read_shard_stream(spark, pattern, max_batch_bytes), size_bytes
    )


def read_index_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the search index documents for a job that parses or sends their bodies."""
    return repartition_small_scan(read_table(spark, data_dir, "index_documents"))


def _read_in_small_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read samples in input splits small enough for each task to aggregate or sort in memory.

    Splits are planned at execution time, using the settings of the session that created the scan.
    A separate session leaves the caller's settings, and therefore its other scans, unchanged.
    """
    samples = spark.read.parquet(path)
    num_tasks = estimate_sample_tasks(samples)
    if num_tasks is None:
        return samples
    scan_session = _session_with_tasks(spark, num_tasks)
    view = f"samples_{uuid.uuid4().hex}"
    scan_session.read.schema(samples.schema).parquet(path).createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def _session_with_tasks(spark: SparkSession, num_tasks: int) -> SparkSession:
    """Copy the config to a new session with at least ``num_tasks`` scan and shuffle partitions."""
    new_session = spark.newSession()
    settings = spark.conf.getAll | {"spark.sql.files.minPartitionNum": str(num_tasks)}
    for key in _SHUFFLE_PARTITION_SETTINGS:
        if num_partitions := spark.conf.get(key):
            settings[key] = str(max(int(num_partitions), num_tasks))
    settings[_MIN_COALESCED_PARTITIONS_SETTING] = str(
        max(int(settings.get(_MIN_COALESCED_PARTITIONS_SETTING, 1)), num_tasks)
    )
    for key, value in settings.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session
