"""Plans for loading, converting, compacting and auditing the sample archive."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from gaugemill.functions.epochs import epoch_seconds
from gaugemill.operators.ingest import parse_flat_samples
from gaugemill.operators.samples import flatten
from gaugemill.reports.archive import (
    audit_delivery_quality,
    summarize_partitions,
    reconcile,
)
from gaugemill.schemas import ARCHIVED_SAMPLE_SCHEMA
from gaugemill.session import new_work_dir
from gaugemill.sinks.folders import read_dataset
from gaugemill.sources.archive import register_archive
from gaugemill.sources.tables import (
    read_archived_samples,
    read_table,
    read_recording,
    read_samples_for_shuffle,
)
from gaugemill.streaming.landing import start_archiving
from gaugemill.streaming.live_tables import MergedSamples
from gaugemill.streaming.replay import replay


def archive_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each collector's daily deliveries for missing and duplicate data."""
    return audit_delivery_quality(read_samples_for_shuffle(spark, data_dir))


def stream_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stream to a new nested archive and return its flattened rows."""
    work_dir = new_work_dir(spark, "landed-archive")
    archive_path = f"{work_dir}/archive"
    quarantine_path = f"{work_dir}/quarantine"
    replay(
        [read_table(spark, data_dir, "stream_records")],
        lambda run, records: start_archiving(
            run, records, archive_path, quarantine_path
        ),
        work_dir,
    )
    return flatten(read_dataset(spark, archive_path, ARCHIVED_SAMPLE_SCHEMA))


def archive_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream into a table loaded from the archive, deduplicating overlapping samples."""
    work_dir = new_work_dir(spark, "merged-samples")
    merged_table = MergedSamples(spark, f"{work_dir}/samples")
    merged_table.load(read_samples_for_shuffle(spark, data_dir))
    replay(
        [read_table(spark, data_dir, "stream_records")], merged_table.start, work_dir
    )
    return merged_table.read()


def stream_archive_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples that are missing from the stream or the archive, or whose values differ."""
    stream_samples = parse_flat_samples(
        read_recording(spark, data_dir), ["source", "cpu"]
    )
    return reconcile(read_samples_for_shuffle(spark, data_dir), stream_samples)
