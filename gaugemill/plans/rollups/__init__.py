"""Plans that build and maintain the hourly rollup."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from gaugemill.jobs.hourly_rollup import (
    IncrementalRollup,
    roll_up_daily,
    folder_label,
    publish_hourly_rollup,
    read_hourly_rollup,
)
from gaugemill.operators.hourly import compute_hourly_stats
from gaugemill.reports.estate import compute_hourly_percentiles
from gaugemill.schemas import HOUR_PARTITION_COLUMNS
from gaugemill.session import new_work_dir
from gaugemill.sinks.folders import compact_for_write, write_partitions
from gaugemill.sources.tables import read_archived_samples, read_table


def archive_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive's hourly rollup as JSON partitioned by hour, and read it back."""
    work_dir = new_work_dir(spark, "hourly-rollup")
    _publish_rollup(spark, data_dir, work_dir)
    return read_hourly_rollup(spark, f"{work_dir}/hourly")


def hourly_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the rollup over existing output, overwriting only the hourly partitions it covers."""
    work_dir = new_work_dir(spark, "hourly-republish")
    existing_stats = compact_for_write(
        read_table(spark, data_dir, "hourly_published"), HOUR_PARTITION_COLUMNS
    )
    write_partitions(
        existing_stats,
        f"{work_dir}/hourly",
        HOUR_PARTITION_COLUMNS,
        "json",
        append=True,
    )
    overwritten_partitions = _publish_rollup(spark, data_dir, work_dir)
    hourly_stats = read_hourly_rollup(spark, f"{work_dir}/hourly")
    return hourly_stats.withColumn("fresh", folder_label().isin(overwritten_partitions))


def hourly_local_zone(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Madrid"
) -> DataFrame:
    """Compute numeric statistics per local hour in the given time zone."""
    return compute_hourly_stats(read_archived_samples(spark, data_dir), zone)


def hourly_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly rollup incrementally by delivery day, updating hours with late samples."""
    rollup = IncrementalRollup(spark, new_work_dir(spark, "hourly-incremental"))
    rollup.catch_up(read_table(spark, data_dir, "metric_archive"))
    return rollup.read()


def published_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the published hourly statistics, then roll them up by day."""
    work_dir = new_work_dir(spark, "daily-rollup")
    published_stats = read_table(spark, data_dir, "hourly_published")
    return roll_up_daily(published_stats, f"{work_dir}/hours", f"{work_dir}/days")


def approx_hourly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail percentiles per metric and hour."""
    return compute_hourly_percentiles(read_archived_samples(spark, data_dir))


def _publish_rollup(spark: SparkSession, data_dir: str, folder: str) -> list[str]:
    view_name = f"metric_archive_{uuid.uuid4().hex}"
    read_table(spark, data_dir, "metric_archive").createTempView(view_name)
    try:
        return publish_hourly_rollup(
            spark, view_name, f"{folder}/hourly", f"{folder}/quarantine"
        )
    finally:
        spark.catalog.dropTempView(view_name)
