"""Write streaming samples to datasets for batch processing."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugemill.functions.epochs import folder_parts
from gaugemill.functions.figures import is_finite
from gaugemill.operators.ingest import (
    parse_and_validate_samples,
    parse_flat_samples,
    is_timely,
    rejection_reason,
)
from gaugemill.operators.samples import has_series_key, nest
from gaugemill.schemas import HOUR_PARTITION_COLUMNS, SERIES_KEYS, TAGS, VALUE
from gaugemill.sinks.folders import write_batch
from gaugemill.streaming.intake import start_quarantine
from gaugemill.streaming.pacing import PacedFeed
from gaugemill.streaming.run import StreamRun

# Samples in the state store take ten times their on-disk size, so this is 500 MB of heap per core.
_HEAP_STATE_BYTES_PER_CORE = 50_000_000
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


def start_archiving(
    run: StreamRun,
    records: DataFrame,
    path: str,
    quarantine: str,
    file_format: str = "parquet",
) -> None:
    """Append valid samples to the nested archive, partitioned by arrival hour.

    Spark's file sink records each batch's files in a metadata log, so Spark readers of ``path``
    see only committed batches.
    """
    samples = parse_flat_samples(records, TAGS).withColumns(
        folder_parts(F.unix_seconds("arrival_ts"))
    )
    run.append("archive", nest(samples), path, HOUR_PARTITION_COLUMNS, file_format)
    start_quarantine(run, records, quarantine)


def start_sample_deduplication(
    run: StreamRun, feeds: Sequence[DataFrame], path: str, quarantine: str
) -> None:
    """Union the feeds and write their deduplicated samples to one table.

    A sample is written in the first batch that contains it. It stays in state until the slowest
    feed has advanced far enough that a duplicate would be rejected as stale. An idle feed
    therefore holds back the watermark and delays state eviction.
    """
    paced_feeds = [
        PacedFeed(
            run,
            feed,
            on_sample_time=True,
            name=f"feed-{index}",
            prepare=_validate_records,
        )
        for index, feed in enumerate(feeds)
    ]

    def select_valid_samples(feed: PacedFeed) -> DataFrame:
        samples = feed.records.filter(F.isnull("reason"))
        timestamped = samples.select(
            *SERIES_KEYS, VALUE, F.timestamp_seconds("timestamp").alias("event_time")
        )
        return feed.watermarked(timestamped, "event_time")

    # Aggregate instead of using dropDuplicates, which would shuffle all duplicates of a sample to
    # one task. Batch timestamps are unique, so a sample is new if it appeared in only one batch.
    new_samples = (
        reduce(DataFrame.unionByName, map(select_valid_samples, paced_feeds))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*SERIES_KEYS, VALUE, "event_time")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select(*SERIES_KEYS, F.unix_seconds("event_time").alias("timestamp"), VALUE)
    )

    def append_batch(batch_df: DataFrame, batch_id: str) -> None:
        write_batch(batch_df, path, batch_id)

    run.for_each_batch("distinct-samples", new_samples, append_batch, mode="update")
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    records = reduce(
        union_by_name,
        (feed.records.select("reason", "record.*") for feed in paced_feeds),
    )
    rejects = records.filter(F.isnotnull("reason")).select(
        *records.columns[1:], "reason"
    )
    run.append("quarantine", rejects, f"{quarantine}/rejected")


def get_deduplication_settings(
    spark: SparkSession, stored_bytes: int
) -> dict[str, str]:
    """Return the state store settings for deduplicating ``stored_bytes`` bytes of records.

    RocksDB's on-disk state is slower, so it is used only if the state would exceed executor heap.
    """
    capacity_bytes = spark.sparkContext.defaultParallelism * _HEAP_STATE_BYTES_PER_CORE
    return dict(_ROCKSDB_STATE_SETTINGS) if stored_bytes > capacity_bytes else {}


def _validate_records(records: DataFrame) -> DataFrame:
    """Parse samples, adding the rejection ``reason`` and original ``record`` to invalid ones."""
    is_complete = (
        has_series_key() & is_finite(F.col(VALUE)) & F.col("timestamp").isNotNull()
    )
    rejected_record = F.when(F.isnotnull("reason"), F.struct(*records.columns))
    return (
        parse_and_validate_samples(records, ["source", "cpu"])
        .withColumn(
            "reason",
            rejection_reason({"incomplete": is_complete, "stale": is_timely()}),
        )
        .select(
            *SERIES_KEYS, VALUE, "timestamp", "reason", rejected_record.alias("record")
        )
    )
