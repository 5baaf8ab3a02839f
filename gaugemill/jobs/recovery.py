"""Recover late records and repairable payloads quarantined by the event-time job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugemill import files
from gaugemill.functions.payloads import drop_unknown_members
from gaugemill.operators.columns import join_null_safe, with_column_once
from gaugemill.operators.ingest import (
    parse_flat_samples,
    has_valid_timestamp,
    to_epoch_seconds,
    parse_typed_samples,
)
from gaugemill.operators.windows import MIN_SAMPLES, compute_window_partials
from gaugemill.session import cached
from gaugemill.sinks.folders import read_dataset, write_batch_if_nonempty
from gaugemill.sinks.search_index import SearchIndex
from gaugemill.streaming.run import StreamRun
from gaugemill.streaming.summaries import SummaryOptions
from gaugemill.streaming.tallies import WindowTallies

_POSITION_COLUMNS = ["shard", "seq"]
_RECORD_SCHEMA = "shard string, seq long, partition_key string, arrival_ts timestamp"
_REJECTED_SCHEMA = f"{_RECORD_SCHEMA}, payload string, reason string"
_RECOVERED_SCHEMA = f"{_RECORD_SCHEMA}, name string, timestamp long, fields map<string,double>, tags map<string,string>"


def replay_late_records(
    spark: SparkSession,
    checkpoint: str,
    quarantine: str,
    index: SearchIndex,
    options: SummaryOptions = SummaryOptions(clock="event"),
) -> None:
    """Merge late records from the job at ``checkpoint`` into their windows, regardless of age.

    Only affected windows are republished. Each late batch is processed once. Progress is committed
    last, together with the partial aggregates, so an interrupted replay is safe to rerun.
    Stop the streaming job first, or both may publish the same window concurrently.
    """
    StreamRun(spark, checkpoint).pin(
        clock="event", window_seconds=options.window_seconds
    )
    aggregates = WindowTallies(spark, checkpoint)
    batches = _list_batches_after(
        spark, f"{quarantine}/late", aggregates.late.last_batch()
    )
    if not batches:
        return
    late_records = spark.read.parquet(
        *(f"{quarantine}/late/batch={batch}" for batch in batches)
    )
    samples = parse_flat_samples(
        late_records.select(F.timestamp_seconds("timestamp").alias("time"), "payload")
    )
    late_partials = compute_window_partials(samples, "time", options.window_seconds)
    with cached(late_partials.withColumn("n_late", F.col("n"))) as updates:
        index.publish(
            options.documents(aggregates.plus(updates)), f"late-{batches[-1]}"
        )
        aggregates.late.append(updates, batches[-1])


def get_replay_outcomes(
    summaries: DataFrame, checkpoint: str, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Return published summaries with their counts and replay action: kept, corrected or added."""
    counts = WindowTallies(summaries.sparkSession, checkpoint).read()
    action = (
        F.when(F.col("n_late") == 0, "kept")
        .when(F.col("n") - F.col("n_late") >= min_samples, "corrected")
        .otherwise("added")
    )
    with_counts = join_null_safe(summaries, counts, ["name", "timestamp"])
    return with_counts.select(*summaries.columns, "n", "n_late", action.alias("action"))


def redrive_quarantine(
    spark: SparkSession, quarantine: str, output: str, time_unit: str = "by-size"
) -> None:
    """Repair rejected records and append the resulting valid samples to ``output``.

    The repair drops unknown payload members and parses the timestamp in ``time_unit``. The
    quarantine is not modified, and records already in ``output`` are skipped.
    """
    pending = _read_rejected(spark, quarantine).join(
        read_recovered(spark, output), _POSITION_COLUMNS, "anti"
    )
    repaired = with_column_once(
        pending, "payload", drop_unknown_members(F.col("payload"))
    )
    recovered = (
        parse_typed_samples(repaired)
        .withColumn("timestamp", to_epoch_seconds(F.col("timestamp"), time_unit))
        .filter(has_valid_timestamp())
        .drop("payload", "reason")
    )
    write_batch_if_nonempty(
        recovered, output, f"redrive-{len(_list_batches_after(spark, output))}"
    )


def read_recovered(spark: SparkSession, output: str) -> DataFrame:
    """Read the recovered samples with their fields, tags and source stream positions."""
    return read_dataset(spark, output, _RECOVERED_SCHEMA)


def get_redrive_outcomes(
    spark: SparkSession, quarantine: str, output: str
) -> DataFrame:
    """Return every rejected record with a ``recovered`` flag and its recovered sample, if any."""
    samples = read_recovered(spark, output).drop("partition_key", "arrival_ts")
    outcomes = _read_rejected(spark, quarantine).join(
        samples, _POSITION_COLUMNS, "left"
    )
    return outcomes.withColumn("recovered", F.col("timestamp").isNotNull())


def _read_rejected(spark: SparkSession, quarantine: str) -> DataFrame:
    return read_dataset(spark, f"{quarantine}/rejected", _REJECTED_SCHEMA)


def _list_batches_after(
    spark: SparkSession, path: str, last_batch: str | None = None
) -> list[str]:
    """List a single-writer dataset's batches after ``last_batch``, sorted by numeric suffix."""

    def parse_batch_id(batch: str) -> int:
        return int(batch.rpartition("-")[2])

    name_parts = (name.partition("batch=") for name in files.list_folder(spark, path))
    batches = sorted(
        (batch for prefix, _, batch in name_parts if not prefix), key=parse_batch_id
    )
    return [
        batch
        for batch in batches
        if last_batch is None or parse_batch_id(batch) > parse_batch_id(last_batch)
    ]
