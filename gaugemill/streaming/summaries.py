"""The main job: summarise a live feed per metric and window, and publish to a search index.

Windows use one of three clocks:

* ``arrival``: ingestion time. It is stored with the record, so replays are deterministic.
* ``event``: event time, from the sample's timestamp. Records whose window has closed are quarantined.
* ``wall``: processing time, when this job reads the record.

With the first two, a window's document is published as soon as it has enough samples and is
upserted as more arrive. Partial aggregates are stored in a table rather than Spark's state store,
so no watermark is needed to bound memory, and a shard can lag indefinitely without data loss.

With processing time, each batch is pre-aggregated and forwarded to a second query, which timestamps
it and publishes each window once, when it closes. A batch gets a single timestamp, so it should take
less than one window to process; :func:`wall_clock_batch_bytes` gives a size limit for the source.
"""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugemill.functions.epochs import epoch_seconds
from gaugemill.functions.figures import merge_stats_aggs, stats_aggs
from gaugemill.operators.documents import to_summary_documents
from gaugemill.operators.ingest import TIME_UNITS
from gaugemill.operators.windows import (
    MIN_SAMPLES,
    WINDOW_SECONDS,
    finalize_summaries,
    tumbling_window,
    window_end_ms,
    compute_window_partials,
)
from gaugemill.schemas import INDEX_NAME, VALUE
from gaugemill.session import cached
from gaugemill.sinks.search_index import SearchIndex
from gaugemill.streaming.intake import EventClock, start_intake
from gaugemill.streaming.relay import Relay
from gaugemill.streaming.run import StreamRun
from gaugemill.streaming.tallies import TALLY_SCHEMA, WindowTallies

CLOCKS = ("arrival", "event", "wall")

# The file feed is summarised in longer windows than the sharded stream.
LINE_WINDOW_SECONDS = 10

# About half of the compressed input that one core parses in a second.
_BYTES_PER_CORE_SECOND = 512 * 1024


@dataclass(frozen=True)
class SummaryOptions:
    """Configuration for the main job.

    Attributes:
        window_seconds: The window duration.
        min_samples: The minimum number of samples required to publish a window.
        clock: One of ``CLOCKS``.
        allowed_delay: In event-time mode, the allowed lateness in seconds after a window ends.
        strict: Whether an invalid record fails the job instead of being quarantined.
        time_unit: In event-time mode, the unit of the sample timestamps, one of ``TIME_UNITS``.
        index_name: The target index for the documents.
    """

    window_seconds: int = WINDOW_SECONDS
    min_samples: int = MIN_SAMPLES
    clock: str = "arrival"
    allowed_delay: int = 0
    strict: bool = False
    time_unit: str = "seconds"
    index_name: str = INDEX_NAME

    def __post_init__(self) -> None:
        if self.clock not in CLOCKS:
            raise ValueError(
                f"The clock must be one of {', '.join(CLOCKS)}, not {self.clock}"
            )
        if self.window_seconds < 1 or self.allowed_delay < 0:
            raise ValueError(
                "A window lasts at least a second, and a delay cannot be negative"
            )
        if self.time_unit not in TIME_UNITS:
            raise ValueError(f"The time unit must be one of {', '.join(TIME_UNITS)}")

    def documents(self, partials: DataFrame) -> DataFrame:
        """Build index documents from the partial aggregates of windows with enough samples."""
        summaries = finalize_summaries(partials, self.min_samples)
        return to_summary_documents(summaries, self.window_seconds, self.index_name)


def start_summaries(
    run: StreamRun,
    records: DataFrame,
    index: SearchIndex,
    quarantine: str,
    options: SummaryOptions = SummaryOptions(),
) -> None:
    """Start the main job on the sharded stream or on the file feed.

    Records excluded from the summaries are written to the ``quarantine`` path.
    """
    if options.clock == "wall" and run.trigger_seconds is None:
        raise ValueError("The wall clock needs a run with a trigger interval")
    run.pin(clock=options.clock, window_seconds=options.window_seconds)
    start_job = (
        _start_on_wall_clock if options.clock == "wall" else _start_on_stored_clock
    )
    start_job(run, records, index, quarantine, options)


def wall_clock_batch_bytes(
    spark: SparkSession, window_seconds: int = WINDOW_SECONDS
) -> int:
    """Return a batch size limit, in bytes, that keeps processing time well within one window."""
    return (
        spark.sparkContext.defaultParallelism * window_seconds * _BYTES_PER_CORE_SECOND
    )


def stop_when_idle(
    run: StreamRun, options: SummaryOptions, poll_seconds: float = 0.1
) -> None:
    """Stop a processing-time run once its input is idle and its last window is published."""
    intake_query, window_query = run.queries
    try:
        intake_query.processAllAvailable()
        # The batch after the one in progress is guaranteed to see all forwarded aggregates.
        min_batch_id = (
            window_query.lastProgress.batchId if window_query.lastProgress else -1
        ) + 2
        while window_query.isActive and not _has_published_all_windows(
            window_query, min_batch_id, options.window_seconds
        ):
            time.sleep(poll_seconds)
        run.check()
    finally:
        run.stop()


def _start_on_stored_clock(
    run: StreamRun,
    records: DataFrame,
    index: SearchIndex,
    quarantine: str,
    options: SummaryOptions,
) -> None:
    """Publish the windows updated by each batch, then store the batch's partial aggregates."""
    use_event_time = options.clock == "event"
    time_column = (
        F.timestamp_seconds("timestamp") if use_event_time else F.col("arrival_ts")
    )
    partials_store = WindowTallies(run.spark, run.checkpoint)

    def summarise_batch(samples: DataFrame, batch_id: str) -> None:
        if partials_store.on_time.last_batch() == batch_id:
            return
        batch_partials = compute_window_partials(
            samples, time_column, options.window_seconds
        )
        with cached(
            batch_partials.withColumn("n_late", F.lit(0).cast("long"))
        ) as new_partials:
            index.publish(
                options.documents(partials_store.plus(new_partials)), batch_id
            )
            partials_store.on_time.append(new_partials, batch_id)

    event_clock = EventClock(
        options.window_seconds, options.allowed_delay, options.time_unit
    )
    event_clock = event_clock if use_event_time else None
    start_intake(run, records, quarantine, summarise_batch, options.strict, event_clock)


def _start_on_wall_clock(
    run: StreamRun,
    records: DataFrame,
    index: SearchIndex,
    quarantine: str,
    options: SummaryOptions,
) -> None:
    """Publish each processing-time window once, when it closes.

    The watermark only advances when rows arrive, so a heartbeat of one row per second advances it
    while the feed is idle. Spark checkpoints each batch's timestamp, so a retried batch falls
    into the same window.
    """
    relay = Relay(run.spark, f"{run.checkpoint}/relay")

    def forward_partials(samples: DataFrame, batch_id: str) -> None:
        relay.send(samples.groupBy("name").agg(*stats_aggs(F.col(VALUE))), batch_id)

    def publish_windows(closed_windows: DataFrame, batch_id: str) -> None:
        with cached(
            options.documents(closed_windows.filter(~F.col("heartbeat")))
        ) as documents:
            if documents.count():
                index.publish(documents, batch_id)

    heartbeats = run.spark.readStream.load(format="rate", numPartitions=1)
    window_partials = (
        relay.stream(TALLY_SCHEMA)
        .withColumn("heartbeat", F.lit(False))
        .unionByName(
            heartbeats.select(F.lit(True).alias("heartbeat")), allowMissingColumns=True
        )
        .withColumn("read_ts", F.current_timestamp())
        .observe("intake", F.sum("n").alias("n_samples"))
        .withWatermark("read_ts", "0 seconds")
        .groupBy(
            "heartbeat", "name", tumbling_window("read_ts", options.window_seconds)
        )
        .agg(*merge_stats_aggs())
        .withColumn("timestamp", window_end_ms())
    )
    start_intake(run, records, quarantine, forward_partials, options.strict)
    run.for_each_batch("wall-clock", window_partials, publish_windows)


def _has_published_all_windows(
    query: StreamingQuery, min_batch_id: int, window_seconds: int
) -> bool:
    """Return whether the query has completed ``min_batch_id`` and closed every non-empty window."""
    batches = [
        progress for progress in query.recentProgress if progress.observedMetrics
    ]
    if len(batches) < 2 or batches[-1].batchId < min_batch_id:
        return False
    nonempty_batches = [
        batch for batch in batches if batch.observedMetrics["intake"]["n_samples"]
    ]
    last_input_time = epoch_seconds(
        (nonempty_batches[-1] if nonempty_batches else batches[0]).timestamp
    )
    watermark = epoch_seconds(batches[-1].eventTime["watermark"])
    return watermark // window_seconds > last_input_time // window_seconds
