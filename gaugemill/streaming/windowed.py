"""Streaming window aggregations. Each window's rows are written once, when it closes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugemill.functions.epochs import MINUTE
from gaugemill.functions.figures import (
    is_finite,
    merge_stats_aggs,
    stats_aggs,
    stats_mean,
)
from gaugemill.functions.sketches import distinct_sketch
from gaugemill.operators import windows
from gaugemill.operators.ingest import (
    parse_flat_samples,
    is_timely,
    parse_typed_samples,
)
from gaugemill.operators.windows import (
    MIN_SAMPLES,
    WINDOW_SECONDS,
    tumbling_window,
    window_end_ms,
)
from gaugemill.schemas import VALUE
from gaugemill.session import cached
from gaugemill.sinks.folders import write_batch
from gaugemill.streaming.intake import start_quarantine
from gaugemill.streaming.pacing import PacedFeed
from gaugemill.streaming.run import StreamRun

# A task may hold this many sketches (at most 64 MB) before falling back to sort-based aggregation.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def start_final_summaries(
    run: StreamRun, records: DataFrame, path: str, window_seconds: int = WINDOW_SECONDS
) -> None:
    """Append each event-time summary once, for consumers that cannot handle updates.

    The watermark keeps a window open until no more timely samples can arrive for it. A sample is
    timely if its event time is between 15 minutes before and one minute after its arrival. Other
    records go to the run's ``rejected`` side table as ``untimely``, along with invalid payloads.
    """
    feed = PacedFeed(run, records, on_sample_time=True)
    samples = (
        parse_flat_samples(feed.records)
        .filter(is_timely())
        .select("name", VALUE, F.timestamp_seconds("timestamp").alias("event_time"))
    )
    watermarked = feed.watermarked(samples, "event_time")
    summaries = windows.compute_window_summaries(
        watermarked, "event_time", window_seconds
    )
    run.append("final-summaries", summaries, path)
    start_quarantine(run, feed.records, run.side_table(), {"untimely": is_timely()})


def start_sliding_figures(
    run: StreamRun,
    records: DataFrame,
    path: str,
    window_seconds: int = 5 * MINUTE,
    slide_seconds: int = MINUTE,
) -> None:
    """Write statistics per cluster and metric over sliding event-time windows."""
    feed = PacedFeed(run, records, on_sample_time=True)
    samples = (
        parse_flat_samples(feed.records, ["clustername"])
        .filter(is_finite(F.col(VALUE)) & is_timely())
        .select(
            "clustername",
            "name",
            VALUE,
            F.timestamp_seconds("timestamp").alias("event_time"),
        )
    )
    window = F.window(
        "event_time", f"{window_seconds} seconds", f"{slide_seconds} seconds"
    )
    window_stats = (
        feed.watermarked(samples, "event_time")
        .groupBy("clustername", "name", window)
        .agg(*stats_aggs(F.col(VALUE)))
        .filter(F.col("n") >= MIN_SAMPLES)
        .withColumns({"window_end": window_end_ms(), "avg": stats_mean()})
        .select("clustername", "name", "window_end", "n", "max", "min", "avg")
    )
    run.append("sliding-figures", window_stats, path)


def start_minute_cascade(
    run: StreamRun,
    records: DataFrame,
    windows_path: str,
    minutes_path: str,
    window_seconds: int = WINDOW_SECONDS,
) -> None:
    """Write window summaries and their one-minute rollups in a single pass over the stream.

    Each rollup merges its windows' partial aggregates, so its mean is weighted by sample count.
    It also collects those partials in a small array, which lets one query write both tables.
    """
    if MINUTE % window_seconds:
        raise ValueError("Windows must divide a minute evenly")
    feed = PacedFeed(run, records)
    samples = parse_flat_samples(feed.records).filter(is_finite(F.col(VALUE)))
    window_partials = (
        feed.watermarked(samples.select("name", "arrival_ts", VALUE), "arrival_ts")
        .groupBy("name", tumbling_window("arrival_ts", window_seconds))
        .agg(*stats_aggs(F.col(VALUE)))
        .filter(F.col("n") >= MIN_SAMPLES)
        .withColumn("timestamp", window_end_ms())
    )
    partial_struct = F.struct("timestamp", "n", "n_values", "total", "min", "max")
    minute_rollups = window_partials.groupBy(
        "name", tumbling_window("window", MINUTE)
    ).agg(
        *merge_stats_aggs(),
        F.count("*").alias("n_windows"),
        F.max(stats_mean()).alias("peak_avg"),
        F.collect_list(partial_struct).alias("windows"),
    )

    def write_tables(closed_minutes: DataFrame, batch_id: str) -> None:
        minute_stats = closed_minutes.withColumns(
            {"minute_end": window_end_ms(), "avg": stats_mean()}
        ).select(
            "name", "minute_end", "n_windows", "n", "max", "min", "avg", "peak_avg"
        )
        with cached(closed_minutes):
            partials = closed_minutes.select("name", F.inline("windows"))
            write_batch(windows.finalize_summaries(partials), windows_path, batch_id)
            write_batch(minute_stats, minutes_path, batch_id)

    run.for_each_batch("minute-cascade", minute_rollups, write_tables)


def start_tag_cardinality(
    run: StreamRun, records: DataFrame, path: str, window_seconds: int = 10 * MINUTE
) -> None:
    """Estimate each tag's distinct count per metric and window, to detect cardinality explosions.

    The state for each group is one HyperLogLog sketch of bounded size, regardless of cardinality.
    """
    feed = PacedFeed(run, records)
    tags = parse_typed_samples(feed.records).select(
        "name", "arrival_ts", F.explode("tags").alias("tag_key", "tag_value")
    )
    cardinalities = (
        feed.watermarked(tags, "arrival_ts")
        .groupBy("name", "tag_key", tumbling_window("arrival_ts", window_seconds))
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_estimate(distinct_sketch(F.col("tag_value"))).alias(
                "n_distinct"
            ),
        )
        .select(
            "name", "tag_key", window_end_ms().alias("window_end"), "n", "n_distinct"
        )
    )
    run.append(
        "tag-cardinality", cardinalities, path, settings=_SKETCH_AGGREGATION_CONF
    )
