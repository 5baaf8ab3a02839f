"""Sessionize records by source to track when each host or guest starts and stops reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugemill.operators.ingest import parse_and_validate_samples
from gaugemill.sinks.folders import read_dataset
from gaugemill.streaming.pacing import PacedFeed
from gaugemill.streaming.run import StreamRun

SESSION_GAP_SECONDS = 600

_SESSION_SCHEMA = (
    "source string, first_ts timestamp, last_ts timestamp, deadline timestamp, n long"
)

# Merge sessions within each partition first, so a hot source shuffles sessions instead of records.
_MERGE_BEFORE_SHUFFLE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_reporting_sessions(
    run: StreamRun,
    records: DataFrame,
    path: str,
    silence_seconds: int = SESSION_GAP_SECONDS,
) -> None:
    """Append a source's session once the watermark is ``silence_seconds`` past its last record.

    Records from any source advance the watermark, so inactivity is reported without waiting for
    the source to resume. Records with no source, including invalid ones, form sessions under a
    null source.
    """
    feed = PacedFeed(run, records)
    arrivals = parse_and_validate_samples(feed.records, ["source"]).select(
        "source", "arrival_ts"
    )
    sessions = (
        feed.watermarked(arrivals, "arrival_ts")
        .groupBy("source", F.session_window("arrival_ts", f"{silence_seconds} seconds"))
        .agg(
            F.min("arrival_ts").alias("first_ts"),
            F.max("arrival_ts").alias("last_ts"),
            F.count("*").alias("n"),
        )
        .select(
            "source",
            "first_ts",
            "last_ts",
            F.col("session_window.end").alias("deadline"),
            "n",
        )
    )
    run.append("sessions", sessions, path, settings=_MERGE_BEFORE_SHUFFLE_CONF)


def read_reporting_sessions(
    spark: SparkSession, path: str, stream_ended: bool
) -> DataFrame:
    """Read the sessions written so far.

    While the stream is running, every written session has timed out. Ending the stream also
    flushes open sessions, whose deadline the stream's latest record has not passed. Use
    ``StreamRun.has_ended`` to determine ``stream_ended``.
    """
    sessions = read_dataset(spark, path, _SESSION_SCHEMA)
    last_arrival = sessions.select(F.max("last_ts")).scalar()
    timed_out = last_arrival > F.col("deadline") if stream_ended else F.lit(True)
    return sessions.filter(F.col("source").isNotNull()).select(
        "source",
        F.unix_millis("first_ts").alias("start_ms"),
        F.unix_millis("last_ts").alias("end_ms"),
        "n",
        timed_out.alias("went_silent"),
    )
