"""Manage the lifecycle of a streaming job's queries."""

import json
import logging
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugemill import files
from gaugemill.session import session_settings, get_shuffle_partition_count

_log = logging.getLogger(__name__)

_GRACE_SECONDS = 10

# A query copies the session's settings on startup, so queries must not start concurrently.
_start_lock = threading.Lock()

# Receives a micro-batch and its ID, which is unique per batch and stable across retries.
BatchHandler = Callable[[DataFrame, str], None]


@dataclass
class StreamRun:
    """One run of a streaming job. A later run with the same ``checkpoint`` resumes it.

    Attributes:
        checkpoint: Shared directory for the job's offsets and state.
        trigger_seconds: Processing-time trigger interval. If None, the run processes all available
            data and stops, which suits scheduled jobs.
        shards: Minimum number of shards that must be seen before any window closes. Jobs that
            write each window once wait for the slowest known shard.
        max_disorder_seconds: Additional watermark delay for those jobs, since arrival times within
            a shard can be slightly out of order.
        max_lag_seconds: If set, the watermark stops waiting for a shard that lags the fastest by
            this much, such as a retired shard.
        side_tables: Directory for records the job cannot use, such as late records. Defaults to a
            subdirectory of the checkpoint.
        settings: Spark settings applied only to this run's queries, such as the state store.
    """

    spark: SparkSession
    checkpoint: str
    trigger_seconds: float | None = None
    shards: int = 1
    max_disorder_seconds: int = 60
    max_lag_seconds: int | None = None
    side_tables: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict)
    queries: list[StreamingQuery] = field(default_factory=list, init=False)
    _handling: list[threading.Lock] = field(
        default_factory=list, init=False, repr=False
    )

    def pin(self, **options: str | int | list[str]) -> None:
        """Save ``options`` in the checkpoint, or raise if it was created with different values."""
        path = f"{self.checkpoint}/options.json"
        saved_json = (
            files.read_text(self.spark, path) if files.exists(self.spark, path) else ""
        )
        if not saved_json:
            files.write_text(self.spark, path, json.dumps(options))
        elif json.loads(saved_json) != options:
            raise ValueError(
                f"{self.checkpoint} was started with {saved_json}; use a new checkpoint"
            )

    def side_table(self, name: str = "") -> str:
        """Return the path of a side table, or the side tables' root directory if no name is given."""
        return f"{self.side_tables or f'{self.checkpoint}/side-tables'}/{name}".rstrip(
            "/"
        )

    def mark_end(self) -> None:
        """Mark this run as the end of the stream so that all pending results are flushed."""
        files.write_text(self.spark, f"{self.checkpoint}/ended", "")

    def has_ended(self) -> bool:
        """Return whether this or an earlier run has marked the end of the stream."""
        return files.exists(self.spark, f"{self.checkpoint}/ended")

    def append(
        self,
        name: str,
        df: DataFrame,
        path: str,
        partition_columns: Sequence[str] = (),
        file_format: str = "parquet",
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Start a query that appends finalized rows, each batch atomically and exactly once."""
        writer = df.writeStream.format(file_format).option("path", path)
        self._start(
            name,
            writer.partitionBy(*partition_columns) if partition_columns else writer,
            settings or {},
        )

    def for_each_batch(
        self, name: str, df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``handler``, which must be idempotent."""
        handler_lock = threading.Lock()
        self._handling.append(handler_lock)

        def handle_batch(batch_df: DataFrame, batch_number: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with handler_lock:
                handler(batch_df, f"{query_id}-{batch_number}")

        self._start(
            name, df.writeStream.outputMode(mode).foreachBatch(handle_batch), {}
        )
        return self.queries[-1]

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise."""
        try:
            while active_queries := [query for query in self.queries if query.isActive]:
                active_queries[0].awaitTermination(5)
                self.check()
            self.check()
        finally:
            self.stop()

    def check(self) -> None:
        """Raise if a query has failed."""
        for query in self.queries:
            if error := query.exception():
                raise error

    def stop(self) -> None:
        """Stop all queries. The next run retries any interrupted batch.

        Running handlers get a grace period, since Spark reports an interrupted one as a failure.
        """
        for handler_lock in self._handling:
            if handler_lock.acquire(timeout=_GRACE_SECONDS):
                handler_lock.release()
        for query in self.queries:
            query.stop()

    def _start(
        self, name: str, writer: DataStreamWriter, settings: Mapping[str, str]
    ) -> None:
        if self.trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.trigger_seconds} seconds")
        state_partition_settings = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partition_count(self.spark))
        }
        query_settings = {**state_partition_settings, **settings, **self.settings}
        with _start_lock, session_settings(self.spark, query_settings):
            query = writer.option(
                "checkpointLocation", f"{self.checkpoint}/{name}"
            ).start()
        self.queries.append(query)
        _log.info("Started query %s (%s) from %s", name, query.id, self.checkpoint)
