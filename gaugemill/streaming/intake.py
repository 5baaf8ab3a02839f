"""Streaming ingestion: validate samples, quarantine rejected records and track record counts."""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugemill.operators import ingest
from gaugemill.operators.windows import WINDOW_SECONDS
from gaugemill.schemas import VALUE
from gaugemill.session import cached
from gaugemill.sinks.folders import read_dataset, write_batch_if_nonempty
from gaugemill.streaming.run import StreamRun
from gaugemill.streaming.shards import ShardLedger, with_lateness

_log = logging.getLogger(__name__)

_LATE_RECORD_SCHEMA = (
    "seq long, shard string, name string, timestamp long, window_end long, shard_clock long, "
    "arrival_ts timestamp, payload string"
)


@dataclass(frozen=True)
class EventClock:
    """Settings for event-time windows that stay open ``allowed_delay`` seconds past their end.

    ``time_unit`` is one of :data:`~gaugemill.operators.ingest.TIME_UNITS`.
    """

    window_seconds: int = WINDOW_SECONDS
    allowed_delay: int = 0
    time_unit: str = "seconds"


def start_intake(
    run: StreamRun,
    records: DataFrame,
    quarantine: str,
    batch_handler: Callable[[DataFrame, str], None] | None = None,
    strict: bool = False,
    event_clock: EventClock | None = None,
) -> None:
    """Parse each batch once, pass valid samples to ``batch_handler`` and quarantine the rest.

    Rejected records go to ``<quarantine>/rejected`` or, if ``strict``, fail the job before their
    batch has any side effects. With an ``event_clock``, samples with invalid timestamps are also
    rejected, and late samples go to ``<quarantine>/late``. The run's :class:`ShardLedger` tracks
    offsets and counts. Redelivered records are skipped. Event-time processing requires in-order
    delivery within each shard.
    """
    if event_clock and "shard" not in records.columns:
        raise ValueError(
            "Only a sharded stream has the order that an event clock needs"
        )

    ledger = ShardLedger(run.spark, run.checkpoint)
    validation_rules, event_time = {}, F.col("timestamp")
    aggregations = {"n_rejected": F.count("reason")}
    is_valid = F.col("reason").isNull()
    if event_clock:
        event_time = ingest.to_epoch_seconds(event_time, event_clock.time_unit)
        validation_rules["unusable_time"] = ingest.has_valid_timestamp()
        aggregations["clock"] = F.max(F.when(is_valid, F.col("timestamp")))
        aggregations["n_late"] = F.count_if("late")
    reason = ingest.rejection_reason(validation_rules)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if ledger.has_recorded(batch_id):
            return
        received = ledger.receive(batch_df, batch_id, in_order=event_clock is not None)
        validated = (
            ingest.parse_and_validate_samples(received.records)
            .withColumn("timestamp", event_time)
            .withColumn("reason", reason)
            .withColumn("payload", F.when(~is_valid, F.col("payload")))
        )
        with ExitStack() as caches:
            samples = caches.enter_context(cached(validated))
            rejects = samples.filter(~is_valid).select(*batch_df.columns, "reason")
            write_batch_if_nonempty(
                _fail_if_strict(rejects, strict), f"{quarantine}/rejected", batch_id
            )
            should_process = is_valid
            if event_clock:
                samples = caches.enter_context(
                    cached(_apply_event_clock(samples, event_clock))
                )
                late_records = _select_late_records(samples, received.records)
                write_batch_if_nonempty(late_records, f"{quarantine}/late", batch_id)
                should_process = is_valid & ~F.col("late")
            if batch_handler:
                batch_handler(samples.filter(should_process), batch_id)
            ledger.record(received, samples, **aggregations)
        if _log.isEnabledFor(logging.INFO):
            _log.info("After batch %s: %s", batch_id, ledger.totals())

    run.for_each_batch("intake", records, process_batch)


def start_quarantine(
    run: StreamRun,
    records: DataFrame,
    quarantine: str,
    validation_rules: Mapping[str, Column] | None = None,
    tags: Sequence[str] = (),
    strict: bool = False,
) -> None:
    """Write rejected records to ``<quarantine>/rejected``, alongside a single-sink query.

    ``validation_rules`` are passed to :func:`~gaugemill.operators.ingest.rejection_reason` and may
    reference ``tags``. Without rules, payloads are matched against the wire format but not parsed.
    """
    if validation_rules:
        validated = ingest.parse_and_validate_samples(records, tags)
        rejects = validated.select(
            *records.columns, ingest.rejection_reason(validation_rules).alias("reason")
        )
        rejects = rejects.filter(F.col("reason").isNotNull())
    else:
        rejects = ingest.get_rejected_records(records)
    run.append("quarantine", _fail_if_strict(rejects, strict), f"{quarantine}/rejected")


def read_late_records(spark: SparkSession, quarantine: str) -> DataFrame:
    """Read the records that arrived after their window closed, with their payloads for replay."""
    return read_dataset(spark, f"{quarantine}/late", _LATE_RECORD_SCHEMA)


def _fail_if_strict(rejects: DataFrame, strict: bool) -> DataFrame:
    return ingest.fail_on_rejects(rejects) if strict else rejects


def _apply_event_clock(samples: DataFrame, clock: EventClock) -> DataFrame:
    # Drop payloads before the shuffle that sorts each shard; the few late ones are joined back.
    projected = samples.select(
        "shard", "seq", "saved_clock", "reason", "name", "timestamp", VALUE
    )
    return with_lateness(projected, clock.window_seconds, clock.allowed_delay)


def _select_late_records(samples: DataFrame, records: DataFrame) -> DataFrame:
    late_samples = samples.filter("late").select(
        "shard", "seq", "name", "timestamp", "window_end", "shard_clock"
    )
    return late_samples.join(
        records.select("shard", "seq", "arrival_ts", "payload"), ["shard", "seq"]
    )
