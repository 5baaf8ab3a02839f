"""Streaming alerts on sustained high CPU or memory usage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gaugemill.functions.epochs import HOUR, floor_to
from gaugemill.functions.figures import is_finite
from gaugemill.operators.ingest import parse_flat_samples, is_timely
from gaugemill.schemas import LOAD_METRICS, SERIES_KEYS, VALUE
from gaugemill.session import cached, truncate_lineage
from gaugemill.sinks.change_log import ChangeLog
from gaugemill.streaming.run import StreamRun
from gaugemill.streaming.shards import ShardLedger

_SERIES_SCHEMA = "series struct<name: string, source: string, cpu: string>"
_STATE_SCHEMA = (
    f"{_SERIES_SCHEMA}, last_ts long, streak long, opened_ts long, peak double"
)
_ALERT_COLUMNS = ("opened_ts", "cleared_ts", "peak")
_SLICE_KEYS = ["series", "hour"]
_MIN_LONG = -(2**63)


@dataclass(frozen=True)
class AlertRule:
    """A rule that opens an alert after ``streak`` consecutive values at or above ``raise_at``.

    The alert clears at the next value below ``clear_below``. The gap between the thresholds
    (hysteresis) prevents flapping when a series hovers near either one.
    """

    raise_at: float = 90.0
    clear_below: float = 80.0
    streak: int = 3
    metrics: tuple[str, ...] = LOAD_METRICS

    def __post_init__(self) -> None:
        if self.streak < 1 or self.clear_below > self.raise_at:
            raise ValueError(
                "An alert needs a streak, and cannot clear above where it is raised"
            )


class ThresholdAlerts:
    """A table of alerts, published when they open and updated until they clear.

    Per-series state holds only the latest timestamp, the current streak and any open alert.
    """

    def __init__(
        self, spark: SparkSession, path: str, rule: AlertRule = AlertRule()
    ) -> None:
        self._alerts = ChangeLog(spark, path, _get_latest_alerts, ["opened_ts"])
        self._rule = rule

    def start(self, run: StreamRun, records: DataFrame) -> None:
        """Process each series in ``seq`` order, skipping records that do not advance event time."""
        ledger = ShardLedger(run.spark, f"{run.checkpoint}/feed")
        state_log = ChangeLog(
            run.spark, f"{run.checkpoint}/watches", _get_latest_states
        )
        is_monitored = (
            F.col("name").isin(*self._rule.metrics)
            & F.col("source").isNotNull()
            & is_finite(F.col(VALUE))
            & is_timely()
        )

        def process_batch(rows: DataFrame, batch_id: str) -> None:
            if ledger.has_recorded(batch_id):
                return
            received = ledger.receive(rows, batch_id, in_order=True)
            if state_log.last_batch() != batch_id:
                samples = parse_flat_samples(
                    received.records, ["source", "cpu"]
                ).filter(is_monitored)
                states = _get_latest_states(state_log.changes(_STATE_SCHEMA))
                with cached(
                    compute_alert_segments(samples, self._rule, states).filter("is_new")
                ) as segments:
                    alerts = segments.filter(F.col("opened_ts").isNotNull())
                    self._alerts.append(
                        alerts.select("series", *_ALERT_COLUMNS), batch_id
                    )
                    state_log.append(
                        _get_latest_states(_to_series_states(segments)), batch_id
                    )
            ledger.record(received, received.records)

        run.for_each_batch("alerts", records, process_batch)

    def read(self) -> DataFrame:
        """Return all alerts; ``cleared_ts`` is null for those still open."""
        return self._alerts.read().select("series.*", *_ALERT_COLUMNS)


def compute_alert_segments(
    samples: DataFrame, rule: AlertRule, states: DataFrame | None = None
) -> DataFrame:
    """Split each ``series`` after every value below ``clear_below`` and return a row per segment.

    A segment (the ``spell`` column) has at most one alert: ``opened_ts``, ``cleared_ts`` and
    ``peak``. Readings are partitioned by series and hour, and only one or two rows per hour are
    carried across hours, so the cost is linear and a hot series is spread across tasks.
    """
    readings = _select_in_order_readings(samples, states, rule)
    segment_window = _through_current_row(
        Window.partitionBy(*_SLICE_KEYS, "spell").orderBy("timestamp")
    )
    opened_ts = F.min(F.when(F.col("streak") >= rule.streak, F.col("opens_at"))).over(
        segment_window
    )
    value = F.col("value")
    hourly_segments = (
        _with_streaks(readings, rule)
        .withColumn("opened_ts", opened_ts)
        .groupBy(*_SLICE_KEYS, "spell")
        .agg(
            F.min("opened_ts").alias("opened_ts"),
            F.max(F.when(value < rule.clear_below, F.col("timestamp"))).alias(
                "cleared_ts"
            ),
            F.max(F.when(F.col("opened_ts").isNotNull(), value)).alias("peak"),
            F.max(value).alias("highest"),
            F.max("timestamp").alias("last_ts"),
            F.max_by("streak", "timestamp").alias("streak"),
            F.bool_or(F.col("seq") > _MIN_LONG).alias("is_new"),
        )
    )
    earlier_hours = _before_current_row(
        Window.partitionBy("series", "spell").orderBy("hour")
    )
    was_open = F.count("opened_ts").over(earlier_hours) > 0
    return (
        hourly_segments.withColumn(
            "peak", F.when(was_open, F.col("highest")).otherwise(F.col("peak"))
        )
        .groupBy("series", "spell")
        .agg(
            F.min("opened_ts").alias("opened_ts"),
            *(
                F.max(name).alias(name)
                for name in ("cleared_ts", "peak", "last_ts", "is_new")
            ),
            F.max_by("streak", "last_ts").alias("streak"),
        )
    )


def _select_in_order_readings(
    samples: DataFrame, states: DataFrame | None, rule: AlertRule
) -> DataFrame:
    """Drop duplicate and out-of-order readings from each series.

    A reading is kept if its ``seq`` is lower than that of every other reading in the series with
    the same or a later timestamp. Saved state is prepended as a synthetic high reading whose
    ``weight`` is the streak so far.
    """
    readings = samples.select(
        F.struct(*SERIES_KEYS).alias("series"),
        "timestamp",
        "seq",
        F.col(VALUE).alias("value"),
        F.lit(1).alias("weight"),
        F.col("timestamp").alias("opens_at"),
    )
    if states is not None:
        weight = F.when(F.col("opened_ts").isNull(), F.col("streak")).otherwise(
            rule.streak
        )
        value = F.coalesce("peak", F.lit(rule.raise_at))
        state_readings = states.select(
            "series", "last_ts", F.lit(_MIN_LONG), value, weight, "opened_ts"
        )
        readings = readings.union(state_readings)

    first_values = (
        F.min_by(name, "seq").alias(name) for name in ("value", "weight", "opens_at")
    )
    deduplicated = (
        readings.groupBy("series", "timestamp")
        .agg(F.min("seq").alias("seq"), *first_values)
        .withColumn("hour", floor_to(F.col("timestamp"), HOUR))
    )
    deduplicated = truncate_lineage(deduplicated)
    later_hours = _before_current_row(
        Window.partitionBy("series").orderBy(F.desc("hour"))
    )
    hourly_min_seq = deduplicated.groupBy(*_SLICE_KEYS).agg(
        F.min("seq").alias("lowest")
    )
    hourly_min_seq = hourly_min_seq.withColumn(
        "lowest", F.min("lowest").over(later_hours)
    )
    later_in_hour = _before_current_row(
        Window.partitionBy(*_SLICE_KEYS).orderBy(F.desc("timestamp"))
    )
    return (
        deduplicated.join(hourly_min_seq, _SLICE_KEYS)
        .withColumn("lowest", F.least("lowest", F.min("seq").over(later_in_hour)))
        .filter(F.col("lowest").isNull() | (F.col("seq") < F.col("lowest")))
    )


def _with_streaks(readings: DataFrame, rule: AlertRule) -> DataFrame:
    """Add the running count of consecutive high values (``streak``) and segment key (``spell``).

    The segment key is the timestamp of the last preceding value below ``clear_below``.
    """
    hour_window = Window.partitionBy(*_SLICE_KEYS).orderBy("timestamp")
    clear_ts = F.when(F.col("value") < rule.clear_below, F.col("timestamp"))
    count_at_reset = F.when(F.col("value") < rule.raise_at, F.col("count"))
    running_counts = (
        readings.withColumn(
            "count", F.sum("weight").over(_through_current_row(hour_window))
        )
        .withColumn(
            "broken_at", F.max(count_at_reset).over(_through_current_row(hour_window))
        )
        .withColumn("spell", F.max(clear_ts).over(_before_current_row(hour_window)))
    )
    earlier_hours = _before_current_row(Window.partitionBy("series").orderBy("hour"))
    reset_position = F.col("offset") + F.col("broken_at")
    hourly_carryover = (
        running_counts.groupBy(*_SLICE_KEYS)
        .agg(F.max("count"), F.max(count_at_reset), F.max(clear_ts))
        .toDF(*_SLICE_KEYS, "count", "broken_at", "calm")
        .withColumn("offset", F.coalesce(F.sum("count").over(earlier_hours), F.lit(0)))
        .select(
            *_SLICE_KEYS,
            "offset",
            F.max(reset_position).over(earlier_hours).alias("broken_before"),
            F.max("calm").over(earlier_hours).alias("spell_before"),
        )
    )
    streak = (
        F.col("offset")
        + F.col("count")
        - F.greatest(reset_position, "broken_before", F.lit(0))
    )
    return running_counts.join(hourly_carryover, _SLICE_KEYS).withColumns(
        {"streak": streak, "spell": F.coalesce("spell", "spell_before")}
    )


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _to_series_states(segments: DataFrame) -> DataFrame:
    is_open = F.col("cleared_ts").isNull()
    alert_cols = (
        F.when(is_open, F.col(name)).alias(name) for name in ("opened_ts", "peak")
    )
    return segments.select("series", "last_ts", "streak", *alert_cols)


def _get_latest_alerts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("series", "opened_ts").agg(
        F.max("cleared_ts").alias("cleared_ts"), F.max("peak").alias("peak")
    )


def _get_latest_states(rows: DataFrame) -> DataFrame:
    latest_values = (F.max_by(name, "last_ts").alias(name) for name in rows.columns[1:])
    return rows.groupBy("series").agg(*latest_values)
