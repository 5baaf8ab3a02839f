"""Operators that flatten, filter and deduplicate samples, shared by most reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from gaugemill.functions.epochs import HOUR, floor_to, is_valid_epoch
from gaugemill.functions.figures import is_finite
from gaugemill.operators.columns import ColumnMapping, map_columns
from gaugemill.operators.partitions import (
    split_off_skewed_partitions,
    split_off_large_groups,
)
from gaugemill.schemas import HOUR_PARTITION_COLUMNS, SERIES_KEYS, TAGS, VALUE
from gaugemill.session import truncate_lineage, get_shuffle_partition_count

# Maximum points of one series that a task processes at once: 16 MB of timestamps and values.
MAX_POINTS_PER_TASK = 1_000_000

# Flags points whose entire series is in one partition and can be processed by a single task.
WHOLE_SERIES = "_whole_series"

FLAT_COLUMNS = (
    ColumnMapping(f"fields.{VALUE}", VALUE, DoubleType()),
    ColumnMapping("name", "name", StringType()),
    *(ColumnMapping(f"tags.{tag}", tag, StringType()) for tag in TAGS),
    ColumnMapping("timestamp", "timestamp", LongType()),
    *(ColumnMapping(col, col, StringType()) for col in HOUR_PARTITION_COLUMNS),
)


def flatten(archive: DataFrame) -> DataFrame:
    """Flatten nested archive rows to the 15-column sample schema."""
    return map_columns(archive, FLAT_COLUMNS)


def nest(samples: DataFrame) -> DataFrame:
    """Convert flat samples to the nested archive schema; the inverse of :func:`flatten`."""
    return samples.select(
        F.struct(VALUE).alias("fields"),
        "name",
        F.struct(*TAGS).alias("tags"),
        "timestamp",
        *HOUR_PARTITION_COLUMNS,
    )


def samples_from_events(
    events: DataFrame, name: str, value: str, time: str
) -> DataFrame:
    """Map three columns of any table to ``name``, the measured value and ``event_time``.

    Timestamps without a time zone are interpreted as UTC.
    """
    event_time = F.col(time)
    if isinstance(events.schema[time].dataType, TimestampNTZType):
        since_epoch = event_time - F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
        event_time = F.timestamp_seconds(since_epoch.cast("decimal(20,6)"))
    return events.select(
        F.col(name).cast("string").alias("name"),
        F.col(value).cast("double").alias(VALUE),
        event_time.alias("event_time"),
    )


def hour_start() -> Column:
    """Return the start of a sample's UTC hour, in epoch seconds."""
    return floor_to(F.col("timestamp"), HOUR).alias("hour_start")


def filter_valid_timestamps(samples: DataFrame) -> DataFrame:
    """Return samples whose timestamp is in epoch seconds within 1970-2099."""
    return samples.filter(is_valid_epoch(F.col("timestamp")))


def filter_invalid_timestamps(samples: DataFrame) -> DataFrame:
    """Return samples rejected by :func:`filter_valid_timestamps`."""
    return samples.filter(~is_valid_epoch(F.col("timestamp")))


def filter_valid_measurements(samples: DataFrame) -> DataFrame:
    """Return samples with a valid timestamp and a finite value."""
    return filter_valid_timestamps(samples).filter(is_finite(F.col(VALUE)))


def has_series_key() -> Column:
    """Check whether a sample has both a metric name and a source (host or guest)."""
    return F.col("name").isNotNull() & F.col("source").isNotNull()


def covers_all_cores() -> Column:
    """Check whether a sample describes a whole machine rather than a single core."""
    return F.col("cpu").isNull() | (F.col("cpu") == "total")


def is_host_cpu_total() -> Column:
    """Check whether a sample measures a host's CPU usage across all cores."""
    return (F.col("name") == "host_cpu") & (F.col("cpu") == "total")


def host_cpu(samples: DataFrame) -> DataFrame:
    """Return valid measurements of total host CPU usage; ``source`` identifies the host."""
    return filter_valid_measurements(samples).filter(
        is_host_cpu_total() & F.col("source").isNotNull()
    )


def compute_hourly_host_cpu(
    samples: DataFrame, keys: Sequence[str] = ("source",)
) -> DataFrame:
    """Compute each host's mean CPU usage (``avg``) per ``hour_start``."""
    return host_cpu(samples).groupBy(*keys, hour_start()).agg(F.avg(VALUE).alias("avg"))


def series_points(
    samples: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    *,
    gather_series: bool = False,
    gather_seconds: int | None = None,
) -> DataFrame:
    """Deduplicate valid samples by series and ``timestamp``, keeping the maximum ``value``.

    Duplicates are combined map-side, and after the shuffle a series has at most one row per
    second. The ordered operators rely on this to bound a series' row count per time slice.

    The default shuffle distributes each series across all partitions. With ``gather_series``, an
    eager count detects skew, and only series in skewed partitions are distributed. Every other
    series is co-located in one partition, deduplicated there and flagged in ``WHOLE_SERIES``.

    With ``gather_seconds`` instead, rows are partitioned by series and epoch-aligned period of
    that length. The same count detects skewed periods, which are still pre-aggregated.
    """
    valid_df = filter_valid_measurements(samples).filter(has_series_key())
    if gather_series:
        return _deduplicate_by_series(valid_df, keys)
    if gather_seconds:
        return _deduplicate_by_period(valid_df, keys, gather_seconds)
    return _deduplicate_by_aggregation(valid_df, keys)


def _deduplicate_by_aggregation(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    return samples.groupBy(*keys, "timestamp").agg(F.max(VALUE).alias("value"))


def _deduplicate_by_series(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    # These tasks also run the caller's sorts, so halve the usual partition size.
    num_partitions = 2 * get_shuffle_partition_count(samples.sparkSession)
    balanced_df, skewed_df = split_off_skewed_partitions(samples, num_partitions, keys)
    # Sort by a hash first to avoid most string comparisons on the keys.
    points = _sort_and_deduplicate(
        balanced_df.repartition(num_partitions, *keys), keys, [F.xxhash64(*keys), *keys]
    )
    colocated_df = points.withColumn(WHOLE_SERIES, F.lit(True))
    if skewed_df is None:
        return colocated_df
    return colocated_df.unionByName(
        _deduplicate_by_aggregation(skewed_df, keys).withColumn(
            WHOLE_SERIES, F.lit(False)
        )
    )


def _deduplicate_by_period(
    samples: DataFrame, keys: Sequence[str], seconds: int
) -> DataFrame:
    period_keys = [floor_to(F.col("timestamp"), seconds), *keys]
    balanced_df, skewed_df = split_off_skewed_partitions(
        samples.select(*keys, "timestamp", VALUE),
        get_shuffle_partition_count(samples.sparkSession),
        period_keys,
    )
    if skewed_df is not None:
        balanced_df = balanced_df.unionByName(
            _deduplicate_by_aggregation(skewed_df, keys).withColumnRenamed(
                "value", VALUE
            )
        )
    # Unlike the window's implicit sort, this one can be reused by a caller that groups by period.
    sorted_df = balanced_df.repartition(*period_keys).sortWithinPartitions(
        *period_keys, "timestamp", F.desc(VALUE)
    )
    return _sort_and_deduplicate(sorted_df, keys, period_keys)


def _sort_and_deduplicate(
    samples: DataFrame, keys: Sequence[str], partition_cols: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate samples already partitioned by ``partition_cols``, sorting by those and time."""
    ts = F.col("timestamp")
    dedup_window = Window.partitionBy(*partition_cols).orderBy(ts, F.desc(VALUE))
    return (
        samples.withColumn("_is_copy", F.lag(ts).over(dedup_window).eqNullSafe(ts))
        .filter(~F.col("_is_copy"))
        .select(*keys, ts, F.col(VALUE).alias("value"))
    )


def split_series_by_length(
    samples: DataFrame, max_points: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split points into series of at most ``max_points`` points and longer ones (None if absent).

    Raw samples are counted first, which is cheaper than counting deduplicated points and
    identifies nearly every series as short.
    """
    small_groups, large_groups = split_off_large_groups(
        samples, SERIES_KEYS, max_points
    )
    if large_groups is None:
        return series_points(samples), None
    candidates = truncate_lineage(series_points(large_groups))
    short_series, long_series = split_off_large_groups(
        candidates, SERIES_KEYS, max_points
    )
    return series_points(small_groups).unionByName(short_series), long_series
