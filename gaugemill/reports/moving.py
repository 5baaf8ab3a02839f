"""Rolling statistics and moving averages for every point of a series.

Both reports take the output of :func:`~gaugemill.operators.samples.series_points`. They use
cumulative aggregates within time slices, so cost is linear regardless of series density or length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugemill.functions.epochs import DAY, HOUR, floor_to
from gaugemill.operators.ordered import SLICE_COLUMNS, sliced
from gaugemill.operators.samples import WHOLE_SERIES
from gaugemill.schemas import SERIES_KEYS

# Cap the slice length so that the scale factors in the cumulative sum stay numerically stable.
_HALF_LIVES_PER_SLICE = 24

# After this many half-lives, a weight underflows to zero in double precision.
_HALF_LIVES_TO_ZERO = 1100

_POINT, _ECHO = range(2)


def compute_rolling_stats(
    points: DataFrame, span: int = 3 * HOUR, tasks: int | None = None
) -> DataFrame:
    """Return each point with its rate of change and the count, mean and max of its trailing ``span``.

    A sliding window frame is recomputed for every row, which is quadratic on dense series. Instead,
    time is split into blocks of one span. Each trailing window is then a prefix of the current
    block plus a suffix of the previous block, and both are cumulative aggregates. The suffix is
    computed from "echo" rows: copies of each point shifted forward by one span.

    Points are shuffled into ``tasks`` partitions in slices of about a day, and echo rows are added
    after the shuffle. Only a slice's last block is shuffled twice, since its echo rows fall in the
    next slice. To compute the rate, each slice also gets the last preceding point, however old.

    A series flagged as ``WHOLE_SERIES`` is treated as one slice and stays in its current partition.
    """
    if WHOLE_SERIES not in points.columns:
        return _compute_rolling_across_slices(points, span, tasks)
    whole_series_df = points.filter(WHOLE_SERIES).withColumns(
        {"_slice_hash": F.xxhash64(*SERIES_KEYS), "_slice": F.lit(0)}
    )
    remaining_df = points.filter(~F.col(WHOLE_SERIES)).drop(WHOLE_SERIES)
    return _compute_rolling_within_slices(
        whole_series_df, span, has_echo=F.lit(True)
    ).unionByName(_compute_rolling_across_slices(remaining_df, span, tasks))


def _compute_rolling_across_slices(
    points: DataFrame, span: int, tasks: int | None
) -> DataFrame:
    """Compute rolling statistics for series of any length using overlapping time slices."""
    ts = F.col("timestamp")
    value = F.col("value")
    slice_start = F.col("_slice")
    slice_seconds = span * max(1, DAY // span)
    point_slice = floor_to(ts, slice_seconds)
    echo_slice = floor_to(ts + span, slice_seconds)
    preceding_points = (
        points.groupBy(*SERIES_KEYS, point_slice.alias("_slice"))
        .agg(F.max(ts).alias("timestamp"), F.max_by(value, ts).alias("value"))
        .withColumn(
            "_slice",
            F.lead(slice_start).over(
                Window.partitionBy(*SERIES_KEYS).orderBy(slice_start)
            ),
        )
        .filter(slice_start > echo_slice)
    )
    exploded_df = points.withColumn(
        "_slice", F.explode(F.array_distinct(F.array(point_slice, echo_slice)))
    )
    sliced_df = sliced(
        exploded_df.unionByName(preceding_points), SERIES_KEYS, slice_start, tasks
    )
    return _compute_rolling_within_slices(
        sliced_df, span, has_echo=echo_slice == slice_start
    )


def _compute_rolling_within_slices(
    points: DataFrame, span: int, has_echo: Column
) -> DataFrame:
    """Compute rolling statistics per slice. Points before the slice start are lookback only."""
    ts = F.col("timestamp")
    value = F.col("value")
    role = F.col("role")
    slice_start = F.col("_slice")
    exploded_df = (
        points.withColumn("role", F.explode(F.lit([_POINT, _ECHO])))
        .filter((role == _POINT) | has_echo)
        .withColumn("timestamp", ts + F.when(role == _ECHO, span).otherwise(0))
        .withColumn("block", floor_to(ts, span))
    )
    slice_window = Window.partitionBy(*SLICE_COLUMNS, *SERIES_KEYS).orderBy("block", ts)
    block_window = Window.partitionBy(*SLICE_COLUMNS, *SERIES_KEYS, "block")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    suffix_window = running_window.orderBy(ts.desc(), role)
    prefix_window = running_window.orderBy(ts)
    point_value = F.when(role == _POINT, value)
    echo_value = F.when(role == _ECHO, value)
    rolling_count = F.col("n_before") + F.count(point_value).over(prefix_window)
    rolling_sum = F.coalesce("total_before", F.lit(0.0)) + F.sum(point_value).over(
        prefix_window
    )
    value_delta, time_delta = (
        column - F.lag(column).over(slice_window) for column in (value, ts)
    )
    return (
        exploded_df.withColumns(
            {
                "n_before": F.count(echo_value).over(suffix_window),
                "total_before": F.sum(echo_value).over(suffix_window),
                "max_before": F.max(echo_value).over(suffix_window),
            }
        )
        .filter(role != _ECHO)
        .withColumns(
            {
                "n": rolling_count,
                "rolling_avg": F.try_divide(rolling_sum, rolling_count),
                "rolling_max": F.greatest(
                    "max_before", F.max(point_value).over(prefix_window)
                ),
                "rate": value_delta / time_delta,
            }
        )
        .filter(ts >= slice_start)
        .select(*SERIES_KEYS, ts, value, "n", "rolling_avg", "rolling_max", "rate")
    )


def compute_ema(points: DataFrame, half_life: int = HOUR) -> DataFrame:
    """Return each point with its time-decayed exponential moving average (EMA).

    The EMA is first computed independently per slice, as if the series started there. The only
    error is the difference between the true EMA before the slice and the slice's first value.
    That term decays at the same rate and is added afterwards as a correction. The result is
    clamped to the running min and max to guard against floating-point error.
    """
    ts = F.col("timestamp")
    slice_seconds = min(DAY, _HALF_LIVES_PER_SLICE * half_life)
    # Pack the key into one non-null column so the join below can reuse the points' partitioning.
    keyed_df = points.select(F.struct(*SERIES_KEYS).alias("series"), ts, "value")
    local_ema_df = _compute_ema_within_slices(keyed_df, half_life, slice_seconds)
    initial_states = _compute_slice_initial_states(
        local_ema_df, half_life, slice_seconds
    )

    ema = _corrected_ema(F.col("before"), F.struct(ts, "level", "opening"), half_life)
    running_min = F.least("low", "low_before")
    running_max = F.greatest("high", "high_before")
    return local_ema_df.join(initial_states, ["series", "_slice"]).select(
        "series.*",
        ts,
        "value",
        F.greatest(running_min, F.least(running_max, ema)).alias("smoothed"),
    )


def _compute_ema_within_slices(
    points: DataFrame, half_life: int, slice_seconds: int
) -> DataFrame:
    """Add the slice-local EMA (``level``), running min (``low``) and running max (``high``).

    Each point's contribution is decayed to the end of the slice, summed, and then rescaled.
    """
    ts = F.col("timestamp")
    value = F.col("value")
    scale = F.col("scale")
    slice_window = Window.partitionBy(*SLICE_COLUMNS, "series").orderBy(ts)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    decay = F.coalesce(
        _decay_factor(ts - F.lag(ts).over(slice_window), half_life), F.lit(0.0)
    )
    return (
        sliced(points, ["series"], floor_to(ts, slice_seconds))
        .withColumn("added", (1 - decay) * value)
        .withColumn(
            "scale", _decay_factor(slice_seconds - F.pmod(ts, slice_seconds), half_life)
        )
        .withColumns(
            {
                "level": F.sum(F.col("added") * scale).over(running_window) / scale,
                "low": F.min(value).over(running_window),
                "high": F.max(value).over(running_window),
            }
        )
    )


def _compute_slice_initial_states(
    local_ema_df: DataFrame, half_life: int, slice_seconds: int
) -> DataFrame:
    """Return each slice's first value (``opening``) and the corrected EMA state ``before`` it."""

    def advance_state(acc: Column, slice_end: Column) -> Column:
        return slice_end.withField("level", _corrected_ema(acc, slice_end, half_life))

    series_window = Window.partitionBy("series").orderBy("_slice")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    lookback_window = series_window.rangeBetween(
        -_HALF_LIVES_TO_ZERO * half_life - slice_seconds, -1
    )
    prev_end_states = F.collect_list(F.struct("timestamp", "level", "opening")).over(
        lookback_window
    )
    null_state = F.lit(None).cast(
        "struct<timestamp: long, level: double, opening: double>"
    )
    slice_summaries = local_ema_df.groupBy("series", "_slice").agg(
        F.max("timestamp").alias("timestamp"),
        F.max_by("level", "timestamp").alias("level"),
        F.min_by("value", "timestamp").alias("opening"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return slice_summaries.select(
        "series",
        "_slice",
        "opening",
        F.aggregate(prev_end_states, null_state, advance_state).alias("before"),
        F.min("low").over(preceding_window).alias("low_before"),
        F.max("high").over(preceding_window).alias("high_before"),
    )


def _corrected_ema(prev_state: Column, point: Column, half_life: int) -> Column:
    """Return a point's slice-local EMA plus the decayed correction from ``prev_state``."""
    decay = _decay_factor(point["timestamp"] - prev_state["timestamp"], half_life)
    return point["level"] + F.coalesce(
        decay * (prev_state["level"] - point["opening"]), F.lit(0.0)
    )


def _decay_factor(seconds: Column, half_life: int) -> Column:
    return F.pow(0.5, seconds / half_life)
