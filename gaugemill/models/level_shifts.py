"""Detect sustained level shifts in time series using binary segmentation."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugemill.operators.columns import join_null_safe
from gaugemill.operators.ordered import with_running_total
from gaugemill.operators.partitions import broadcast_if_small, split_off_large_groups
from gaugemill.operators.samples import MAX_POINTS_PER_TASK, split_series_by_length
from gaugemill.schemas import SERIES_KEYS
from gaugemill.session import truncate_lineage, materialize_iteration

# Splits are scored by the fraction of variance explained. Scores are scaled by this factor and
# rounded, so that equally good splits tie despite floating-point error.
_SCORE_SCALE = 1e12

_SEGMENT_KEYS = (*SERIES_KEYS, "segment")
_STAT_COLUMNS = ("start_ts", "end_ts", "n_points", "mean")
_SEGMENT_ARRAYS_SCHEMA = (
    "start_ts array<long>, end_ts array<long>, n_points array<long>, mean array<double>"
)


@dataclass(frozen=True)
class ShiftRule:
    """Level shift thresholds: ``min_points`` on each side and a mean change of ``min_shift``."""

    min_points: int = 24
    min_shift: float = 10.0


def detect_level_segments(
    samples: DataFrame,
    rule: ShiftRule = ShiftRule(),
    max_points_per_task: int = MAX_POINTS_PER_TASK,
) -> DataFrame:
    """Split each series at its level shifts and return one row per segment.

    Each segment is split recursively at the point that minimizes squared error (the earliest on a
    tie), provided the split satisfies ``rule``. Segments that fit in one task are processed there.
    Larger ones are split using distributed running sums until they fit.
    """
    short_series, long_series = split_series_by_length(samples, max_points_per_task)
    root_segment = F.lit(-1).cast("long")
    results = [
        _segment_in_tasks(short_series.withColumn("segment", root_segment), rule)
    ]
    oversized = (
        None if long_series is None else long_series.withColumn("segment", root_segment)
    )
    while oversized is not None:
        splits = truncate_lineage(_find_best_splits(oversized, rule))
        cut_at = F.col("cut_at")
        results.append(
            splits.where(cut_at.isNull()).select(*SERIES_KEYS, *_STAT_COLUMNS)
        )
        segment_id = F.when(F.col("timestamp") >= cut_at, cut_at).otherwise(
            F.col("segment")
        )
        shifts = broadcast_if_small(splits.where(cut_at.isNotNull()))
        subsegments = materialize_iteration(
            join_null_safe(oversized, shifts, _SEGMENT_KEYS).select(
                *SERIES_KEYS, "timestamp", "value", segment_id.alias("segment")
            )
        )
        small_segments, oversized = split_off_large_groups(
            subsegments, _SEGMENT_KEYS, max_points_per_task
        )
        results.append(_segment_in_tasks(small_segments, rule))
    return reduce(DataFrame.unionByName, results)


def _segment_in_tasks(points: DataFrame, rule: ShiftRule) -> DataFrame:
    @F.pandas_udf(_SEGMENT_ARRAYS_SCHEMA)
    def segment_series(time_arrays: pd.Series, value_arrays: pd.Series) -> pd.DataFrame:
        rows = []
        for times, values in zip(time_arrays, value_arrays, strict=True):
            bounds = _segment_bounds(values, rule)
            starts, lengths = bounds[:-1], np.diff(bounds)
            means = np.add.reduceat(values, starts) / lengths
            rows.append((times[starts], times[bounds[1:] - 1], lengths, means))
        return pd.DataFrame(rows, columns=_STAT_COLUMNS)

    sorted_points = F.sort_array(F.collect_list(F.struct("timestamp", "value")))
    return (
        points.groupBy(*_SEGMENT_KEYS)
        .agg(sorted_points.alias("points"))
        .select(
            *SERIES_KEYS,
            segment_series("points.timestamp", "points.value").alias("segments")
        )
        .select(*SERIES_KEYS, "segments.*")
        .select(*SERIES_KEYS, F.inline(F.arrays_zip(*_STAT_COLUMNS)))
    )


def _segment_bounds(values: np.ndarray, rule: ShiftRule) -> np.ndarray:
    """Return the start index of each final segment, followed by ``len(values)``."""
    bounds = [0, len(values)]
    pending = [(0, len(values))]
    while pending:
        start, end = pending.pop()
        split = _find_best_split(values[start:end], rule)
        if split is not None:
            bounds.append(start + split)
            pending += [(start, start + split), (start + split, end)]
    return np.sort(bounds)


def _find_best_split(values: np.ndarray, rule: ShiftRule) -> int | None:
    n = len(values)
    residuals = values - values.mean()
    sum_squares = np.square(residuals).sum()
    if n < 2 * rule.min_points or sum_squares == 0:
        return None
    n_left = np.arange(rule.min_points, n - rule.min_points + 1)
    cusum = np.cumsum(residuals)[n_left - 1]
    shift = cusum * n / (n_left * (n - n_left))
    best = np.argmax(np.rint(cusum * shift / sum_squares * _SCORE_SCALE))
    return int(n_left[best]) if round(abs(shift[best]), 6) >= rule.min_shift else None


def _find_best_splits(points: DataFrame, rule: ShiftRule) -> DataFrame:
    """Return each segment's stats and ``cut_at``, the first timestamp after its shift, if any."""
    segment_stats = points.groupBy(*_SEGMENT_KEYS).agg(
        F.min("timestamp").alias("start_ts"),
        F.max("timestamp").alias("end_ts"),
        F.count("*").alias("n_points"),
        F.avg("value").alias("mean"),
        (F.var_pop("value") * F.count("*")).alias("squares"),
    )
    running_totals = with_running_total(
        join_null_safe(
            points, broadcast_if_small(truncate_lineage(segment_stats)), _SEGMENT_KEYS
        ),
        _SEGMENT_KEYS,
        "timestamp",
        {
            "n_left": (F.sum, F.lit(1.0)),
            "left_offset": (F.sum, F.col("value") - F.col("mean")),
        },
    )
    n = F.col("n_points")
    n_left = F.col("n_left")
    cusum = F.col("left_offset")
    shift = cusum * n / (n_left * (n - n_left))
    score = F.rint(F.try_divide(cusum * shift, F.col("squares")) * _SCORE_SCALE)
    candidate = F.when(
        n_left.between(rule.min_points, n - rule.min_points),
        F.struct(-score, "timestamp", F.abs(shift).alias("shift")),
    )
    best = F.min(candidate)
    is_shift = F.round(best["shift"], 6) >= rule.min_shift
    return running_totals.groupBy(*_SEGMENT_KEYS, *_STAT_COLUMNS).agg(
        F.when(is_shift, best["timestamp"]).alias("cut_at")
    )
