"""Exact order statistics for groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugemill.functions.epochs import floor_div
from gaugemill.operators.columns import join_null_safe
from gaugemill.operators.partitions import split_off_large_groups

Rank = Callable[[Column], Column]

# Bins per power of two in the coarse and fine histograms.
_COARSE_BINS = 2.0**4
_FINE_BINS = 2.0**24

# Shifts log2 of the smallest double above zero, so applying the value's sign preserves bin order.
_LOG_OFFSET = 1100


def percentile_rank(percent: int) -> Rank:
    """Return the rank function ``ceil(n * percent / 100)``. At 50 it selects the lower median."""
    return lambda n: floor_div(n * percent + 99, 100)


def upper_middle_rank(n: Column) -> Column:
    """Return the rank of the median, using the upper median when ``n`` is even."""
    return floor_div(n, 2) + 1


def compute_values_at_ranks(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    conditions: Mapping[str, Column] | None = None,
    max_rows_per_task: int = 100_000,
) -> DataFrame:
    """Return each group's size ``n`` and its values at the given 1-based ascending ranks.

    ``ranks`` maps each output column to a function of ``n``. ``conditions`` adds columns that
    count matching rows. ``value_col`` must contain finite numbers. ``rows`` is read more than
    once, so checkpoint it if it is expensive to compute or contains floating-point means, whose
    last digits are nondeterministic.

    Groups that fit in one task are sorted. Larger groups use histogram-based selection.
    """
    small_groups, large_groups = split_off_large_groups(rows, keys, max_rows_per_task)
    small_results = _select_ranks_by_sorting(
        small_groups, keys, value_col, ranks, conditions or {}
    )
    if large_groups is None:
        return small_results
    return small_results.unionByName(
        _select_ranks_by_histograms(
            large_groups, keys, value_col, ranks, conditions or {}
        )
    )


def _select_ranks_by_sorting(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    conditions: Mapping[str, Column],
) -> DataFrame:
    rank_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = rows.withColumns(
        {
            "_rank": F.row_number().over(rank_window),
            "_size": F.count("*").over(group_window),
        }
    )
    return ranked_df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        *(
            F.max(
                F.when(F.col("_rank") == rank(F.col("_size")), F.col(value_col))
            ).alias(name)
            for name, rank in ranks.items()
        ),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )


def _select_ranks_by_histograms(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Find the value at each rank without shuffling a whole group to one task.

    Rows are first counted per distinct value. A coarse logarithmic histogram locates each rank's
    bin, a fine histogram narrows it to values that share seven significant digits, and only those
    values are sorted. Every step uses partial aggregation before its shuffle.
    """
    count_conditions = {"n": F.lit(True), **conditions}
    binned_df = (
        rows.groupBy(*keys, F.col(value_col).alias("_value"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .withColumns({"_coarse": _log_bin(_COARSE_BINS), "_fine": _log_bin(_FINE_BINS)})
    )
    group_window = Window.partitionBy(*keys)
    target_ranks = F.create_map(
        *(
            expr
            for name, rank in ranks.items()
            for expr in (F.lit(name), rank(F.col("_all.n")))
        )
    )
    coarse_histogram = (
        binned_df.groupBy(*keys, "_coarse")
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
        .withColumn(
            "_all",
            F.struct(
                *(
                    F.sum(name).over(group_window).alias(name)
                    for name in count_conditions
                )
            ),
        )
        .select("*", F.explode(target_ranks).alias("_label", "_rank"))
    )
    rank_bins = _find_rank_bin(coarse_histogram, keys, "_coarse")
    for parent_bin, child_bin in (("_coarse", "_fine"), ("_fine", "_value")):
        histogram = (
            join_null_safe(binned_df, rank_bins, [*keys, parent_bin])
            .groupBy(*keys, "_all", "_label", "_rank", child_bin)
            .agg(F.sum("n").alias("n"))
        )
        rank_bins = _find_rank_bin(histogram, keys, child_bin)
    rank_values = rank_bins.groupBy(*keys, "_all").agg(
        *(
            F.max(F.when(F.col("_label") == name, F.col("_value"))).alias(name)
            for name in ranks
        )
    )
    return rank_values.select(
        *keys, "_all.n", *ranks, *(f"_all.{name}" for name in conditions)
    )


def _log_bin(bins_per_doubling: float) -> Column:
    """Return a logarithmic bin index that is monotonically non-decreasing in ``_value``."""
    value = F.col("_value")
    magnitude = F.floor(
        (F.log2(F.abs(value.cast("double"))) + _LOG_OFFSET) * bins_per_doubling
    )
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _find_rank_bin(
    histogram: DataFrame, keys: Sequence[str], bin_col: str
) -> DataFrame:
    """Select the bin containing ``_rank`` per group and label, making the rank relative to it."""
    cumulative_window = (
        Window.partitionBy(*keys, "_label")
        .orderBy(bin_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_count = F.sum("n").over(cumulative_window) - F.col("n")
    return (
        histogram.withColumn("_rank", F.col("_rank") - preceding_count)
        .filter(F.col("_rank").between(1, F.col("n")))
        .select(*keys, "_all", "_label", "_rank", bin_col)
    )
