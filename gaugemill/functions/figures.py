"""Count, min, max and mean aggregates that can be merged across batches and tasks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INFINITY = float("inf")
_MICROS_PER_UNIT = 1_000_000

# Below this magnitude, a double scaled to micros (millionths) represents every half-micro exactly.
_FAST_ROUNDING_LIMIT = 1e9


def is_finite(value: Column) -> Column:
    """Check that a double is neither NaN nor infinite; null for null. Supports Parquet pushdown."""
    return (value > -_INFINITY) & (value < _INFINITY)


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), value)


def cut_to_long(value: Column) -> Column:
    """Truncate a double toward zero, returning null if it overflows a 64-bit integer."""
    return F.when((value >= -(2.0**63)) & (value < 2.0**63), value.cast("long"))


def stats_aggs(value: Column) -> list[Column]:
    """Aggregate to ``n``, ``n_values``, ``total``, ``min`` and ``max``; only ``n`` counts nulls."""
    return [
        F.count("*").alias("n"),
        F.count(value).alias("n_values"),
        F.sum(value).alias("total"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    ]


def merge_stats_aggs() -> list[Column]:
    """Merge partial aggregates from :func:`stats_aggs` into one row with the same schema."""
    return [
        F.sum("n").alias("n"),
        F.sum("n_values").alias("n_values"),
        F.sum("total").alias("total"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
    ]


def stats_mean() -> Column:
    """Compute the mean from :func:`stats_aggs` columns, or null if there are no values."""
    return F.try_divide("total", "n_values")


def stats_min_or_nan() -> Column:
    """Return the aggregated ``min``, or NaN if any input was NaN, which Spark sorts highest."""
    return F.when(F.isnan("max"), F.col("max")).otherwise(F.col("min"))


def min_max_avg(value: Column) -> list[Column]:
    """Aggregate to ``min``, ``max`` and ``avg``."""
    return [
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.avg(value).alias("avg"),
    ]


def reproducible_mean(value: Column) -> Column:
    """Compute a mean that is independent of row order, for statistics that are published rounded.

    Floating-point summation is order-dependent, which is enough to change a printed digit between
    reruns. Values are instead rounded to six decimals and summed exactly, and the quotient is
    built as a string so that it is rounded to a double only once. Groups with NaN, infinity or a
    sum exceeding 38 digits fall back to ``F.avg``.
    """
    micros = _to_micros(value)
    total, count = F.try_sum(micros), F.count(value)
    remainder = F.try_mod(F.abs(total), count).cast("decimal(18,0)")
    integer_part = F.try_divide(F.abs(total) - remainder, count).try_cast(
        "decimal(38,0)"
    )
    fraction = F.try_divide(remainder, count)
    mean_str = F.concat(
        F.when(total < 0, "-").otherwise(""),
        integer_part.cast("string"),
        F.substr((fraction + 1).cast("string"), F.lit(2)),
        F.lit("E-6"),
    )
    all_in_range = F.max(F.abs(value)) < 1e29
    return F.coalesce(F.when(all_in_range, mean_str.cast("double")), F.avg(value))


def _to_micros(value: Column) -> Column:
    """Convert a double to integer micros (millionths), rounding half-even on its binary value.

    Scaling by a million adds rounding error, which matters only for very large values and apparent
    ties. Those are split exactly into integer and fractional parts, and ``format_number`` rounds
    the fraction.
    """
    scaled = value * _MICROS_PER_UNIT
    rounded = F.rint(scaled)
    use_fast_path = (F.abs(value) < _FAST_ROUNDING_LIMIT) & (
        F.abs(scaled - rounded) != 0.5
    )
    integer_part = F.coalesce(cut_to_long(value), value.try_cast("decimal(30,0)"))
    fraction = F.replace(F.format_number(value % 1, 6), F.lit(".")).try_cast("long")
    return F.when(use_fast_path, rounded.cast("long")).otherwise(
        integer_part * _MICROS_PER_UNIT + fraction
    )


def format_figure(value: Column) -> Column:
    """Format a number like ``1,234.50``, rounding half-even on its binary value."""
    return F.format_number(value, 2)


def parse_figure(text: Column) -> Column:
    """Parse a string like ``1,234.50`` to a double, or null if it is invalid or non-finite."""
    stripped = F.replace(text, F.lit(","))
    is_numeric = stripped.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    return F.when(is_numeric, finite_or_null(stripped.try_cast("double")))
