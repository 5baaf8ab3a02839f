"""As-of join: match each row to the change log entry in effect at the row's timestamp."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugemill.functions.epochs import floor_to
from gaugemill.operators.ordered import with_running_total


def join_as_of(
    df: DataFrame,
    key: str,
    time: Column,
    change_log: DataFrame,
    slice_length: int,
    max_changes_per_slice: int = 100,
) -> DataFrame:
    """Add ``entry`` from the latest ``change_log`` row with the same key at or before ``time``.

    ``change_log`` has the columns ``key``, ``time`` and ``entry``; ties on key and time resolve to
    the greatest entry. Times must be non-null integers in the same unit. Each input row is
    returned exactly once, with a null entry if unmatched. ``df`` is scanned more than once.

    Usually a key changes only a few times per time slice. Rows are then joined to validity
    intervals, and need no shuffle if those are small enough to broadcast. Bursts of changes would
    make that join quadratic, so in that case the log is unioned with the rows and sorted instead.
    """
    timed = df.withColumns({"_time": time, "_row_slice": floor_to(time, slice_length)})
    changes = (
        change_log.filter(F.col("key").isNotNull())
        .groupBy(F.col("key").alias("_key"), F.col("time").alias("_from"))
        .agg(F.max("entry").alias("entry"))
        .withColumn("_period_slice", floor_to(F.col("_from"), slice_length))
    )
    slice_counts = changes.groupBy("_key", "_period_slice").count()
    is_sparse = slice_counts.filter(F.col("count") > max_changes_per_slice).isEmpty()
    join_strategy = _join_by_time_slices if is_sparse else _join_by_sorting
    return join_strategy(timed, key, changes).select(*df.columns, "entry")


def _join_by_sorting(timed: DataFrame, key: str, changes: DataFrame) -> DataFrame:
    # Double the timestamps so each entry sorts just before the rows with the same timestamp.
    entries = changes.select(
        F.col("_key").alias(key),
        (2 * F.col("_from")).alias("_order"),
        F.struct("_from", "entry").alias("_change"),
    )
    combined = timed.withColumn("_order", 2 * F.col("_time") + 1).unionByName(
        entries, allowMissingColumns=True
    )
    return (
        with_running_total(
            combined, [key], "_order", {"_latest": (F.max, F.col("_change"))}
        )
        .filter(F.col("_time").isNotNull())
        .withColumn("entry", F.col("_latest.entry"))
    )


def _join_by_time_slices(timed: DataFrame, key: str, changes: DataFrame) -> DataFrame:
    """Range-join rows to their slice's changes and the entry carried over from earlier slices."""
    used_slices = timed.select(
        F.col(key).alias("_key"), F.col("_row_slice").alias("_period_slice")
    )

    preceding_slices = (
        Window.partitionBy("_key")
        .orderBy("_period_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = (
        used_slices.distinct()
        .unionByName(changes, allowMissingColumns=True)
        .groupBy("_key", "_period_slice")
        .agg(F.max_by("entry", "_from").alias("entry"))
        .withColumn("entry", F.last("entry", ignorenulls=True).over(preceding_slices))
        .withColumn("_from", F.col("_period_slice") - 1)
    )
    slice_window = Window.partitionBy("_key", "_period_slice").orderBy("_from")
    intervals = forward_filled.unionByName(changes).withColumn(
        "_until", F.lead("_from").over(slice_window)
    )

    # The null-safe comparison reshuffles the intervals, which lets Spark split a skewed slice.
    join_conditions = [
        F.col(key) == F.col("_key"),
        F.col("_row_slice").eqNullSafe(F.col("_period_slice")),
        F.col("_time") >= F.col("_from"),
        F.col("_until").isNull() | (F.col("_time") < F.col("_until")),
    ]
    return timed.join(intervals, join_conditions, "left")
