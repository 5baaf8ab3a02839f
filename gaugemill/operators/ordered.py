"""Skew-tolerant ordered operators: lag/lead, run detection and running totals per key.

A window partitioned only by key sorts all of that key's rows in one task, which is a bottleneck
for hot keys. These operators split the ordering range into slices, process each key and slice
independently, and then merge results using one or two boundary rows per slice.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugemill.functions.epochs import DAY, floor_to
from gaugemill.session import get_shuffle_partition_count

Aggregate = Callable[[Column], Column]

SLICE_COLUMNS = ("_slice_hash", "_slice")


def sliced(
    rows: DataFrame, keys: Sequence[str], start: Column, tasks: int | None = None
) -> DataFrame:
    """Repartition by key and slice for windows and aggregations on ``SLICE_COLUMNS`` then ``keys``.

    Spark sorts on a prefix of the first partition column. Keys are strings with long common
    prefixes, so a leading hash avoids most full string comparisons. If ``tasks`` is not set,
    Spark chooses the partition count.
    """
    # Joining on a nullable slice would add a filter to one side and prevent shuffle reuse.
    sliced_df = rows.withColumn("_slice", F.coalesce(start, F.lit(0)))
    sliced_df = sliced_df.repartition(*([tasks] if tasks else []), *keys, "_slice")
    return sliced_df.withColumn("_slice_hash", F.xxhash64(*keys, "_slice"))


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
    slice_length: int = DAY,
) -> DataFrame:
    """Add a ``previous`` struct with the ``timestamp`` and ``columns`` of the key's preceding row.

    The lookback is unbounded. Timestamps must be unique within a key.
    """
    return _with_neighbour(rows, keys, columns, slice_length, looks_back=True)


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
    slice_length: int = DAY,
) -> DataFrame:
    """Add a ``next`` struct from the key's following row. See :func:`with_previous`."""
    return _with_neighbour(rows, keys, columns, slice_length, looks_back=False)


def _with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    length: int,
    looks_back: bool,
) -> DataFrame:
    ts = F.col("timestamp")
    output_col, order = ("previous", ts) if looks_back else ("next", -ts)
    lag_cols = ("timestamp", *columns)
    sliced_df = sliced(rows, keys, floor_to(ts, length))

    def with_lag(df: DataFrame, window: WindowSpec, prefix: str = "") -> DataFrame:
        lagged = F.struct(
            *(F.lag(prefix + col).over(window).alias(col) for col in lag_cols)
        )
        neighbour = F.when(
            F.col(output_col)["timestamp"].isNotNull(), F.col(output_col)
        )
        return df.withColumn(output_col, lagged).select(
            *rows.columns, neighbour.alias(output_col)
        )

    interior_rows = with_lag(
        sliced_df, Window.partitionBy(*SLICE_COLUMNS, *keys).orderBy(order)
    )
    boundaries = sliced_df.groupBy(*keys, "_slice").agg(
        *(F.min_by(col, order).alias(col) for col in rows.columns if col not in keys),
        *(F.max_by(col, order).alias(f"_closing_{col}") for col in lag_cols),
    )
    first_rows = with_lag(
        boundaries, Window.partitionBy(*keys).orderBy(order), "_closing_"
    )
    return interior_rows.filter(F.col(output_col).isNotNull()).unionByName(first_rows)


def runs(
    rows: DataFrame,
    keys: Sequence[str],
    state_col: str,
    min_points: int = 1,
    max_gap: int | None = None,
    measures: Mapping[str, Aggregate] | None = None,
    slice_length: int = DAY,
) -> DataFrame:
    """Return one row per run of a key's consecutive rows with the same state (gaps and islands).

    Timestamps must be unique within a key. A gap larger than ``max_gap`` starts a new run, and
    runs with fewer than ``min_points`` rows are dropped.

    The output has the keys, ``state_col``, ``start_ts``, ``end_ts``, ``n_points``,
    ``previous_state`` (the preceding run's state) and ``next_ts`` (the following run's start).
    ``measures`` maps additional columns to aggregates, which must be able to re-aggregate their
    own partial results, such as ``sum`` or ``max``.
    """
    measures = {
        "start_ts": F.min,
        "end_ts": F.max,
        "n_points": F.sum,
        **(measures or {}),
    }
    ts = F.col("timestamp")
    single_row_runs = sliced(rows, keys, floor_to(ts, slice_length)).withColumns(
        {
            "start_ts": ts,
            "end_ts": ts,
            "n_points": F.lit(1),
            "previous_state": F.lit(None),
            "next_ts": F.lit(None),
            "_open_start": F.lit(True),
        }
    )
    partial_runs = _merge_partial_runs(
        single_row_runs, [*SLICE_COLUMNS, *keys], state_col, max_gap, measures
    )
    is_boundary = F.col("_open_start") | F.col("next_ts").isNull()
    has_min_points = F.col("n_points") >= min_points
    # Only a slice's first and last runs can merge across slices. Interior runs are already final.
    candidates = partial_runs.filter(is_boundary | has_min_points).withColumn(
        "_slice", F.when(~is_boundary, F.col("_slice"))
    )
    merged_runs = _merge_partial_runs(
        candidates, [*keys, "_slice"], state_col, max_gap, measures
    ).filter(has_min_points)
    return merged_runs.select(*keys, state_col, *measures, "previous_state", "next_ts")


def _merge_partial_runs(
    partial_runs: DataFrame,
    partition_cols: Sequence[str],
    state_col: str,
    max_gap: int | None,
    measures: Mapping[str, Aggregate],
) -> DataFrame:
    """Merge adjacent partial runs. Only those with ``_open_start`` can extend the preceding run."""
    window = Window.partitionBy(*partition_cols).orderBy("start_ts")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_open = F.col("_open_start")
    previous_state = F.lag(state_col).over(window)
    gap = F.col("start_ts") - F.lag("end_ts").over(window)
    continues_run = (
        is_open & gap.isNotNull() & F.col(state_col).eqNullSafe(previous_state)
    )
    if max_gap is not None:
        continues_run &= gap <= max_gap
    flagged_df = partial_runs.withColumns(
        {
            "_starts_run": ~continues_run,
            "_open_start": gap.isNull(),
            "previous_state": F.when(is_open, previous_state).otherwise(
                F.col("previous_state")
            ),
            "next_ts": F.coalesce("next_ts", F.lead("start_ts").over(window)),
        }
    )
    run_start = F.when(F.col("_starts_run"), F.struct("start_ts", "previous_state"))
    run = F.last(run_start, ignorenulls=True).over(cumulative_window)
    return (
        flagged_df.withColumns(
            {"_run": run["start_ts"], "previous_state": run["previous_state"]}
        )
        .groupBy(*partition_cols, "_run", state_col, "previous_state")
        .agg(
            *(agg_fn(F.col(name)).alias(name) for name, agg_fn in measures.items()),
            F.max_by("next_ts", "start_ts").alias("next_ts"),
            F.bool_or("_open_start").alias("_open_start"),
        )
    )


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    totals: Mapping[str, tuple[Aggregate, Column]],
) -> DataFrame:
    """Add running aggregates over each key's strictly preceding rows, ordered by ``order_col``.

    ``totals`` maps each output column to an aggregate (``sum``, ``min`` or ``max``) and its input.
    The outputs are null on a key's first row. Slice boundaries are quantiles of ``order_col``, so
    slices are balanced for any distribution. ``rows`` is read three times; cache it if it is
    expensive to compute.
    """
    inputs = {name: value for name, (_, value) in totals.items()}
    agg_exprs = {name: agg_fn(F.col(name)) for name, (agg_fn, _) in totals.items()}

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: expr.over(preceding_window) for name, expr in agg_exprs.items()}

    sliced_df = _with_balanced_slices(rows, order_col).withColumns(inputs)
    slice_offsets = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(aggregate_preceding(Window.partitionBy(*keys).orderBy("_slice")))
    )
    # Seed each slice with an extra row that holds the preceding slices' totals and sorts first.
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        F.asc_nulls_first(order_col)
    )
    return (
        sliced_df.unionByName(slice_offsets, allowMissingColumns=True)
        .withColumns(aggregate_preceding(slice_window))
        .filter(F.col(order_col).isNotNull())
        .drop("_slice")
    )


def _with_balanced_slices(rows: DataFrame, order_col: str) -> DataFrame:
    num_slices = max(get_shuffle_partition_count(rows.sparkSession), 2)
    probabilities = [i / num_slices for i in range(1, num_slices)]
    bounds = sorted(
        set(rows.approxQuantile(order_col, probabilities, 0.25 / num_slices))
    ) or [0.0]
    splits = [float("-inf"), *bounds, float("inf")]
    return Bucketizer(splits=splits, inputCol=order_col, outputCol="_slice").transform(
        rows
    )
