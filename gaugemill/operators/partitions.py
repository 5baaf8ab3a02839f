"""Partition sizing and skew handling, to avoid idle cores and oversized groups."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugemill.operators.columns import join_null_safe
from gaugemill.session import SAMPLE_BYTES_PER_TASK, truncate_lineage

_SMALL_SPLIT_BYTES = 2 * 1024 * 1024
_MAX_BROADCAST_BYTES = 10 * 1024 * 1024

# Grouping this many samples takes a few hundred MB. A lower limit means more passes over the files.
_MAX_ROWS_PER_SCAN_TASK = 2_000_000

# A partition is skewed if it exceeds both this multiple of the mean size and the row count below.
_SKEW_FACTOR = 1.5
_SMALL_PARTITION_ROWS = 100_000


def scanned_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a file scan, in bytes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_sample_tasks(samples: DataFrame) -> int | None:
    """Estimate the task count for a file scan of samples; return None if one per core is enough."""
    num_tasks = scanned_bytes(samples) // SAMPLE_BYTES_PER_TASK
    return (
        num_tasks
        if num_tasks > samples.sparkSession.sparkContext.defaultParallelism
        else None
    )


def count_scan_rows(rows: DataFrame) -> tuple[int, int]:
    """Return a file scan's total and maximum per-task row counts without reading any columns."""
    task_counts = rows.groupBy(F.spark_partition_id()).count()
    total_rows, max_task_rows = task_counts.agg(F.sum("count"), F.max("count")).first()
    return total_rows or 0, max_task_rows or 0


def split_scan_into_passes(rows: DataFrame, max_task_rows: int) -> list[DataFrame]:
    """Split a Parquet scan into disjoint passes to limit the number of rows per task.

    Spark never splits a row group, and a typical 128 MB one holds tens of millions of samples.
    Each of the n passes decodes the row group again in batches and keeps only every nth row.
    """
    num_passes = math.ceil(max_task_rows / _MAX_ROWS_PER_SCAN_TASK)
    if num_passes <= 1:
        return [rows]
    pass_index = rows.metadataColumn("_metadata")["row_index"] % num_passes
    return [rows.filter(pass_index == i) for i in range(num_passes)]


def repartition_small_scan(rows: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Repartition a file scan across all cores only if it is too small for Spark to split.

    ``size_bytes`` is required for streaming DataFrames, which have no size estimate.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = scanned_bytes(rows) if size_bytes is None else size_bytes
    return (
        rows.repartition(num_cores)
        if size_bytes < num_cores * _SMALL_SPLIT_BYTES
        else rows
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed DataFrame if its measured size is within the limit.

    A checkpoint inherits the size estimate of its source data. Without the hint, a join would
    therefore first shuffle the large side by join key, causing skew on hot keys.
    """
    json_bytes = (
        rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return F.broadcast(rows) if json_bytes <= _MAX_BROADCAST_BYTES else rows


def split_off_large_groups(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups of at most ``max_rows`` rows and larger groups (None if absent).

    This lets a job process each small group in a single task and distribute only the large ones.
    """
    group_sizes = rows.groupBy(*keys).count()
    hot_keys = truncate_lineage(
        group_sizes.filter(F.col("count") > max_rows).select(*keys)
    )
    if hot_keys.isEmpty():
        return rows, None
    hot_keys = broadcast_if_small(hot_keys)
    return join_null_safe(rows, hot_keys, keys, "anti"), join_null_safe(
        rows, hot_keys, keys, "semi"
    )


def split_off_skewed_partitions(
    rows: DataFrame, num_partitions: int, partition_cols: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those in balanced partitions and those in skewed ones (None if absent).

    Partitions match ``repartition(num_partitions, *partition_cols)``. Skewed partitions are
    separated whole, so no group is split. Counting per partition rather than per group keeps the
    shuffle minimal regardless of key cardinality.
    """
    partition_id = F.pmod(F.hash(*partition_cols), F.lit(num_partitions))
    sizes = dict(rows.groupBy(partition_id).count().collect())
    threshold = max(
        _SKEW_FACTOR * sum(sizes.values()) / num_partitions, _SMALL_PARTITION_ROWS
    )
    skewed_ids = [index for index, size in sizes.items() if size > threshold]
    if not skewed_ids:
        return rows, None
    return rows.filter(~partition_id.isin(skewed_ids)), rows.filter(
        partition_id.isin(skewed_ids)
    )
