"""Data quality audits of the archive. All functions take flattened samples."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugemill.functions.epochs import folder_parts, is_valid_epoch
from gaugemill.functions.figures import finite_or_null, is_finite
from gaugemill.operators.samples import (
    filter_valid_timestamps,
    hour_start,
    has_series_key,
)
from gaugemill.schemas import (
    DAY_PARTITION_COLUMNS,
    HOUR_PARTITION_COLUMNS,
    SERIES_KEYS,
    TAGS,
    VALUE,
)

_LOCATION_TAGS = ("vcenter", "dcname", "clustername", "source")


def summarize_partitions(samples: DataFrame) -> DataFrame:
    """Profile each hourly partition and count the rows whose event time falls outside it."""
    timestamp = F.col("timestamp")
    in_wrong_partition = reduce(
        or_,
        (F.col(name) != expected for name, expected in folder_parts(timestamp).items()),
    )
    return samples.groupBy(*HOUR_PARTITION_COLUMNS).agg(
        F.count("*").alias("n"),
        F.count(VALUE).alias("n_values"),
        F.count_distinct("name").alias("n_names"),
        F.min(timestamp).alias("first_ts"),
        F.max(timestamp).alias("last_ts"),
        F.count_if(F.when(is_valid_epoch(timestamp), in_wrong_partition)).alias(
            "n_misfiled"
        ),
    )


def audit_delivery_quality(samples: DataFrame) -> DataFrame:
    """Count duplicates and rows with missing or invalid fields per collector and delivery day."""
    value = F.col(VALUE)
    sample_counts = samples.groupBy(
        "timestamp", "name", *TAGS, *DAY_PARTITION_COLUMNS
    ).agg(
        F.count("*").alias("copies"),
        F.count_if(value.isNull()).alias("n_no_value"),
        F.count_if(~is_finite(value)).alias("n_not_finite"),
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    return sample_counts.groupBy(
        F.col("host").alias("collector"), *DAY_PARTITION_COLUMNS
    ).agg(
        F.sum("copies").alias("n"),
        count_rows_where(F.col("name").isNull() | (F.col("name") == "")).alias(
            "n_no_name"
        ),
        count_rows_where(reduce(or_, map(F.isnull, _LOCATION_TAGS))).alias(
            "n_no_place"
        ),
        F.sum("n_no_value").alias("n_no_value"),
        F.sum("n_not_finite").alias("n_not_finite"),
        count_rows_where(~is_valid_epoch(F.col("timestamp"))).alias("n_bad_time"),
        F.sum(F.col("copies") - 1).alias("n_repeats"),
    )


def reconcile(archived: DataFrame, streamed: DataFrame) -> DataFrame:
    """Count matching, mismatched, stream-only and archive-only samples per metric and hour.

    Samples are compared by their maximum finite value in each input. The inputs are unioned and
    grouped instead of joined, which needs one shuffle and collapses duplicates map-side.
    """

    def prepare_input(samples: DataFrame, is_streamed: bool) -> DataFrame:
        valid_samples = filter_valid_timestamps(samples).filter(has_series_key())
        value = finite_or_null(F.col(VALUE))
        return valid_samples.select(
            *SERIES_KEYS,
            "timestamp",
            value.alias("value"),
            F.lit(is_streamed).alias("live")
        )

    is_streamed, value = F.col("live"), F.col("value")
    per_sample = (
        prepare_input(archived, is_streamed=False)
        .unionByName(prepare_input(streamed, is_streamed=True))
        .groupBy(*SERIES_KEYS, "timestamp")
        .agg(
            F.bool_or(is_streamed).alias("streamed"),
            F.bool_or(~is_streamed).alias("archived"),
            F.max(F.when(is_streamed, value))
            .eqNullSafe(F.max(F.when(~is_streamed, value)))
            .alias("equal"),
        )
    )
    in_both = F.col("streamed") & F.col("archived")
    return per_sample.groupBy("name", hour_start()).agg(
        F.count_if(in_both & F.col("equal")).alias("n_same"),
        F.count_if(in_both & ~F.col("equal")).alias("n_different"),
        F.count_if(~F.col("archived")).alias("n_stream_only"),
        F.count_if(~F.col("streamed")).alias("n_archive_only"),
    )
