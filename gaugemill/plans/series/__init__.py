"""Time series reports on the archived samples."""

from pyspark.sql import DataFrame, SparkSession

from gaugemill.functions.epochs import epoch_seconds
from gaugemill.operators.partitions import estimate_sample_tasks
from gaugemill.operators.samples import series_points
from gaugemill.reports import moving, series
from gaugemill.sources.tables import read_table, read_samples_for_shuffle


def series_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series for long-range charts, preserving peaks and troughs."""
    return series.downsample_for_chart(
        _load_series_points(spark, data_dir, gather_seconds=series.CHART_BUCKET_SECONDS)
    )


def series_catalog(
    spark: SparkSession, data_dir: str, report_day: str = "2021-11-01"
) -> DataFrame:
    """List each series with its time range, typical interval, latest value and staleness."""
    return series.series_catalog(
        _load_series_points(spark, data_dir), epoch_seconds(report_day)
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collection outages: gaps much longer than a series' typical sampling interval."""
    return series.series_gaps(_load_series_points(spark, data_dir))


def series_hourly_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular series to a common hourly grid, filling short gaps."""
    return series.resample_to_grid(_load_series_points(spark, data_dir))


def series_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's trailing three-hour mean and maximum, and its rate of change."""
    num_tasks = estimate_sample_tasks(read_table(spark, data_dir, "metric_archive"))
    return moving.compute_rolling_stats(
        _load_series_points(spark, data_dir, gather_series=True), tasks=num_tasks
    )


def series_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' exponential moving average with a one-hour half-life."""
    return moving.compute_ema(_load_series_points(spark, data_dir))


def series_flatlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stuck counters that keep reporting the same value."""
    return series.find_flatlines(_load_series_points(spark, data_dir))


def time_weighted_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily usage and coverage per series, time-weighted to correct for uneven sampling."""
    return series.compute_daily_time_weighted_stats(
        _load_series_points(spark, data_dir)
    )


def saturation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of sustained CPU or memory saturation for each host or guest."""
    return series.saturation_episodes(_load_series_points(spark, data_dir))


def _load_series_points(
    spark: SparkSession, data_dir: str, **layout: bool | int
) -> DataFrame:
    return series_points(read_samples_for_shuffle(spark, data_dir), **layout)
