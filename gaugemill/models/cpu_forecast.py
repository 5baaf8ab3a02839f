"""Forecast each host's hourly CPU usage for the next day.

Each host's model is an hour-of-day baseline plus the offset of its most recent hours from that
baseline. Both use medians, so the forecast is robust to incidents and outliers while still
following sustained level shifts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugemill.functions.epochs import DAY, HOUR, hour_of_day
from gaugemill.operators.samples import compute_hourly_host_cpu

_HOURS_PER_DAY = DAY // HOUR


def fit_forecast_models(
    samples: DataFrame,
    start: int,
    history_days: int = 30,
    min_hours: int = 48,
    recent_hours: int = 24,
) -> DataFrame:
    """Fit one model per host on the days before ``start`` (hour-aligned epoch seconds).

    ``usual`` (the baseline) and ``latest`` (the last observed mean) are indexed by hour of day.
    ``shift`` is the recent offset. Each host contributes at most ``24 * history_days`` rows.
    """
    training = samples.filter(
        F.col("timestamp").between(start - history_days * DAY, start - 1)
    )
    histories = _build_host_histories(
        compute_hourly_host_cpu(training), recent_hours
    ).filter(F.col("n_hours") >= min_hours)

    def stats_at(hour: Column) -> Column:
        return F.try_element_at("by_hour", F.pmod(hour, _HOURS_PER_DAY))

    def median_at(hour: Column) -> Column:
        return F.coalesce(stats_at(hour)["median"], F.col("overall"))

    # A week gives only seven means per hour of day, so smooth over the adjacent hours.
    hours = F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1))
    baseline = F.transform(
        hours,
        lambda hour: (median_at(hour - 1) + 2 * median_at(hour) + median_at(hour + 1))
        / 4,
    )
    residuals = F.sort_array(
        F.transform(
            "recent", lambda obs: obs["avg"] - F.col("usual")[obs["hour_of_day"]]
        )
    )
    return histories.withColumn("usual", baseline).select(
        "source",
        "usual",
        residuals[F.shiftright(F.size("recent"), 1)].alias("shift"),
        F.transform(hours, lambda hour: stats_at(hour)["latest"]).alias("latest"),
    )


def forecast_day(models: DataFrame, start: int) -> DataFrame:
    """Return the model ``forecast`` and seasonal ``naive`` forecast for 24 hours from ``start``."""
    hours = F.sequence(F.lit(start).cast("long"), F.lit(start + DAY - 1), F.lit(HOUR))
    hour = hour_of_day(F.col("hour_start"))
    return models.withColumn("hour_start", F.explode(hours)).select(
        "source",
        "hour_start",
        F.col("latest")[hour].alias("naive"),
        (F.col("usual")[hour] + F.col("shift")).alias("forecast"),
    )


def backtest(models: DataFrame, samples: DataFrame, start: int) -> DataFrame:
    """Join the 24-hour forecast from ``start`` to the ``actual`` hourly means, where available."""
    test_samples = samples.filter(F.col("timestamp").between(start, start + DAY - 1))
    return (
        forecast_day(models, start)
        .join(compute_hourly_host_cpu(test_samples), ["source", "hour_start"], "left")
        .select(
            "source", "hour_start", F.col("avg").alias("actual"), "naive", "forecast"
        )
    )


def mean_absolute_errors(backtest_df: DataFrame) -> dict[str, float | None]:
    """Return the MAE of ``forecast`` and ``naive`` over the hours where both can be evaluated."""
    errors = (
        F.avg(F.abs(F.col(name) - F.col("actual"))).alias(name)
        for name in ("forecast", "naive")
    )
    return backtest_df.dropna(subset=["actual", "naive"]).agg(*errors).first().asDict()


def _build_host_histories(hourly_cpu: DataFrame, recent_hours: int) -> DataFrame:
    """Aggregate each host's median and latest mean ``by_hour`` of day, and its ``recent`` means."""
    recency_rank = F.row_number().over(
        Window.partitionBy("source").orderBy(F.desc("hour_start"))
    )
    per_hour_of_day = (
        hourly_cpu.withColumn("hour_of_day", hour_of_day(F.col("hour_start")))
        .withColumn(
            "recent",
            F.when(recency_rank <= recent_hours, F.struct("hour_of_day", "avg")),
        )
        .groupBy("source", "hour_of_day")
        .agg(
            F.count("*").alias("n"),
            F.median("avg").alias("median"),
            F.max_by("avg", "hour_start").alias("latest"),
            F.collect_list("recent").alias("recent"),
        )
    )
    entries = F.collect_list(F.struct("hour_of_day", F.struct("median", "latest")))
    return per_hour_of_day.groupBy("source").agg(
        F.sum("n").alias("n_hours"),
        F.median("median").alias("overall"),
        F.map_from_entries(entries).alias("by_hour"),
        F.flatten(F.collect_list("recent")).alias("recent"),
    )
