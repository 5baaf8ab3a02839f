"""Predict which hosts will have an incident in the next hour, using past tickets as labels.

Load builds up in the hours before most incidents. The features therefore measure how far a
host's CPU and memory usage exceed their baselines, and how fast that is changing. No feature
uses data from after the example's hour, which avoids look-ahead leakage.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugemill.functions.epochs import DAY, HOUR, floor_to, hour_of_day
from gaugemill.models.host_anomalies import compute_hourly_loads

_LOADS = ("cpu", "mem")
_FEATURES = tuple(
    f"{load}_{kind}" for load in _LOADS for kind in ("excess", "surge", "rise")
)

# Loads are percentages, so a larger difference can only come from an outlier.
_MAX_DIFFERENCE = 40.0


def build_risk_examples(samples: DataFrame, incidents: DataFrame) -> DataFrame:
    """Build the features and ``label`` for each host and hour that has CPU samples.

    The label is 1 if a ticket for that host was opened in the following hour. Each load has three
    features: its ``excess`` over the past week's median for that hour of day, and the change in
    that excess from the past day (``surge``) and the previous hour (``rise``). Samples are first
    aggregated to hourly means, so a task sees 24 rows per host and day at any sampling rate.
    """
    hour = F.col("hour_start")
    host_window = Window.partitionBy("source").orderBy(hour)
    previous_hour = host_window.rangeBetween(-HOUR, -HOUR)
    baseline_window = host_window.rangeBetween(-DAY, -4 * HOUR)
    past_week = (
        Window.partitionBy("source", hour_of_day(hour))
        .orderBy(hour)
        .rangeBetween(-7 * DAY, -DAY)
    )

    hourly_df = (
        compute_hourly_loads(samples)
        .filter(F.col("cpu_avg").isNotNull())
        .repartition("source")
    )
    hourly_df = hourly_df.withColumns(
        {
            f"{load}_excess": _clipped_difference(
                F.col(f"{load}_avg"), _window_median(f"{load}_avg", past_week)
            )
            for load in _LOADS
        }
    )
    for load in _LOADS:
        excess = F.col(f"{load}_excess")
        hourly_df = hourly_df.withColumns(
            {
                f"{load}_surge": _clipped_difference(
                    excess, F.avg(excess).over(baseline_window)
                ),
                f"{load}_rise": _clipped_difference(
                    excess, F.avg(excess).over(previous_hour)
                ),
            }
        )

    positive_labels = incidents.select(
        F.col("esxhostname").alias("source"),
        (floor_to(F.unix_seconds("opened_ts"), HOUR) - HOUR).alias("hour_start"),
        F.lit(1).alias("label"),
    ).distinct()
    return hourly_df.join(positive_labels, ["source", "hour_start"], "left").select(
        "source", hour, F.coalesce("label", F.lit(0)).alias("label"), *_FEATURES
    )


def fit_risk_model(examples: DataFrame, cutoff: int) -> LogisticRegressionModel | None:
    """Fit a logistic regression on the examples whose labels were known by ``cutoff``.

    If the training set has a single class, the model predicts it with probability 1. Return None
    if the training set is empty.
    """
    training = examples.filter(F.col("hour_start") + 2 * HOUR <= cutoff).select(
        "label", *_FEATURES
    )
    if training.isEmpty():
        return None
    return LogisticRegression(regParam=1e-3, tol=1e-4, family="binomial").fit(
        _with_feature_vector(training)
    )


def score_risk(examples: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Predict ``risk``, the probability of a ticket in the next hour (0.5 without a model)."""
    if model is None:
        return examples.select(
            "source", "hour_start", "label", F.lit(0.5).alias("risk")
        )
    risk = vector_to_array("probability")[1]
    return model.transform(_with_feature_vector(examples)).select(
        "source", "hour_start", "label", risk.alias("risk")
    )


def area_under_roc(predictions: DataFrame) -> float:
    """Return the ROC AUC: the probability that a positive example outranks a negative one."""
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(predictions)


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.array(*_FEATURES)))


def _window_median(column: str, window: WindowSpec) -> Column:
    return F.percentile(column, 0.5).over(window)


def _clipped_difference(value: Column, baseline: Column) -> Column:
    """Return ``value - baseline`` clipped to +/- ``_MAX_DIFFERENCE``, or 0 if either is null."""
    difference = F.coalesce(value - baseline, F.lit(0.0))
    return F.greatest(
        F.lit(-_MAX_DIFFERENCE), F.least(F.lit(_MAX_DIFFERENCE), difference)
    )
