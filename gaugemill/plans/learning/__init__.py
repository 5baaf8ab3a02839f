"""Plans that train models on the archive, save them and apply them."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugemill.functions.epochs import epoch_seconds
from gaugemill.models import cpu_forecast, host_anomalies, load_profiles
from gaugemill.models.clipping import fit_clipped_baselines
from gaugemill.models.incident_risk import (
    area_under_roc,
    fit_risk_model,
    build_risk_examples,
    score_risk,
)
from gaugemill.models.level_shifts import detect_level_segments
from gaugemill.models.memory_trend import fit_memory_trends
from gaugemill.schemas import MEMORY_METRICS
from gaugemill.session import truncate_lineage, new_work_dir
from gaugemill.sinks.folders import save
from gaugemill.sinks.run_report import report_run_metrics
from gaugemill.sources.tables import (
    read_archived_samples,
    read_table,
    read_samples_for_shuffle,
)


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' baseline level and spread, clipping outliers until convergence."""
    return fit_clipped_baselines(read_samples_for_shuffle(spark, data_dir))


def level_shift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each memory series at sustained level shifts."""
    samples = read_samples_for_shuffle(spark, data_dir)
    return detect_level_segments(samples.filter(F.col("name").isin(*MEMORY_METRICS)))


def memory_trend(
    spark: SparkSession, data_dir: str, report_time: str = "2021-11-02"
) -> DataFrame:
    """Estimate memory growth and days until memory runs low for each host and guest."""
    return fit_memory_trends(
        read_samples_for_shuffle(spark, data_dir), epoch_seconds(report_time)
    )


def host_profile_clusters(
    spark: SparkSession, data_dir: str, groups: int = 5
) -> DataFrame:
    """Cluster hosts by daily CPU profile, save the centroids and return the centroid distances."""
    profiles = load_profiles.build_daily_profiles(
        read_archived_samples(spark, data_dir)
    )
    clustered = load_profiles.cluster_profiles(profiles, groups)
    centroids = save(
        load_profiles.compute_centroids(clustered), new_work_dir(spark, "load-profiles")
    )
    return load_profiles.compute_centroid_distances(clustered, centroids)


def host_cpu_forecast(
    spark: SparkSession, data_dir: str, day: str = "2021-11-01"
) -> DataFrame:
    """Forecast each host's hourly CPU usage for a day and backtest against the actual values."""
    work_dir = new_work_dir(spark, "cpu-forecast")
    samples = read_archived_samples(spark, data_dir)
    start_ts = epoch_seconds(day)
    models = save(
        cpu_forecast.fit_forecast_models(samples, start_ts), f"{work_dir}/models"
    )
    backtest_df = save(
        cpu_forecast.backtest(models, samples, start_ts), f"{work_dir}/forecast"
    )
    report_run_metrics(
        spark,
        work_dir,
        "mean_absolute_errors",
        cpu_forecast.mean_absolute_errors(backtest_df),
    )
    return backtest_df


def host_anomaly_scores(
    spark: SparkSession, data_dir: str, score_from: str = "2021-11-01"
) -> DataFrame:
    """Fit a joint CPU and memory model per host and score anomalies from ``score_from`` onward."""
    samples = read_archived_samples(spark, data_dir)
    cutoff_ts = epoch_seconds(score_from)
    fitted_models = host_anomalies.fit_load_models(samples, cutoff_ts)
    models = save(fitted_models, new_work_dir(spark, "load-models"))
    return host_anomalies.score_loads(samples, models, cutoff_ts)


def incident_risk(
    spark: SparkSession, data_dir: str, score_from: str = "2021-10-31"
) -> DataFrame:
    """Train on past incidents and score each host's hourly risk from ``score_from`` onward."""
    work_dir = new_work_dir(spark, "incident-risk")
    cutoff_ts = epoch_seconds(score_from)
    incidents = read_table(spark, data_dir, "host_incidents")
    examples = truncate_lineage(
        build_risk_examples(read_archived_samples(spark, data_dir), incidents)
    )
    if model := fit_risk_model(examples, cutoff_ts):
        model.save(f"{work_dir}/model")
        model = LogisticRegressionModel.load(f"{work_dir}/model")
    scored_df = score_risk(examples.filter(F.col("hour_start") >= cutoff_ts), model)
    report_run_metrics(
        spark, work_dir, "held_out", {"area_under_roc": area_under_roc(scored_df)}
    )
    return scored_df
