"""Tests for models and search algorithms against brute-force references and held-out data."""

import math
import random
from itertools import permutations
from statistics import fmean, pstdev

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugemill.models import cpu_forecast, incident_risk, load_profiles
from gaugemill.models.baselines import fit_baselines, find_outliers
from gaugemill.models.clipping import fit_clipped_baselines
from gaugemill.models.level_shifts import detect_level_segments
from gaugemill.plans import learning
from gaugemill.reports.correlation import correlated_hosts
from gaugemill.sources.tables import read_archived_samples
from tests.building import NAN, START, make_df, datetime_at, sample, make_samples
from tests.comparing import assert_rows, collect_rows

HOUR = 3600
DAY = 24 * HOUR
INCIDENT_SCHEMA = "esxhostname string, opened_ts timestamp"


def make_series_samples(spark, values_by_host, step=1):
    """Build one series per host, adding a lower-valued and a NaN duplicate of each sample."""
    rows = [
        sample(index * step, variant, source=host, cpu=None)
        for host, values in values_by_host.items()
        for index, value in enumerate(values)
        for variant in (value, value - 1, NAN)
    ]
    return make_samples(spark, rows)


@pytest.mark.parametrize("max_points_per_task", [1_000_000, 50])
def test_sigma_clipping_matches_reference_within_and_across_tasks(
    spark, max_points_per_task
):
    rng = random.Random(1)
    values_by_host = {
        "spiky": [rng.gauss(50, 2) for _ in range(200)] + [70.0, 200.0, -3000.0],
        "flat but for one": [0.1] * 60 + [9.0],
        "on the limit": [0.0] * 9 + [10.0],
        "single": [4.0],
        "many copies": [1.0, 2.0] * 10,
    }
    expected = []
    for host, values in values_by_host.items():
        inliers, passes = values, 0
        while True:
            mean, stddev = fmean(inliers), pstdev(inliers)
            next_inliers = [
                value for value in inliers if abs(value - mean) <= 3 * stddev + 1e-6
            ]
            if next_inliers == inliers:
                break
            inliers, passes = next_inliers, passes + 1
        expected.append(
            ("host_cpu", host, None, len(values), len(inliers), passes, mean, stddev)
        )
    assert_rows(
        fit_clipped_baselines(
            make_series_samples(spark, values_by_host), 3, max_points_per_task
        ),
        expected,
    )


@pytest.mark.parametrize("max_points_per_task", [1_000_000, 70])
def test_level_segments_match_reference_within_and_across_tasks(
    spark, max_points_per_task
):
    rng = random.Random(2)
    segment_specs = [(30, 20), (50, 60), (10, 99), (45, 58), (80, 30)]
    values_by_host = {
        "stairs": [
            rng.gauss(level, 3)
            for length, level in segment_specs
            for _ in range(length)
        ],
        "two equal cuts": [0.1] * 30 + [70.1] * 20 + [0.1] * 30,
        "just enough": [0.1] * 24 + [10.1] * 24,
        "too short": [0.0] * 24 + [90.0] * 23,
        "flat": [5.0] * 100,
    }

    def compute_sse(values):
        mean = fmean(values)
        return sum((value - mean) ** 2 for value in values)

    def find_segments(values, start_ts):
        splits = range(24, len(values) - 23)
        costs = {
            i: round(compute_sse(values[:i]) + compute_sse(values[i:]), 6)
            for i in splits
        }
        split = min(costs, key=costs.get, default=0)
        if split and round(abs(fmean(values[:split]) - fmean(values[split:])), 6) >= 10:
            return find_segments(values[:split], start_ts) + find_segments(
                values[split:], start_ts + split
            )
        return [(start_ts, start_ts + len(values) - 1, len(values), fmean(values))]

    expected = [
        ("host_cpu", host, None, *segment)
        for host, values in values_by_host.items()
        for segment in find_segments(values, START)
    ]
    result_df = detect_level_segments(
        make_series_samples(spark, values_by_host),
        max_points_per_task=max_points_per_task,
    )
    assert_rows(result_df, expected)


@pytest.mark.parametrize("hosts_per_block", [512, 3])
def test_correlated_hosts_match_brute_force_top_pairs(spark, hosts_per_block):
    rng = random.Random(3)
    loads = {
        f"h{number}": {hour: rng.uniform(0, 99) for hour in rng.sample(range(50), 38)}
        for number in range(12)
    }
    loads |= {
        duplicate_host: loads["h0"] for duplicate_host in ("￮ twin", "\U0001f600 twin")
    }
    loads["flat"] = dict.fromkeys(range(50), 5.0)
    loads["flat while others report"] = {**loads["flat"], 60: 9e4}
    loads["faint"] = {hour: 5 + hour * 1e-6 for hour in range(50)}
    loads["faint"] |= dict.fromkeys(range(99, 5000), 9e4)
    loads["brief"] = {hour: float(hour) for hour in range(23)}

    peers = {host: [] for host in loads}
    for host, peer in permutations(loads, 2):
        shared_hours = sorted(loads[host].keys() & loads[peer].keys())
        x, y = (
            [loads[source][hour] for hour in shared_hours] for source in (host, peer)
        )
        if len(shared_hours) >= 24 and min(np.ptp(x), np.ptp(y)) > 1e-6:
            peers[host].append(
                (peer, len(shared_hours), float(np.corrcoef(x, y)[0, 1]))
            )
    expected = [
        ("c", host, rank, *peer)
        for host, candidates in peers.items()
        for rank, peer in enumerate(
            sorted(candidates, key=lambda p: (-round(p[2], 9), p[0]))[:3], 1
        )
    ]
    rows = [
        sample(hour * HOUR, value, source=host, clustername=cluster)
        for host, load in loads.items()
        for hour, value in load.items()
        for cluster in ("c", None, f"alone {host}")
    ]
    assert_rows(
        correlated_hosts(make_samples(spark, rows), hosts_per_block=hosts_per_block),
        expected,
    )


def test_value_at_exactly_three_stddevs_is_not_an_outlier(spark):
    """Each host's five values have a sample standard deviation of exactly 0.06 around its mean."""
    levels = {f"h{hundredths}": hundredths for hundredths in range(100, 300)}

    def make_offset_samples(offsets):
        rows = [
            sample(day * DAY, (level + offset) / 100, source=host)
            for host, level in levels.items()
            for day, offset in enumerate(offsets)
        ]
        return make_samples(spark, rows)

    baselines = fit_baselines(make_offset_samples([-6, -6, 0, 6, 6]), START + 9 * DAY)
    outliers_df = find_outliers(make_offset_samples([18, -18, 19]), baselines)
    assert_rows(
        outliers_df.select("source", "score"), [(host, 19 / 6) for host in levels]
    )


def best_multistart_cost(profiles, num_clusters):
    rng = np.random.default_rng(0)
    best_cost = math.inf
    for _ in range(300):
        centroids = rng.choice(profiles, num_clusters, replace=False)
        for _ in range(20):
            distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [profiles[labels == cluster].mean(axis=0) for cluster in set(labels)]
            )
        best_cost = min(best_cost, distances.min(axis=1).sum())
    return best_cost


@pytest.mark.plans
def test_load_profile_clusters_are_converged_and_near_optimal(spark, data_dir):
    result_pdf = (
        learning.host_profile_clusters(spark, data_dir).sort("source").toPandas()
    )
    profiles_df = load_profiles.build_daily_profiles(
        read_archived_samples(spark, data_dir)
    ).sort("source")
    profiles = np.array([row.profile for row in profiles_df.collect()])
    assert set(result_pdf.group_id) == set(range(5))

    centroids = np.array(
        [profiles[result_pdf.group_id == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(result_pdf.distance, distances.min(axis=1))
    assert np.allclose(result_pdf.swing, np.ptp(profiles, axis=1))
    assert result_pdf.distance.sum() <= 1.25 * best_multistart_cost(profiles, 5)


@pytest.mark.parametrize(("distinct", "copies"), [(6, 6), (12, 30)])
def test_finds_five_near_optimal_clusters_despite_outliers_and_duplicates(
    spark, distinct, copies
):
    profiles = np.random.default_rng(1).normal(size=(distinct, 24))
    profiles[:2, 3] += [1e5, 1e2]
    profiles = np.concatenate([profiles, np.repeat(profiles[-1:], copies, axis=0)])
    profiles_df = make_df(
        spark, [(profile,) for profile in profiles.tolist()], "profile array<double>"
    )
    clusters = (
        load_profiles.cluster_profiles(profiles_df)
        .toPandas()
        .groupby("group_id")
        .profile
    )
    assert len(clusters) == 5
    cost = sum(
        np.stack(members).var(axis=0).sum() * len(members) for _, members in clusters
    )
    assert cost <= 1.05 * best_multistart_cost(profiles, 5)


def test_few_profile_shapes_get_one_cluster_each_regardless_of_level(spark):
    hosts = {"a": (1, 0.1), "b": (1, 33.3), "c": (0, 7), "gappy": (2, 0)}
    rows = [
        sample(hour * HOUR, slope * hour + level, source=host)
        for host, (slope, level) in hosts.items()
        for hour in range(host == "gappy", 24)
    ]
    clustered_df = load_profiles.cluster_profiles(
        load_profiles.build_daily_profiles(make_samples(spark, rows))
    )
    result_df = load_profiles.compute_centroid_distances(
        clustered_df, load_profiles.compute_centroids(clustered_df)
    )
    assert_rows(
        result_df, [("a", 23.0, 0, 0.0), ("b", 23.0, 0, 0.0), ("c", 0.0, 1, 0.0)]
    )


@pytest.mark.plans
def test_forecast_beats_naive_previous_day_baseline(spark, data_root):
    backtest_df = learning.host_cpu_forecast(spark, f"{data_root}/sf0.1")
    errors = cpu_forecast.mean_absolute_errors(backtest_df)
    assert errors["forecast"] <= 0.95 * errors["naive"]
    assert backtest_df.where(F.isnull("forecast") | F.isnan("forecast")).isEmpty()


def test_forecast_ignores_outlier_hour_and_target_day(spark):
    mornings = [day * DAY + hour * HOUR for day in range(-4, 0) for hour in range(12)]
    rows = [sample(at, 9e4 if at == -DAY else 20) for at in mornings]
    rows += [sample(0, 70), sample(-31 * DAY + 20 * HOUR, 1)]
    rows += [sample(at, 1, source="too new") for at in mornings[1:]]
    history = make_samples(spark, rows)
    backtest_df = cpu_forecast.backtest(
        cpu_forecast.fit_forecast_models(history, START), history, START
    )
    later_hours = [
        ("h1", START + h * HOUR, None, 20.0 if h < 12 else None, 20.0)
        for h in range(1, 24)
    ]
    assert_rows(backtest_df, [("h1", START, 70.0, 9e4, 20.0), *later_hours])


@pytest.mark.plans
def test_risk_model_ranks_held_out_pre_incident_hours_highest(spark, data_root):
    scored_df = learning.incident_risk(spark, f"{data_root}/sf0.1")
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.risk.between(0, 1).all()
    positive_scores, negative_scores = (
        scored_pdf.risk[scored_pdf.label == label].to_numpy() for label in (1, 0)
    )
    pairwise_auc = (positive_scores[:, None] > negative_scores).mean()
    assert len(positive_scores) >= 30
    assert pairwise_auc >= 0.8
    assert incident_risk.area_under_roc(scored_df) == pytest.approx(
        pairwise_auc, abs=0.01
    )


def test_features_never_look_ahead_and_labels_look_one_hour_ahead(spark):
    rng = random.Random(4)
    history = make_samples(
        spark,
        [
            sample(hour * HOUR + 5, rng.uniform(0, 99), name)
            for hour in range(80)
            for name in ("host_cpu", "host_mem")
        ],
    )
    tickets = [
        ("h1", datetime_at(50 * HOUR)),
        ("h1", datetime_at(51 * HOUR - 1)),
        ("H1", datetime_at(HOUR)),
    ]
    incidents = make_df(spark, [*tickets, (None, datetime_at(HOUR))], INCIDENT_SCHEMA)
    examples = incident_risk.build_risk_examples(history, incidents)
    assert_rows(
        examples.where("label = 1").select("hour_start"), [(START + 49 * HOUR,)]
    )

    cutoff = START + 60 * HOUR
    pre_cutoff_examples = incident_risk.build_risk_examples(
        history.where(F.col("timestamp") < cutoff), incidents
    )
    assert_rows(
        pre_cutoff_examples, collect_rows(examples.where(F.col("hour_start") < cutoff))
    )


def test_incident_at_cutoff_is_excluded_from_training(spark):
    history = make_samples(
        spark, [sample(hour * HOUR, hour * hour % 50) for hour in range(60)]
    )

    def fit_coefficients(*tickets):
        examples = incident_risk.build_risk_examples(
            history, make_df(spark, tickets, INCIDENT_SCHEMA)
        )
        model = incident_risk.fit_risk_model(examples, START + 50 * HOUR)
        return [model.intercept, *model.coefficients]

    assert fit_coefficients(("h1", datetime_at(50 * HOUR))) == pytest.approx(
        fit_coefficients()
    )


def test_empty_clusters_are_reinitialized(spark):
    levels = [0.0, 1.0, 10.0, 11.0, 20.0, 30.0, 31.0, 50.0]
    rows = [(str(level), [level] * 24) for level in levels]
    profiles_df = make_df(spark, rows, "source string, profile array<double>")
    initial_centroids = [[level] * 24 for level in (0.0, 10.0, 25.0, 900.0, 1000.0)]
    clustered_df = load_profiles.refine_clusters(
        profiles_df, initial_centroids, groups=5
    )
    result_df = load_profiles.compute_centroids(clustered_df).select(
        F.col("mean_profile")[0]
    )
    assert_rows(result_df, [(0.5,), (10.5,), (20.0,), (30.5,), (50.0,)])
