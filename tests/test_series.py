"""Check series reports against pure-Python references, covering bursts, long gaps and flatlines."""

import random
from collections import Counter
from datetime import UTC, datetime
from itertools import accumulate, pairwise
from statistics import fmean, median_low

import pytest

from gaugemill.reports import moving, series
from tests.building import POINT_SCHEMA, START, make_df
from tests.comparing import assert_rows, collect_rows


@pytest.fixture(scope="module")
def histories():
    rng = random.Random(11)

    def make_history(size, steps, values):
        times = accumulate(rng.choices(steps, k=size), initial=START - 3600)
        return [(time, float(rng.choice(values))) for time in times]

    irregular_steps = [1, 600, 600, 600, 3599, 3600, 10_800, 21_600, 21_601, 300_000]
    return {
        ("host_cpu", "a", "total"): make_history(300, irregular_steps, range(-20, 100)),
        ("host_cpu", "a", None): make_history(200, [1800], [0.1]),
        ("host_mem", "", None): make_history(5, [3600, 400 * 86_400], [1, 1e6]),
        ("lone", "b", ""): make_history(0, [1], [5]),
    }


@pytest.fixture
def points(spark, histories):
    return make_df(
        spark,
        [(*key, *point) for key, history in histories.items() for point in history],
        POINT_SCHEMA,
    )


def test_rolling_stats(points, histories):
    expected = []
    for key, history in histories.items():
        for previous, (time, value) in pairwise([None, *history]):
            window = [v for ts, v in history if time - 10_800 < ts <= time]
            rate = previous and (value - previous[1]) / (time - previous[0])
            expected.append(
                (*key, time, value, len(window), fmean(window), max(window), rate)
            )
    assert_rows(moving.compute_rolling_stats(points), expected)


@pytest.mark.parametrize("span", [1, 7000, 200_000])
def test_rolling_stats_over_spans_that_do_not_divide_a_day(points, histories, span):
    expected = []
    for key, history in histories.items():
        for previous, (time, value) in pairwise([None, *history]):
            window = [v for ts, v in history if time - span < ts <= time]
            rate = previous and (value - previous[1]) / (time - previous[0])
            expected.append(
                (*key, time, value, len(window), fmean(window), max(window), rate)
            )
    assert_rows(moving.compute_rolling_stats(points, span, tasks=3), expected)


def test_rolling_stats_shuffle_most_points_once(spark, monkeypatch):
    shuffled_counts = []
    original_sliced = moving.sliced

    def spy_sliced(df, *args):
        shuffled_counts.append(df.count())
        return original_sliced(df, *args)

    monkeypatch.setattr(moving, "sliced", spy_sliced)
    rows = [
        ("m", "a", None, START + offset, 1.0) for offset in range(0, 7 * 86_400, 600)
    ]
    moving.compute_rolling_stats(make_df(spark, rows, POINT_SCHEMA))
    assert shuffled_counts == [len(rows) * 9 // 8]


@pytest.mark.parametrize("half_life", [60, 3600, 30 * 86_400])
def test_exponential_moving_average(points, histories, half_life):
    expected = []
    for key, history in histories.items():
        last_time, ema = history[0]
        for time, value in history:
            decay = 0.5 ** ((time - last_time) / half_life)
            last_time = time
            ema = decay * ema + (1 - decay) * value
            expected.append((*key, time, value, ema))
    assert_rows(moving.compute_ema(points, half_life), expected)


def test_ema_of_constant_series_is_exact(points):
    smoothed_df = moving.compute_ema(points.filter("value = 0.1"))
    assert collect_rows(smoothed_df.select("smoothed").distinct()) == [(0.1,)]


def test_resample_to_grid(points, histories):
    expected = []
    for key, history in histories.items():
        expected += [
            (*key, time, value, False) for time, value in history if time % 3600 == 0
        ]
        for (start, start_value), (end, end_value) in pairwise(history):
            if end - start <= 21_600:
                for grid_time in range(start // 3600 * 3600 + 3600, end, 3600):
                    value = start_value + (end_value - start_value) * (
                        grid_time - start
                    ) / (end - start)
                    expected.append((*key, grid_time, value, True))
    assert_rows(series.resample_to_grid(points), expected)


def test_catalog_and_gaps(points, histories):
    catalog, gaps = [], []
    for key, history in histories.items():
        times = [time for time, _ in history]
        step = median_low([end - start for start, end in pairwise(times)] or [None])
        is_stale = not any(START <= time < START + 86_400 for time in times)
        catalog.append(
            (*key, len(history), times[0], times[-1], history[-1][1], step, is_stale)
        )
        for start, end in pairwise(times):
            if end - start > 3 * step:
                gaps.append((*key, start, end, step, (end - start) // step - 1))
    assert_rows(series.series_catalog(points, START), catalog)
    assert_rows(series.series_gaps(points), gaps)


def test_daily_time_weighted_stats(points, histories):
    seconds, weighted_sums = Counter(), Counter()
    for key, history in histories.items():
        for (start, value), (end, _) in pairwise([*history, (2**40, None)]):
            seconds_by_day = Counter(
                second // 86_400 for second in range(start, min(end, start + 3600))
            )
            for day, count in seconds_by_day.items():
                day_key = (*key, datetime.fromtimestamp(day * 86_400, UTC).date())
                seconds[day_key] += count
                weighted_sums[day_key] += count * value
    expected = [
        (*day_key, count, weighted_sums[day_key] / count)
        for day_key, count in seconds.items()
    ]
    assert_rows(series.compute_daily_time_weighted_stats(points), expected)


def test_flatline_spans_days_and_is_ongoing_at_series_end(points):
    end = START - 3600 + 200 * 1800
    flatlines_df = series.find_flatlines(points).filter("name = 'host_cpu'")
    assert_rows(
        flatlines_df, [("host_cpu", "a", None, START - 3600, end, 201, 0.1, True)]
    )


def test_saturation_episode_ends_at_low_value_or_long_gap(spark):
    readings = [
        (-3600, 90),
        (0, 99),
        (1, 99),
        (3602, 95),
        (3603, 95),
        (3604, 89.9),
        (3605, 95),
    ]
    names = ("host_mem", "host_net")
    rows = [
        (name, "a", None, START + offset, float(value))
        for offset, value in readings
        for name in names
    ]
    episodes_df = series.saturation_episodes(make_df(spark, rows, POINT_SCHEMA))
    assert_rows(
        episodes_df,
        [("host_mem", "a", None, START - 3600, START + 1, 3, 99.0, START, 96.0)],
    )


def test_downsampling_breaks_ties_by_earliest_timestamp(spark):
    rows = [
        ("m", "a", None, time, float(value))
        for time, value in enumerate([9, 1, 5, 1, 9])
    ]
    downsampled_df = series.downsample_for_chart(
        make_df(spark, rows, POINT_SCHEMA)
    ).drop("name", "source", "cpu", "value")
    assert_rows(
        downsampled_df,
        [
            (0, True, False, False, True),
            (1, False, False, True, False),
            (4, False, True, False, False),
        ],
    )
