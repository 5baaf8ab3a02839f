import random
from datetime import datetime
from fractions import Fraction
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from gaugemill.functions import epochs, figures
from tests.building import INFINITY, NAN, make_df
from tests.comparing import assert_rows, collect_rows


def assert_maps(spark, function, data_type, cases):
    input_df = make_df(spark, list(enumerate(cases)), f"place long, input {data_type}")
    assert_rows(
        input_df.select("place", function(F.col("input"))), enumerate(cases.values())
    )


def test_format_figure_rounds_half_even_on_binary_value(spark):
    cases = {
        0.125: "0.12",
        0.375: "0.38",
        2.675: "2.67",
        -0.001: "-0.00",
        1234.5: "1,234.50",
    }
    assert_maps(
        spark, figures.format_figure, "double", {**cases, NAN: "NaN", None: None}
    )


def test_parse_figure_accepts_only_finite_numbers(spark):
    invalid_cases = dict.fromkeys(
        ["NaN", "∞", "Infinity", "1e999", "", "5d", "0x1p3", None]
    )
    assert_maps(
        spark, figures.parse_figure, "string", {"-1,234.50": -1234.5, **invalid_cases}
    )


def test_cut_to_long_truncates_in_range_values_toward_zero(spark):
    cases = {
        20.9: 20,
        -20.9: -20,
        -(2.0**63): -(2**63),
        2.0**63: None,
        NAN: None,
        INFINITY: None,
    }
    assert_maps(spark, figures.cut_to_long, "double", cases)


@pytest.mark.parametrize("partitions", [1, 7])
def test_reproducible_mean_returns_double_nearest_to_exact_mean(spark, partitions):
    rng = random.Random(3)
    groups = [
        [0.0078125, 0.0000005, 0.0000015],
        [1e20, 1.0, -1e20],
        [-0.000001, 0.0, 0.0],
    ]
    for _ in range(300):
        magnitude, digits = 10.0 ** rng.randint(-3, 14), rng.choice([2, 7, 12])
        count = rng.randint(1, 9)
        groups.append(
            [round(rng.uniform(-magnitude, magnitude), digits) for _ in range(count)]
        )
    rows = [
        (key, value) for key, values in enumerate(groups) for value in [*values, None]
    ]
    means = (
        make_df(spark, rows, "key long, value double")
        .repartition(partitions)
        .groupBy("key")
        .agg(figures.reproducible_mean(F.col("value")))
    )
    exact = [
        sum(round(Fraction(value), 6) for value in values) / len(values)
        for values in groups
    ]
    assert sorted(collect_rows(means)) == list(enumerate(map(float, exact)))


def test_reproducible_mean_handles_non_finite_values_and_decimal_overflow(spark):
    rows = [
        (0, 1.0),
        (0, NAN),
        (1, 1.0),
        (1, -INFINITY),
        (2, 1e300),
        (2, 0.0),
        (3, None),
    ]
    df = make_df(spark, rows + [(4, 9e28)] * 2000, "key long, value double")
    means = df.groupBy("key").agg(figures.reproducible_mean(F.col("value")))
    assert_rows(means, [(0, NAN), (1, -INFINITY), (2, 5e299), (3, None), (4, 9e28)])


def test_epoch_unit_is_inferred_from_magnitude(spark):
    timestamps = [
        0,
        4102444799,
        4102444800,
        4102444799999,
        4102444800000,
        -1,
        -(2**63),
        None,
    ]
    units = ["seconds"] * 2 + ["millis"] * 2 + ["unusable"] * 3 + ["missing"]
    seconds = [0, 4102444799, 4102444, 4102444799, None, None, None, None]
    assert_maps(
        spark, epochs.epoch_unit, "long", dict(zip(timestamps, units, strict=True))
    )
    assert_maps(
        spark,
        epochs.repaired_seconds,
        "long",
        dict(zip(timestamps, seconds, strict=True)),
    )


@pytest.mark.parametrize("zone", ["UTC", "Europe/Madrid", "Asia/Kathmandu"])
def test_hour_labels_match_time_zone_over_full_year(spark, zone):
    start = epochs.epoch_seconds("2024-01-01")
    cases = {
        ts: datetime.fromtimestamp(ts, ZoneInfo(zone)).strftime("%Y-%m-%d %H:00:00")
        for ts in [0, 2**31, *range(start, start + 366 * epochs.DAY, 3000)]
    }
    assert_maps(
        spark,
        lambda ts: epochs.hour_label(epochs.local_seconds(ts, zone)),
        "long",
        cases,
    )
