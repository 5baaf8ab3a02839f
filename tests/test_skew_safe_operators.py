"""Check skew-safe operators, which split a key across tasks, against pure-Python references."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugemill.operators import ordered
from gaugemill.operators.asof import join_as_of
from gaugemill.operators.components import find_component_roots
from gaugemill.operators.partitions import broadcast_if_small, split_off_large_groups
from gaugemill.operators.quantiles import (
    percentile_rank,
    upper_middle_rank,
    compute_values_at_ranks,
)
from tests.building import make_df
from tests.comparing import assert_rows

KEYED_SCHEMA = "key string, timestamp long, state long"


@pytest.fixture(scope="module")
def histories():
    """Return sorted (timestamp, state) rows per key: dense, sparse, single-row and constant."""
    rng = random.Random(5)

    def make_history(size, states):
        times = sorted(rng.sample(range(-50, 400), size))
        return [(time, rng.choice(states)) for time in times]

    return {
        "hot": make_history(300, [1, 1, 1, 2, None]),
        None: make_history(25, [1, 2]),
        "": make_history(1, [1]),
        "stuck": make_history(60, [3]),
    }


@pytest.fixture
def keyed(spark, histories):
    rows = [(key, *row) for key, history in histories.items() for row in history]
    return make_df(spark, random.Random(1).sample(rows, len(rows)), KEYED_SCHEMA)


@pytest.mark.parametrize("slice_length", [1, 10, 10_000])
def test_finds_previous_and_next_rows_across_empty_slices(
    keyed, histories, slice_length
):
    def build_expected(direction):
        return [
            (key, *row, *adjacent_row)
            for key, history in histories.items()
            for adjacent_row, row in pairwise([(None, None), *history[::direction]])
        ]

    previous_df = ordered.with_previous(keyed, ["key"], ["state"], slice_length)
    next_df = ordered.with_next(keyed, ["key"], ["state"], slice_length)
    assert_rows(previous_df.select(*keyed.columns, "previous.*"), build_expected(1))
    assert_rows(next_df.select(*keyed.columns, "next.*"), build_expected(-1))


@pytest.mark.parametrize(
    ("min_points", "max_gap", "slice_length"),
    [(1, None, 10), (3, 4, 7), (2, None, 1), (1, 9, 999)],
)
def test_merges_runs_across_slices(keyed, histories, min_points, max_gap, slice_length):
    expected = []
    for key, history in histories.items():
        runs = []
        for time, state in history:
            if (
                runs
                and runs[-1][0] == state
                and time - runs[-1][1][-1] <= (max_gap or 999)
            ):
                runs[-1][1].append(time)
            else:
                runs.append((state, [time]))
        padded = [(None, None), *runs, (None, [None])]
        for previous_run, (state, times), next_run in zip(padded, runs, padded[2:]):
            if len(times) >= min_points:
                stats = (times[0], times[-1], len(times), sum(times))
                expected.append((key, state, *stats, previous_run[0], next_run[1][0]))

    df = keyed.withColumn("total", F.col("timestamp"))
    aggregations = {"total": F.sum}
    actual_df = ordered.runs(
        df, ["key"], "state", min_points, max_gap, aggregations, slice_length
    )
    assert_rows(actual_df, expected)


def test_running_totals_include_only_preceding_rows(keyed, histories):
    expected = []
    for key, history in histories.items():
        for i, row in enumerate(history):
            prior_states = [state for _, state in history[:i] if state is not None]
            expected.append(
                (key, *row, max(prior_states, default=None), sum(prior_states) or None)
            )
    aggregations = {
        "highest": (F.max, F.col("state")),
        "total": (F.sum, F.col("state")),
    }
    assert_rows(
        ordered.with_running_total(keyed, ["key"], "timestamp", aggregations), expected
    )


FINITE_FLOATS = st.floats(allow_nan=False, allow_infinity=False)


@pytest.mark.parametrize("max_rows_per_task", [3, 1000])
@settings(
    max_examples=4,
    deadline=None,
    database=None,
    phases=[Phase.explicit, Phase.generate],
)
@given(
    st.lists(st.lists(FINITE_FLOATS, min_size=1, max_size=40), min_size=5, max_size=20)
)
@example([[1e9 + step / 7 for step in range(500)], [2.0] * 99 + [3.0]])
@example([[-0.0, 0.0, 5e-324, -5e-324]])
def test_values_at_ranks_match_sorted_list(spark, max_rows_per_task, groups):
    rows = [
        (key or None, value) for key, values in enumerate(groups) for value in values
    ]
    ranks = {
        "p1": percentile_rank(1),
        "p95": percentile_rank(95),
        "upper": upper_middle_rank,
    }
    values_df = make_df(spark, rows, "key long, value double")
    conditions = {"negative": F.col("value") < 0}
    actual_df = compute_values_at_ranks(
        values_df, ["key"], "value", ranks, conditions, max_rows_per_task
    )
    expected = {}
    for key, group in enumerate(map(sorted, groups)):
        n = len(group)
        quantiles = (
            group[-(-n // 100) - 1],
            group[-(-n * 95 // 100) - 1],
            group[n // 2],
        )
        expected[key or None] = (n, *quantiles, sum(value < 0 for value in group))
    assert {row[0]: row[1:] for row in actual_df.collect()} == expected


@pytest.mark.parametrize(
    ("slice_length", "max_changes"), [(1, 99), (16, 99), (1000, 99), (16, 1)]
)
def test_as_of_join_matches_latest_entry_at_or_before_each_row(
    spark, slice_length, max_changes
):
    rng = random.Random(9)
    change_log = [
        (rng.choice(["a", "b", None]), rng.randrange(-20, 60), n) for n in range(60)
    ]
    rows = [
        (rng.choice(["a", "b", "c", None]), rng.randrange(-40, 200)) for _ in range(400)
    ]

    def get_entry_as_of(key, time):
        candidates = [
            (ts, entry)
            for log_key, ts, entry in change_log
            if key and log_key == key and ts <= time
        ]
        return max(candidates, default=(None, None))[1]

    joined_df = join_as_of(
        make_df(spark, rows, "host string, at long"),
        "host",
        F.col("at"),
        make_df(spark, change_log, "key string, time long, entry long"),
        slice_length,
        max_changes,
    )
    assert_rows(joined_df, [(*row, get_entry_as_of(*row)) for row in rows])


def test_connected_components_span_long_chains_stars_and_cycles(spark):
    nodes = random.Random(2).sample(range(1000), 400)
    chain = nodes[:200]
    star = nodes[200:390]
    cycle = nodes[390:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise([*cycle, *cycle]),
        (2000, 2000),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    ]
    assert_rows(find_component_roots(make_df(spark, edges, "a long, b long")), expected)


def test_query_planning_scales_to_many_iterations_on_long_chain(spark):
    roots_df = find_component_roots(
        spark.range(20_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert_rows(roots_df.groupBy("root").count(), [(0, 20_000)])


def test_splitting_off_large_groups_keeps_groups_intact(keyed):
    small_df, large_df = split_off_large_groups(keyed, ["key"], 24)
    assert Counter(row.key for row in large_df.collect()) == {
        None: 25,
        "hot": 300,
        "stuck": 60,
    }
    assert [row.key for row in small_df.collect()] == [""]
    assert split_off_large_groups(keyed, ["key"], 300)[1] is None


def test_broadcasts_only_when_measured_size_is_small(spark):
    wide_df = spark.range(3).select(F.repeat(F.lit("x"), 5_000_000).alias("key"))
    narrow_df = spark.range(3)
    assert broadcast_if_small(wide_df) is wide_df
    assert broadcast_if_small(narrow_df) is not narrow_df
