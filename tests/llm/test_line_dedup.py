import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugemill.llm.edit_distance import EditVerifier
from gaugemill.llm.line_dedup import dedup_lines
from gaugemill.llm.segment_index import build_segment_keys
from gaugemill.llm.texts import TextBlock
from tests.comparing import assert_rows
from tests.llm.corpus import (
    documents,
    connected_components,
    random_text,
    with_clashing_columns,
)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(rng, line, num_edits):
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "𝄞"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@settings(deadline=None)
@given(
    st.lists(st.text("ab\n𝄞", max_size=12), min_size=2, max_size=8), st.integers(0, 6)
)
def test_banded_verifier_matches_full_edit_distance(lines, limit):
    pairs = list(combinations(range(len(lines)), 2))
    expected = [edit_distance(lines[a], lines[b]) <= limit for a, b in pairs]
    assert EditVerifier(lines, limit).within(*np.array(pairs).T).tolist() == expected


@pytest.mark.parametrize("limit", range(6))
def test_near_duplicate_always_probes_a_segment_of_the_shorter_line(limit):
    rng = random.Random(limit)
    for seed in range(600):
        line = random_text(seed, rng.randint(5, 40))
        pair = sorted([line, apply_random_edits(rng, line, limit)], key=len)
        keys, line_ids = build_segment_keys(TextBlock(pair), limit, limit + 1)
        segment_keys = keys[(line_ids == 0) & (keys & 1 == 1)]
        assert set(segment_keys >> 1) & set(keys[line_ids == 1] >> 1)


def test_duplicate_groups_match_brute_force(spark):
    """One line has enough variants to skew its buckets and require multiple tiles."""
    rng = random.Random(0)
    base_lines = [random_text(seed, rng.randint(3, 7)) for seed in range(12)] + [
        random_text(99, 6)
    ] * 12
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 5))
        for _ in range(200)
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(lines), 2)
        if abs(len(x) - len(y)) <= 3
        and edit_distance(x, y) <= min(len(x) // 5, len(y) // 5, 3)
    ]
    component_ids = connected_components(range(len(lines)), edges)

    docs_df = documents(
        spark, [(i, "\n".join(lines[4 * i : 4 * i + 4])) for i in range(50)]
    )
    result = dedup_lines(docs_df.coalesce(2), block_rows=8).collect()
    assert len(result) == 50
    for row in result:
        line_ids = range(4 * row.doc_id, 4 * row.doc_id + 4)
        assert row.text == "\n".join(
            lines[i] for i in line_ids if component_ids[i] == i
        )
        assert row.removed == [
            (i % 4, *divmod(component_ids[i], 4))
            for i in line_ids
            if component_ids[i] != i
        ]


def test_short_lines_allow_one_edit_per_five_characters(spark):
    rng = random.Random(1)
    base_lines = [
        random_text(seed).replace(" ", "")[: 4 + seed % 15] for seed in range(45)
    ]
    lines = [
        apply_random_edits(rng, base, num_edits)
        for base in base_lines
        for num_edits in (1, 0, 2, 3)
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(lines), 2)
        if edit_distance(x, y) <= min(len(x) // 5, len(y) // 5, 3)
    ]
    component_ids = connected_components(range(len(lines)), edges)
    result_df = dedup_lines(documents(spark, enumerate(lines))).select("doc_id", "text")
    assert_rows(
        result_df,
        [(i, line if component_ids[i] == i else "") for i, line in enumerate(lines)],
    )


def test_edge_case_rows(spark):
    long_text = random_text(1, 30_000)
    within_limit, over_limit = (
        long_text[:70_000] + "#" * n + long_text[70_000:] for n in (3, 7)
    )
    rows = [(1, None), (2, ""), (3, "yes\n\n \nyet\n\nyes\n")]
    rows += [(4, long_text), (5, f"{within_limit}\nend")]
    rows += [
        (6, over_limit),
        (7, "twice"),
        (7, "twice"),
        (8, "twice"),
        (8, "other"),
        (None, "end"),
    ]
    result_df = dedup_lines(with_clashing_columns(documents(spark, rows)))
    expected = [
        (1, None, 0, 0),
        (2, "", 1, 0),
        (3, "yes\n\n \nyet\n\n", 7, 1),
        (4, long_text, 1, 0),
    ]
    expected += [
        (5, "", 2, 2),
        (6, over_limit, 1, 0),
        (7, "twice", 1, 0),
        (7, "twice", 1, 0),
    ]
    expected += [(8, "", 1, 1), (8, "other", 1, 0), (None, "end", 1, 0)]
    assert_rows(
        result_df.select("doc_id", "text", "n_lines", "n_removed", "version"),
        [(*row, "version") for row in expected],
    )


def test_empty_input(spark):
    assert_rows(dedup_lines(documents(spark, [])), [])
