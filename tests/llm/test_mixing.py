import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gaugemill.llm.mixing import mix_sources, compute_source_rates
from tests.building import make_df
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import physical_plan, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def corpus(spark):
    source = F.when(F.col("id") < 16_000, "web").when(F.col("id") < 20_000, "books")
    return spark.range(21_000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"), source.alias("source")
    )


def test_default_weights_are_proportional_to_sqrt_of_source_size(corpus):
    expected = [("web", 80_000, 4 / 7, 0.75), ("books", 20_000, 2 / 7, 1.5)]
    expected.append((None, 5000, 1 / 7, 3.0))
    assert_rows(compute_source_rates(corpus), expected)


def test_copy_counts_are_poisson_and_shuffle_is_deterministic(corpus):
    rates_df = compute_source_rates(
        corpus, {"web": 1, "books": 2, "absent": 5}, epochs=4 / 7
    )
    mixed_df = mix_sources(corpus, rates_df)
    assert "Python" not in physical_plan(mixed_df)
    rows = mixed_df.collect()
    assert {row.source for row in rows} == {"web", "books"}
    for source, size, rate in [("web", 16_000, 0.25), ("books", 4000, 2.0)]:
        histogram = Counter(
            Counter(row.doc_id for row in rows if row.source == source).values()
        )
        for count in range(1, 7):
            expected = size * math.exp(-rate) * rate**count / math.factorial(count)
            assert abs(histogram[count] - expected) <= 4 * math.sqrt(expected) + 1
    assert sum(row.source == "web" for row in rows[:900]) == pytest.approx(300, abs=60)

    rerun_df = mix_sources(corpus.repartition(3), rates_df, details=False)
    assert collect_rows(rerun_df) == [row[:3] for row in rows]
    assert collect_rows(
        mix_sources(corpus, rates_df, seed=1, details=False)
    ) != collect_rows(rerun_df)


def test_high_sampling_rate_does_not_underflow_or_skip_copy_indices(spark):
    docs_df = make_df(spark, [(1, "a", "s")], DOCUMENT_SCHEMA)
    copy_indices = [
        row.copy
        for row in mix_sources(
            docs_df, compute_source_rates(docs_df, epochs=5000)
        ).collect()
    ]
    assert len(copy_indices) == pytest.approx(5000, abs=300)
    assert sorted(copy_indices) == list(range(len(copy_indices)))


def test_edge_case_rows(spark):
    rows = [(1, None, None), (2, "", None), (None, "a", None), (3, "é" * 200_000, None)]
    docs_df = with_clashing_columns(
        make_df(spark, rows + [(4, "b", None)] * 2, DOCUMENT_SCHEMA)
    )
    mixed_rows = mix_sources(
        docs_df, compute_source_rates(docs_df, {None: 1}, epochs=20)
    ).collect()
    copy_counts = {row[:3]: row.n_copies for row in mixed_rows}
    assert copy_counts.keys() == {*rows, (4, "b", None)}
    assert Counter(row[:3] for row in mixed_rows) == copy_counts | {
        (4, "b", None): 2 * copy_counts[4, "b", None]
    }
    extra_values = {(row.rate, row.weight, row["row.text"]) for row in mixed_rows}
    assert extra_values == {(20, "weight", "row.text")}


def test_empty_input_and_negative_weights(spark):
    empty_df = make_df(spark, [], DOCUMENT_SCHEMA)
    assert_rows(mix_sources(empty_df, compute_source_rates(empty_df)), [])
    with pytest.raises(ValueError, match="not negative"):
        compute_source_rates(empty_df, {"web": -1})
