"""Test each pipeline stage on edge-case rows. All texts, including the toxic ones, are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.building import make_df
from tests.llm.corpus import random_text, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = random_text("question", 12)
LONG_TEXT = random_text("long", 50_000)

CLEAN_ROWS = [(i, random_text(i), "en", "web", 200) for i in range(100, 160)]
BLANK_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "web", 0),
    (None, None, None, None, None),
]
DUPLICATE_ROWS = [(3, random_text("repeated"), "en", "books", 200)] * 2
NULL_ID_ROWS = [(None, random_text("nameless"), "en", None, 200)]
CONTAMINATED_ROWS = [(4, f"{LONG_TEXT} {QUESTION}", "en", "books", None)]
TOXIC_ROWS = [
    (i, f"{random_text(i)} stupid worthless loser", "en", "web", 200)
    for i in range(10, 20)
]
ROWS = (
    CLEAN_ROWS
    + BLANK_ROWS
    + DUPLICATE_ROWS
    + NULL_ID_ROWS
    + CONTAMINATED_ROWS
    + TOXIC_ROWS
)


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = [(row[0], int(row in TOXIC_ROWS)) for row in CLEAN_ROWS + TOXIC_ROWS] + [
        (None, 1),
        (3, None),
    ]
    benchmark_items = [(0, QUESTION), (1, None), (None, "")]
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    make_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{tables_dir}/benchmark.parquet"
    )
    return tables_dir


@pytest.fixture(scope="module")
def docs(spark):
    return with_clashing_columns(make_df(spark, ROWS, DOCUMENT_SCHEMA))


def count_row_occurrences(df):
    return Counter(row[:5] for row in df.collect())


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.remove_toxic, TOXIC_ROWS),
        (corpus_pipeline.remove_near_duplicates, BLANK_ROWS[1:] + DUPLICATE_ROWS[1:]),
        (corpus_pipeline.remove_contaminated, CONTAMINATED_ROWS),
    ],
)
def test_filter_stage_drops_only_targeted_rows(
    spark, docs, side_tables, stage, dropped
):
    filtered_df = stage(spark, docs, side_tables)
    assert filtered_df.dtypes == docs.dtypes
    assert count_row_occurrences(filtered_df) == Counter(ROWS) - Counter(dropped)


def test_mixing_resamples_rows_without_modifying_them(spark, docs, side_tables):
    mixed_df = corpus_pipeline.mix(spark, docs, side_tables)
    copy_counts = count_row_occurrences(mixed_df)
    assert mixed_df.dtypes == docs.dtypes
    assert copy_counts and set(copy_counts) <= set(ROWS)
    assert copy_counts[DUPLICATE_ROWS[0]] % 2 == 0


def test_sharding_assigns_each_row_a_unique_position(spark, docs, side_tables):
    sharded_df = corpus_pipeline.shard(spark, docs, side_tables)
    assert count_row_occurrences(sharded_df) == Counter(ROWS)
    positions = sharded_df.select("slot", "shard").collect()
    assert sorted(positions) == [divmod(index, 16) for index in range(len(ROWS))]


def test_sharding_colocates_duplicate_documents(spark, side_tables):
    rows = [row for row in CLEAN_ROWS for _ in range(1 + row[0] % 6)] + NULL_ID_ROWS * 3
    rows += [(i, random_text(i), "en", "web", 200) for i in range(200, 260)]
    sharded_rows = corpus_pipeline.shard(
        spark, make_df(spark, rows, DOCUMENT_SCHEMA), side_tables
    ).collect()
    assert Counter(row[:5] for row in sharded_rows) == Counter(rows)
    assert len({(row.text, row.shard) for row in sharded_rows}) == len(set(rows))
    positions = sorted((row.slot, row.shard) for row in sharded_rows)
    assert positions == [divmod(index, 16) for index in range(len(rows))]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input(spark, side_tables, stage):
    assert (
        stage(spark, make_df(spark, [], DOCUMENT_SCHEMA), side_tables).collect() == []
    )
