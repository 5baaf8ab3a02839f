"""Tests that plans expressible in SQL match their reference queries."""

import re
from pathlib import Path

import pytest

from gaugemill.operators.documents import with_parsed_summary
from gaugemill.operators.ingest import parse_flat_samples
from gaugemill.plans.catalog import all_plans
from gaugemill.plans.expected import expected_sql
from gaugemill.schemas import WINDOW_SUMMARY_SCHEMA
from gaugemill.sources.tables import read_recording
from gaugemill.streaming.summaries import SummaryOptions
from tests.comparing import assert_matches_sql, assert_rows
from tests.roughening import write_corrupted_copy

PLANS = all_plans()
QUERIES = expected_sql()


@pytest.fixture(scope="module")
def rough_dir(data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("rough"))
    write_corrupted_copy(f"{data_root}/sf0.001", folder)
    return folder


@pytest.mark.plans
def test_preview_documents_match_main_job_output(spark, data_dir):
    preview = PLANS["summary_bulk_preview"](spark, data_dir)
    summaries = with_parsed_summary(preview).select(*WINDOW_SUMMARY_SCHEMA.names)
    assert_matches_sql(summaries, QUERIES["shard_stream_to_index"], data_dir)
    assert preview.select("action").distinct().count() == preview.count()


@pytest.mark.plans
def test_wall_clock_job_publishes_multiple_windows_exactly_once_without_data_loss(
    spark, data_dir, monkeypatch
):
    closed_windows = []
    original_documents = SummaryOptions.documents

    def spy_documents(options, aggregates_df):
        aggregates_df = spark.createDataFrame(aggregates_df.toArrow())
        closed_windows.extend(aggregates_df.select("name", "timestamp", "n").collect())
        return original_documents(options, aggregates_df)

    monkeypatch.setattr(SummaryOptions, "documents", spy_documents)
    published_df = PLANS["wall_clock_stream_to_index"](spark, data_dir)

    assert len({row.timestamp for row in closed_windows}) > 1
    samples = parse_flat_samples(read_recording(spark, data_dir))
    assert sum(row.n for row in closed_windows) == samples.count()
    assert_rows(
        published_df.select("name", "timestamp"),
        [row[:2] for row in closed_windows if row.n > 1],
    )
