"""Tests that MergedSamples bounds the rows per task regardless of the caller's session config."""

import pytest
from pyspark.sql import functions as F

from gaugemill.session import session_settings
from gaugemill.streaming.live_tables import MergedSamples
from tests.building import NAN, START, payload, record, sample, make_samples
from tests.comparing import assert_rows, collect_rows

DAY = 86_400

SINGLE_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def merged(spark, folder):
    return MergedSamples(spark, f"{folder}/samples")


def make_sample_record(seq, at, value, name="host_cpu", source="h1", cpu="total"):
    return record(seq, 0, payload(value, name, at, source=source, cpu=cpu))


def read_merged_rows(merged):
    return merged.read().select(
        "cpu", F.col("timestamp") - START, "usage_average", "action"
    )


def test_aggregates_only_overlapping_days_and_only_after_shuffle(
    spark, folder, feed, monkeypatch
):
    combine_inputs = []
    original_combine = MergedSamples._combine

    def spy_combine(table, df):
        combine_inputs.append(df)
        return original_combine(table, df)

    monkeypatch.setattr(MergedSamples, "_combine", spy_combine)
    merged = MergedSamples(spark, f"{folder}/samples")
    merged.load(make_samples(spark, [sample(-1, 1), sample(0, 2)]))
    feed.deliver(make_sample_record(1, DAY - 1, 3), make_sample_record(2, DAY, 4)).run(
        merged.start
    )

    plan = merged.read()._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange") :]
    assert_rows(combine_inputs[-1].select("timestamp"), [(START,), (START + DAY - 1,)])


def test_read_partitions_scale_with_row_count_of_overlapping_days(spark, merged, feed):
    archived_df = spark.range(600_000).selectExpr(
        "'host_cpu' AS name",
        "concat('h', id % 10) AS source",
        "'total' AS cpu",
        f"{START} + id DIV 10 AS timestamp",
        "1D AS usage_average",
    )
    with session_settings(spark, SINGLE_PARTITION_CONF):
        merged.load(archived_df)
        feed.deliver(make_sample_record(1, 0, 2)).run(merged.start)
        partition_sizes = [
            n
            for _, n in collect_rows(
                merged.read().groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) <= 250_000


def test_write_partitions_scale_with_batch_size(spark, merged, feed):
    for start in range(0, 400, 100):
        feed.deliver(
            *(make_sample_record(at, at, 1) for at in range(start, start + 100))
        )
    with session_settings(spark, SINGLE_PARTITION_CONF):
        original_conf = spark.conf.getAll
        feed.run(merged.start)
        assert spark.conf.getAll == original_conf
    assert len(merged.read().inputFiles()) > 1
    assert_rows(
        read_merged_rows(merged), [("total", at, 1.0, "inserted") for at in range(400)]
    )


def test_merge_handles_null_keys_duplicates_and_invalid_rows(spark, merged, feed):
    archived = [
        sample(0, 1, cpu=None),
        sample(0, 2, cpu=""),
        sample(DAY, 3),
        sample(DAY, 4),
    ]
    invalid = [sample(1, NAN), sample(2, 1, source=None), sample(3, 1, timestamp=None)]
    merged.load(make_samples(spark, [*archived, *invalid, sample(2 * DAY, 5)]))
    feed.deliver(
        *2 * [make_sample_record(7, 0, 6, cpu=None)],
        make_sample_record(8, 3 * DAY, 7),
        make_sample_record(9, 4, 1, None),
    )
    # The truncated payload and the record with a null seq are synthetic cases for this test.
    feed.deliver(
        make_sample_record(1, 3 * DAY, 8),
        record(2, 0, '{"name":'),
        make_sample_record(None, 2 * DAY, 9),
    )
    feed.run(merged.start, batch_per_segment=True)
    assert_rows(
        read_merged_rows(merged),
        [
            (None, 0, 6.0, "matched"),
            ("", 0, 2.0, "kept"),
            ("total", DAY, 4.0, "kept"),
            ("total", 2 * DAY, 9.0, "kept"),
            ("total", 3 * DAY, 7.0, "inserted"),
        ],
    )


def test_empty_archive_and_empty_batch_produce_no_rows(spark, merged, feed):
    merged.load(make_samples(spark, []))
    feed.deliver(make_sample_record(1, 0, None)).run(merged.start)
    assert_rows(merged.read(), [])


def test_compacted_segments_keep_one_row_per_key(spark, merged, feed):
    merged.load(make_samples(spark, [sample(-DAY, 50), sample(0, 50)]))
    for day in range(1, 11):
        feed.deliver(
            make_sample_record(100 - day, 0, day),
            make_sample_record(day, day * DAY, day),
        )
    feed.run(merged.start, batch_per_segment=True)

    assert len({path.rpartition("/")[0] for path in merged.read().inputFiles()}) < 8
    inserted = [("total", day * DAY, float(day), "inserted") for day in range(1, 11)]
    loaded = [("total", -DAY, 50.0, "kept"), ("total", 0, 1.0, "matched")]
    assert_rows(read_merged_rows(merged), loaded + inserted)
