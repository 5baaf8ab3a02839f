"""Tests for the physical plan properties that determine performance at scale."""

import re
from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from gaugemill.operators.asof import join_as_of
from gaugemill.operators.columns import join_null_safe
from gaugemill.operators.hourly import compute_formatted_hourly_stats
from gaugemill.operators.ingest import parse_flat_samples, is_timely
from gaugemill.operators.ordered import with_previous, with_running_total
from gaugemill.plans.catalog import all_plans
from gaugemill.session import session_settings
from gaugemill.sources.tables import read_archived_samples, read_table


@pytest.fixture
def executed_plan(spark, capsys):
    def explain(rows):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            rows.toArrow()
            rows.explain()
        lines = capsys.readouterr().out.splitlines()
        return "\n".join(takewhile(lambda line: "Initial Plan" not in line, lines))

    return explain


@pytest.mark.plans
def test_rollup_reads_three_columns_and_shuffles_once(spark, data_dir, executed_plan):
    plan = executed_plan(
        compute_formatted_hourly_stats(read_archived_samples(spark, data_dir))
    )
    assert plan.count("Exchange") == 1
    assert "partial_min" in plan
    assert "LessThanOrEqual(timestamp,4102444799)" in plan
    assert (
        "struct<fields:struct<usage_average:double>,name:string,timestamp:bigint>"
        in plan
    )


@pytest.mark.plans
def test_payload_is_parsed_once_regardless_of_downstream_filters(
    spark, data_dir, executed_plan
):
    samples = parse_flat_samples(
        read_table(spark, data_dir, "stream_records"), ["source"]
    )
    plan = executed_plan(
        samples.where(is_timely() & (F.col("name") != F.col("source")))
    )
    assert (plan.count("from_json"), plan.count("FileScan")) == (1, 1)


@pytest.mark.plans
@pytest.mark.parametrize(
    "name",
    [
        "busiest_hosts",
        "guest_rightsizing",
        "series_flatlines",
        "series_gaps",
        "series_rolling_stats",
        "series_smoothing",
        "topology_rollup",
    ],
)
def test_final_report_plan_scans_once_and_stays_in_the_jvm(
    spark, data_dir, executed_plan, name
):
    """Reports with exact percentiles count their groups in an earlier pass outside this plan."""
    plan = executed_plan(all_plans()[name](spark, data_dir))
    assert plan.count("FileScan") == 1
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "walk",
    [
        lambda rows: with_previous(rows, ["key"]),
        lambda rows: with_running_total(
            rows, ["key"], "timestamp", {"n": (F.sum, F.lit(1))}
        ),
    ],
)
def test_single_hot_key_is_distributed_across_partitions(spark, walk):
    rows = spark.range(80_000).selectExpr("'hot' AS key", "id * 60 AS timestamp")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_ids = (
            walk(rows).withColumn("task", F.spark_partition_id()).toArrow()["task"]
        )
    assert max(partition_ids.value_counts().field("counts").to_pylist()) < 0.4 * 80_000


def joined_to_group_sizes(rows):
    return join_null_safe(rows, rows.groupBy("key").count(), ["key"])


def joined_as_of(rows):
    changelog_df = rows.where("id < 50").selectExpr("key", "id AS time", "id AS entry")
    return join_as_of(rows, "key", F.col("id"), changelog_df, slice_length=10**9)


@pytest.mark.parametrize("join", [joined_to_group_sizes, joined_as_of])
def test_skewed_join_key_is_split_when_broadcast_is_disabled(
    spark, executed_plan, join
):
    rows = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, 0, id % 99) key", "id"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_conf):
        assert "skew=true" in executed_plan(join(rows))
