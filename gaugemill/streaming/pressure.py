"""Join each host's CPU and memory sample streams to detect combined resource pressure."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugemill.functions.epochs import MINUTE, floor_div
from gaugemill.functions.figures import is_finite
from gaugemill.operators.ingest import parse_flat_samples, is_timely, may_contain_metric
from gaugemill.operators.samples import is_host_cpu_total
from gaugemill.schemas import VALUE
from gaugemill.streaming.pacing import PacedFeed
from gaugemill.streaming.run import StreamRun


def start_pressure_pairs(
    run: StreamRun,
    records: DataFrame,
    path: str,
    tolerance_seconds: int = 10,
    pressure_at: float = 80.0,
    hot_hosts: Sequence[str] = (),
    salts: int = 16,
) -> None:
    """Left-join CPU to memory records by host within ``tolerance_seconds`` and append the results.

    A record is evicted from the join state once no timely match can arrive, which is also when
    unmatched CPU records are emitted. State is keyed by host and minute, so records are compared
    only within a minute bucket. To mitigate skew, CPU records from ``hot_hosts`` are salted across
    ``salts`` buckets, and their memory records are replicated to each bucket.
    """
    run.pin(hot_hosts=sorted(hot_hosts), salts=salts)
    feed = PacedFeed(run, records, on_sample_time=True)
    num_salts = F.when(F.col("source").isin(list(hot_hosts)), salts).otherwise(1)
    cpu = _salt_cpu_records(feed.records, num_salts)
    memory = _replicate_memory_records(feed.records, num_salts, tolerance_seconds)
    tolerance = F.expr(f"INTERVAL {tolerance_seconds:d} SECONDS")
    join_conditions = [
        F.col("source") == F.col("mem_source"),
        F.col("cpu_cell") == F.col("mem_cell"),
        F.col("mem_time").between(
            F.col("cpu_time") - tolerance, F.col("cpu_time") + tolerance
        ),
    ]
    pairs = feed.watermarked(cpu, "cpu_time").join(
        feed.watermarked(memory, "mem_time"), join_conditions, "left"
    )
    is_pressured = (F.col("cpu_usage") >= pressure_at) & (
        F.col("mem_usage") >= pressure_at
    )
    report = pairs.select(
        "cpu_seq",
        "mem_seq",
        "source",
        F.unix_seconds("cpu_time").alias("timestamp"),
        "cpu_usage",
        "mem_usage",
        is_pressured.eqNullSafe(True).alias("pressured"),
    )
    run.append("pressure-pairs", report, path)


def find_hot_hosts(
    records: DataFrame, per_minute: int = 10_000, limit: int = 100
) -> list[str]:
    """Return the top ``limit`` hosts that exceeded ``per_minute`` CPU records in any minute."""
    minute = floor_div(F.col("timestamp"), MINUTE)
    minute_counts = (
        _parse_metric_samples(records, "host_cpu").groupBy("source", minute).count()
    )
    peak_counts = (
        minute_counts.filter(F.col("count") > per_minute).groupBy("source").max("count")
    )
    return [
        row.source
        for row in peak_counts.orderBy(F.desc("max(count)"), "source").take(limit)
    ]


def _salt_cpu_records(records: DataFrame, num_salts: Column) -> DataFrame:
    """Assign each host-total CPU record to one join bucket based on its minute and salt."""
    bucket = floor_div(F.col("timestamp"), MINUTE) * num_salts + F.pmod(
        F.xxhash64("seq"), num_salts
    )
    host_totals = _parse_metric_samples(records, "host_cpu").filter(is_host_cpu_total())
    return host_totals.select(
        "source",
        bucket.alias("cpu_cell"),
        F.timestamp_seconds("timestamp").alias("cpu_time"),
        F.col("seq").alias("cpu_seq"),
        F.col(VALUE).alias("cpu_usage"),
    )


def _replicate_memory_records(
    records: DataFrame, num_salts: Column, tolerance_seconds: int
) -> DataFrame:
    """Replicate each memory record to every join bucket that could hold a matching CPU record."""
    event_time = F.col("timestamp")
    buckets = F.sequence(
        floor_div(event_time - tolerance_seconds, MINUTE) * num_salts,
        (floor_div(event_time + tolerance_seconds, MINUTE) + 1) * num_salts - 1,
    )
    return _parse_metric_samples(records, "host_mem").select(
        F.col("source").alias("mem_source"),
        F.explode(buckets).alias("mem_cell"),
        F.timestamp_seconds(event_time).alias("mem_time"),
        F.col("seq").alias("mem_seq"),
        F.col(VALUE).alias("mem_usage"),
    )


def _parse_metric_samples(records: DataFrame, metric: str) -> DataFrame:
    samples = parse_flat_samples(
        records.filter(may_contain_metric(metric)), ["source", "cpu"]
    )
    is_valid = F.col("source").isNotNull() & is_finite(F.col(VALUE)) & is_timely()
    return samples.filter(is_valid & (F.col("name") == metric))
