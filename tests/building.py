"""Builders for small test DataFrames and feeds. All data is synthetic."""

import json
import os
import time
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugemill.operators.samples import FLAT_COLUMNS
from gaugemill.schemas import STREAM_RECORD_SCHEMA
from gaugemill.sources.feeds import read_shard_stream
from gaugemill.streaming.run import StreamRun

# Midnight UTC on 2024-01-01. Tests specify times as offsets from this, in seconds.
START = 1_704_067_200
NAN = float("nan")
INFINITY = float("inf")

POINT_SCHEMA = "name string, source string, cpu string, timestamp long, value double"


def datetime_at(offset_seconds):
    return datetime.fromtimestamp(START, UTC) + timedelta(seconds=offset_seconds)


def epoch_millis_at(offset_seconds):
    return (START + offset_seconds) * 1000


def make_df(spark, rows, schema):
    """Build a DataFrame from tuples or dicts, using Arrow so that no Python worker is needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def sample(at, value, name="host_cpu", source="h1", **columns):
    """Build a flat host-level sample in the first hourly delivery partition."""
    partition_values = {"year": "2024", "month": "01", "day": "01", "hour": "00"}
    measurement = {
        "timestamp": START + at,
        "usage_average": None if value is None else float(value),
    }
    return {
        "name": name,
        "source": source,
        "cpu": "total",
        **measurement,
        **partition_values,
        **columns,
    }


def make_samples(spark, rows):
    schema = StructType()
    for column in FLAT_COLUMNS:
        schema.add(column.name, column.data_type)
    return make_df(spark, rows, schema)


def payload(value=1.0, name="host_cpu", at=0, **tags):
    fields = {"usage_average": value}
    return json.dumps(
        {"name": name, "timestamp": START + at, "fields": fields, "tags": tags}
    )


def record(seq, arrival, raw_payload, shard="s0", partition_key="p"):
    values = (seq, shard, partition_key, datetime_at(arrival), raw_payload)
    return dict(zip(STREAM_RECORD_SCHEMA.names, values, strict=True))


def records(spark, rows):
    return make_df(spark, rows, STREAM_RECORD_SCHEMA)


class FakeShardedStream:
    """A file-backed sharded stream that tests append to one segment at a time."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.path = f"{base_dir}/stream"
        self.checkpoint = f"{base_dir}/checkpoint"
        self._written = time.time() - 1000
        os.makedirs(self.path)

    def deliver(self, *rows):
        self._written += 1
        path = f"{self.path}/{self._written:.0f}.parquet"
        pq.write_table(
            pa.Table.from_pylist(list(rows), to_arrow_schema(STREAM_RECORD_SCHEMA)),
            path,
        )
        os.utime(path, (self._written, self._written))
        return self

    def run(
        self, start_job, *job_args, end=False, batch_per_segment=False, **run_options
    ):
        """Start or resume a job, process all delivered segments, and return the stopped run."""
        run = StreamRun(self.spark, self.checkpoint, **run_options)
        if end:
            run.mark_end()
        start_job(
            run,
            read_shard_stream(self.spark, self.path, int(batch_per_segment)),
            *job_args,
        )
        run.wait()
        return run

    def forget_last_commit(self, query_name):
        """Delete the latest commit to simulate a crash between a batch's last write and its commit."""
        commits_dir = f"{self.checkpoint}/{query_name}/commits"
        last_batch_id = max(
            int(name) for name in os.listdir(commits_dir) if name.isdigit()
        )
        os.remove(f"{commits_dir}/{last_batch_id}")
        os.remove(f"{commits_dir}/.{last_batch_id}.crc")
