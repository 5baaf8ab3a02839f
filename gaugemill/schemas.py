"""Record schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The measurement field and tags sent by collectors and stored in the archive.
VALUE = "usage_average"
TAGS = (
    "clustername",
    "cpu",
    "dcname",
    "esxhostname",
    "host",
    "moid",
    "source",
    "vcenter",
)

HOUR_PARTITION_COLUMNS = ("year", "month", "day", "hour")
DAY_PARTITION_COLUMNS = ("year", "month", "day")

# A series is one metric of one host or guest. ``cpu`` identifies the core (null if not CPU).
SERIES_KEYS = ("name", "source", "cpu")

# Metrics that report CPU and memory utilization as a percentage.
LOAD_METRICS = ("host_cpu", "host_mem", "guest_cpu", "guest_mem")
MEMORY_METRICS = ("host_mem", "guest_mem")


def _build_struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


STREAM_RECORD_SCHEMA = _build_struct(
    seq=LongType(),
    shard=StringType(),
    partition_key=StringType(),
    arrival_ts=TimestampType(),
    payload=StringType(),
)

# A record fetched from a stream that is subject to resharding (shard splits and merges).
RESHARDED_RECORD_SCHEMA = _build_struct(
    shard_id=LongType(),
    seq=LongType(),
    partition_key=StringType(),
    fetched_ts=TimestampType(),
    payload=StringType(),
)

FEED_LINE_SCHEMA = _build_struct(
    file_id=LongType(),
    line_no=IntegerType(),
    arrival_ts=TimestampType(),
    payload=StringType(),
)

INDEX_DOCUMENT_SCHEMA = _build_struct(
    doc_id=LongType(),
    index_name=StringType(),
    indexed_ts=TimestampType(),
    body=StringType(),
)

ARCHIVED_SAMPLE_SCHEMA = _build_struct(
    fields=_build_struct(usage_average=DoubleType()),
    name=StringType(),
    tags=_build_struct(**dict.fromkeys(TAGS, StringType())),
    timestamp=LongType(),
    **dict.fromkeys(HOUR_PARTITION_COLUMNS, StringType()),
)

# Schema of the published document. Its statistics have a "CPU" suffix regardless of the metric.
WINDOW_SUMMARY_SCHEMA = _build_struct(
    name=StringType(),
    maxCPU=DoubleType(),
    minCPU=DoubleType(),
    avgCPU=DoubleType(),
    timestamp=LongType(),
)
SUMMARY_STAT_COLUMNS = ("maxCPU", "minCPU", "avgCPU")

# The search index that summaries are published to, and its field mappings.
INDEX_NAME = "metrics"
DOCUMENT_TYPE = "cpu"
INDEX_FIELD_TYPES = {
    "name": "keyword",
    "maxCPU": "long",
    "minCPU": "long",
    "avgCPU": "long",
    "timestamp": "date",
}

HOURLY_STATS_SCHEMA = _build_struct(
    name=StringType(),
    timestamp=StringType(),
    min=StringType(),
    max=StringType(),
    avg=StringType(),
    **dict.fromkeys(HOUR_PARTITION_COLUMNS, IntegerType()),
)
