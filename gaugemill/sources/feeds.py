"""Streaming readers for the live feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from gaugemill.schemas import STREAM_RECORD_SCHEMA

# By default, Spark skips files more than a week older than the newest file.
_UNLIMITED_FILE_AGE = "1000000d"

_FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro")
_KAFKA = "kafka"


@dataclass(frozen=True)
class ShardSource:
    """A sharded stream backed by any Spark data source.

    ``location`` is a directory or the Kafka topics, and ``options`` are passed through to the
    source. Sources other than Kafka must provide the columns of ``STREAM_RECORD_SCHEMA``.
    """

    location: str | None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(
        self,
        spark: SparkSession,
        max_batch_bytes: int | None = None,
        start: str = "earliest",
    ) -> DataFrame:
        """Read the records as a stream. Only Kafka supports ``start="latest"``."""
        if self.format == _KAFKA:
            options = {
                "subscribe": self.location,
                "startingOffsets": start,
                **self.options,
            }
            return records_from_kafka(
                spark.readStream.format(_KAFKA).options(**options).load()
            )
        is_file_source = self.format in _FILE_FORMATS
        return self._load(
            build_file_stream_reader(spark, max_batch_bytes)
            if is_file_source
            else spark.readStream
        )

    def backlog(self, spark: SparkSession) -> DataFrame:
        """Return the records to skip when starting at the latest offset (empty for Kafka)."""
        if self.format == _KAFKA:
            return spark.createDataFrame([], STREAM_RECORD_SCHEMA).limit(0)
        return self._load(spark.read)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        schema = STREAM_RECORD_SCHEMA if self.format in _FILE_FORMATS else None
        df = reader.options(**self.options).load(self.location, self.format, schema)
        return df.select(*STREAM_RECORD_SCHEMA.names)


def read_shard_stream(
    spark: SparkSession, path: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read a sharded stream from a directory of Parquet segments.

    Segments may be in ``shard=`` subdirectories. They are read in write order, which must match
    ``seq`` order for jobs that rely on per-shard ordering. Spark splits the scan by file and row
    group, so a hot shard is not limited to one task.
    """
    return ShardSource(path).stream(spark, max_batch_bytes)


def read_shard_backlog(spark: SparkSession, path: str) -> DataFrame:
    """Read a sharded stream's current records as a batch DataFrame."""
    return ShardSource(path).backlog(spark)


def read_line_feed(
    spark: SparkSession,
    path: str,
    max_batch_bytes: int | None = None,
    number_lines: bool = True,
) -> DataFrame:
    """Stream the text files that sites upload to a directory, with one payload per line.

    A line's arrival time is its file's modification time. Line numbering requires one task to read
    the whole file, which suits the small files that sites upload every few minutes. Without
    ``number_lines``, large files are split across tasks and lines are traceable only to their file.
    """
    raw_text = build_file_stream_reader(spark, max_batch_bytes).text(
        path, wholetext=number_lines
    )
    metadata_cols = (
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("arrival_ts"),
    )
    if not number_lines:
        return raw_text.select(*metadata_cols, F.col("value").alias("payload"))
    lines = F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
    numbered = raw_text.select(
        *metadata_cols, F.posexplode(lines).alias("line_no", "payload")
    )
    return numbered.withColumn("line_no", F.col("line_no") + 1)


def records_from_kafka(messages: DataFrame) -> DataFrame:
    """Convert Kafka source rows to stream records, with one shard per topic partition."""
    return messages.select(
        F.col("offset").alias("seq"),
        F.concat_ws("-", "topic", "partition").alias("shard"),
        F.col("key").cast("string").alias("partition_key"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("payload"),
    )


def build_file_stream_reader(
    spark: SparkSession, max_batch_bytes: int | None = None
) -> DataStreamReader:
    """Build a stream reader that picks up every new file, regardless of its modification time."""
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    )
