"""Readers and idempotent writers for partitioned datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugemill import files
from gaugemill.functions.epochs import floor_div
from gaugemill.operators.columns import join_null_safe
from gaugemill.operators.partitions import broadcast_if_small
from gaugemill.session import truncate_lineage, get_shuffle_partition_count

MAX_ROWS_PER_FILE = 2_000_000

FULL_BATCH_NAME = "full"

_IDS_PER_TASK = 2**33

# Small output partitions are packed into one write task until it reaches this many rows.
_SHARED_ROWS = 250_000


def read_dataset(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a dataset with an explicit schema, so partition values like ``01`` remain strings.

    Returns an empty DataFrame if the dataset does not exist yet.
    """
    empty_df = spark.createDataFrame([], schema)
    if not files.exists(spark, path):
        return empty_df.limit(0)
    df = (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .format(file_format)
        .load(path)
    )
    return df.select(*empty_df.columns)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read all batches of a Parquet dataset written by :func:`write_batch` or by a stream."""
    return spark.read.parquet(path).drop("batch")


def write_batch(
    df: DataFrame,
    path: str,
    batch_id: str = FULL_BATCH_NAME,
    file_format: str = "parquet",
    folders: Sequence[str] = (),
) -> None:
    """Write one batch of a dataset. Reusing a ``batch_id`` overwrites only that batch."""
    df.write.save(f"{path}/batch={batch_id}", file_format, "overwrite", list(folders))


def write_batch_if_nonempty(
    df: DataFrame, path: str, batch_id: str, file_format: str = "parquet"
) -> None:
    """Like :func:`write_batch`, but creates no directory for an empty batch."""
    write_partitions(
        df.withColumn("batch", F.lit(batch_id)), path, ["batch"], file_format
    )


def save(df: DataFrame, path: str, folders: Sequence[str] = ()) -> DataFrame:
    """Write a job's full result as Parquet, overwriting the previous one, and read it back."""
    write_batch(df, path, folders=folders)
    return read_dataset(df.sparkSession, f"{path}/batch={FULL_BATCH_NAME}", df.schema)


def write_partitions(
    df: DataFrame,
    path: str,
    folders: Sequence[str],
    file_format: str = "parquet",
    append: bool = False,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
    **format_options: str,
) -> None:
    """Overwrite or append to the partitions present in ``df``, leaving the others unchanged."""
    (
        df.write.mode("append" if append else "overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_rows_per_file)
        .options(**format_options)
        .partitionBy(*folders)
        .format(file_format)
        .save(path)
    )


def repartition_for_write(df: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Repartition to one file per output partition. Intended for aggregates with small partitions."""
    return df.repartition(get_shuffle_partition_count(df.sparkSession), *folders)


def rebalance_for_write(df: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns, letting AQE split large partitions to its advisory size."""
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() != "true":
        return repartition_for_write(df, folders)
    return df.hint("rebalance", *folders)


def compact_for_write(
    df: DataFrame, folders: Sequence[str], max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> DataFrame:
    """Repartition to the fewest files per output partition that ``max_rows_per_file`` allows.

    Rows are first counted by the partition columns (``folders``). Partitions over the limit are
    then split round-robin into one bucket per file, so full rows are scanned once and a skewed
    partition is written by many tasks. ``df`` must come from a scan so that the assignment is
    deterministic across task retries.

    The task count scales with the row count: apart from small partitions, which share tasks, no
    task writes more than one file.
    """
    row_count = F.col("count")
    num_files = F.col("_pieces")
    partition_sizes = truncate_lineage(
        df.groupBy(*folders)
        .count()
        .withColumn("_pieces", F.ceil(row_count / max_rows_per_file))
    )
    total_rows, max_files = (
        stat or 0
        for stat in partition_sizes.agg(F.sum(row_count), F.max(num_files)).first()
    )
    rows_per_task = min(_SHARED_ROWS, max_rows_per_file)
    if max_files <= 1 and total_rows <= rows_per_task * get_shuffle_partition_count(
        df.sparkSession
    ):
        return repartition_for_write(df, folders)

    weight = num_files * F.least(row_count, F.lit(rows_per_task))
    first_task = floor_div(
        F.sum(weight).over(Window.orderBy(*folders)) - weight, rows_per_task
    )
    assignments = truncate_lineage(
        partition_sizes.select(*folders, num_files, first_task.alias("_first_task"))
    )
    num_tasks = assignments.agg(F.max(F.col("_first_task") + num_files)).first()[0]
    salt = F.monotonically_increasing_id() % _IDS_PER_TASK + F.spark_partition_id()
    return (
        join_null_safe(
            df.withColumn("_turn", salt),
            broadcast_if_small(assignments),
            folders,
            "left",
        )
        .repartitionById(
            num_tasks, (F.col("_first_task") + F.col("_turn") % num_files).cast("int")
        )
        .select(*df.columns)
    )
