"""Register and read the archive of nested samples as a Spark catalog table."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, NumericType, StringType

from gaugemill import files
from gaugemill.operators.columns import get_type_at_path
from gaugemill.schemas import ARCHIVED_SAMPLE_SCHEMA, HOUR_PARTITION_COLUMNS, VALUE
from gaugemill.sinks.folders import read_dataset

FILE_FORMATS = ("json", "parquet", "orc")

_REQUIRED_PATHS = {
    "name": StringType,
    "timestamp": IntegralType,
    f"fields.{VALUE}": NumericType,
}

_HOUR_PARTITION_PATTERN = re.compile(
    "".join(rf"/{name}=(\d+)" for name in HOUR_PARTITION_COLUMNS) + "/[^/]+$"
)


def register_archive(
    spark: SparkSession, table: str, path: str, file_format: str = "json"
) -> DataFrame:
    """Register ``path`` as a table if needed, recover its hourly partitions and return it.

    An archive written by a streaming query tracks committed files in its own metadata log, which
    the catalog's partition list cannot replace. It is registered as a temporary view instead.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(f"An archive cannot be stored as {file_format}")
    if files.exists(spark, f"{path}/_spark_metadata"):
        read_dataset(
            spark, path, ARCHIVED_SAMPLE_SCHEMA, file_format
        ).createOrReplaceTempView(table)
        return spark.table(table)
    sql_args = {"table": table, "path": files.qualify_path(spark, path)}
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({ARCHIVED_SAMPLE_SCHEMA.toDDL()}) "
        f"USING {file_format} PARTITIONED BY ({', '.join(HOUR_PARTITION_COLUMNS)}) LOCATION :path",
        args=sql_args,
    )
    details = spark.sql("DESCRIBE EXTENDED IDENTIFIER(:table)", args={"table": table})
    locations = [
        row.data_type for row in details.filter("col_name = 'Location'").collect()
    ]
    if [files.qualify_path(spark, location) for location in locations] != [
        sql_args["path"]
    ]:
        raise ValueError(f"{table} already names something other than {path}")
    spark.catalog.recoverPartitions(table)
    return spark.table(table)


def read_archive(spark: SparkSession, table: str) -> DataFrame:
    """Read a table or view, validating that its schema has the name, timestamp and value fields.

    Flattening fills missing fields with nulls, so without this check a renamed column would
    silently replace valid aggregates with empty ones.
    """
    archive = spark.table(table)
    errors = []
    for path, expected_type in _REQUIRED_PATHS.items():
        actual_type = get_type_at_path(archive.schema, path)
        if not isinstance(actual_type, expected_type):
            errors.append(
                f"{path} is {actual_type.simpleString() if actual_type else 'missing'}"
            )
    if errors:
        raise ValueError(f"{table} is not a sample archive: {'; '.join(errors)}")
    return archive


def list_partitions(archive: DataFrame) -> set[tuple[str, ...]]:
    """Return the archive's hourly partitions as (year, month, day, hour) tuples.

    If the files are partitioned by hour, the values are parsed from their paths without opening
    them. Otherwise the partition columns are scanned.
    """
    matches = [_HOUR_PARTITION_PATTERN.search(path) for path in archive.inputFiles()]
    if matches and all(matches):
        return {match.groups() for match in matches}
    return {
        tuple(row)
        for row in archive.select(*HOUR_PARTITION_COLUMNS).distinct().collect()
    }
