"""Chain a job's streaming queries through an intermediate Parquet dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugemill import files
from gaugemill.sources.feeds import build_file_stream_reader


class Relay:
    """A directory where one query commits batches atomically and exactly once for another to read."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        files.make_folder(spark, f"{path}/sent")

    def send(self, df: DataFrame, batch_id: str) -> None:
        """Commit a batch, skipping it if it is already committed."""
        staging_path = f"{self._path}/draft"
        committed_path = f"{self._path}/sent/{batch_id}"
        if not files.exists(self._spark, committed_path):
            df.write.mode("overwrite").parquet(staging_path)
            files.rename(self._spark, staging_path, committed_path)

    def stream(self, schema: StructType | str) -> DataFrame:
        """Read the committed batches as a stream."""
        reader = (
            build_file_stream_reader(self._spark)
            .schema(schema)
            .option("recursiveFileLookup", True)
        )
        return reader.parquet(f"{self._path}/sent")
