"""Exactly-once upserts into partitioned Parquet tables.

Overwriting a partition in place loses data if the job fails mid-write, and cannot record that a
batch was applied. Each partition therefore rotates through a few ``copy=`` subdirectories: a merge
writes the next copy of each affected partition, then commits them atomically with a small manifest.

This suits tables with small partitions, such as hourly aggregates. For other tables, use
:class:`~gaugemill.sinks.change_log.ChangeLog`.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugemill.sinks.folders import rebalance_for_write, write_partitions
from gaugemill.sinks.manifest import read_manifest, write_manifest

# With three copies, a reader's snapshot stays valid through two more merges.
_COPIES = 3

# Up to this many partitions, one file per task and partition is cheaper than an extra shuffle.
_FEW_PARTITIONS_THRESHOLD = 8

# Partition path used for an unpartitioned table.
_WHOLE_TABLE = ""


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    batch: str | None = None
    schema: dict | None = None
    copies: Mapping[str, int] = field(default_factory=dict)
    progress: Sequence[str] = ()


class UpsertTable:
    """A single-writer table that upserts batches, rewriting only the affected partitions.

    ``folders`` names the partition columns, which must be non-null integers determined by the
    row's key.
    """

    def __init__(
        self, spark: SparkSession, path: str, folders: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.folders = tuple(folders)

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return self._manifest().version == 0

    def has_applied(self, batch_id: str) -> bool:
        """Return whether ``batch_id`` was committed last. Only the last batch is ever replayed."""
        return self._manifest().batch == batch_id

    def progress(self) -> list[str]:
        """Return the progress markers committed by all merges so far."""
        return list(self._manifest().progress)

    def read(self, schema_if_new: StructType | str | None = None) -> DataFrame:
        """Read the current snapshot.

        If the table has no commits, return an empty DataFrame with ``schema_if_new``, or raise
        ``FileNotFoundError`` if no schema is given.
        """
        manifest = self._manifest()
        if manifest.schema is not None:
            return self._read(manifest, manifest.copies)
        if schema_if_new is None:
            raise FileNotFoundError(f"Nothing has been merged into {self.path}")
        return self.spark.createDataFrame([], schema_if_new).limit(0)

    def merge(
        self,
        changes: DataFrame,
        batch_id: str,
        combine: Callable[[DataFrame], DataFrame],
        progress: Iterable[str] = (),
    ) -> DataFrame:
        """Upsert ``changes`` unless already applied, and return the affected partitions' rows.

        ``combine`` receives the union of those partitions' existing rows and the changes, and
        reduces it to one row per key. For a partitioned table, ``changes`` is evaluated twice;
        cache it if it is expensive to compute.
        """
        manifest = self._manifest()
        affected = self._touched_folders(changes)
        if manifest.batch == batch_id:
            return self._read(manifest, affected)

        existing = [partition for partition in affected if partition in manifest.copies]
        merged = combine(
            changes.unionByName(self._read(manifest, existing)) if existing else changes
        )
        return self._read(
            self._commit(manifest, merged, affected, batch_id, progress), affected
        )

    def replace(self, df: DataFrame, batch_id: str) -> None:
        """Overwrite the partitions present in ``df`` with its rows."""
        self._commit(self._manifest(), df, self._touched_folders(df), batch_id, ())

    def _commit(
        self,
        manifest: _Manifest,
        df: DataFrame,
        folders: Sequence[str],
        batch_id: str,
        progress: Iterable[str],
    ) -> _Manifest:
        copies = {
            partition: (manifest.copies.get(partition, -1) + 1) % _COPIES
            for partition in folders
        }
        if copies:
            self._write(df, copies)
        new_manifest = _Manifest(
            version=manifest.version + 1,
            batch=batch_id,
            schema=df.schema.jsonValue(),
            copies={**manifest.copies, **copies},
            progress=[*manifest.progress, *progress],
        )
        write_manifest(self.spark, self.path, asdict(new_manifest))
        return new_manifest

    def _folder_name(self) -> Column:
        return F.format_string(
            "".join(f"{name}=%d/" for name in self.folders), *self.folders
        )

    def _touched_folders(self, changes: DataFrame) -> list[str]:
        if not self.folders:
            return [_WHOLE_TABLE]
        partitions = (
            changes.select(*self.folders).distinct().select(self._folder_name())
        )
        return [row[0] for row in partitions.collect()]

    def _write(self, df: DataFrame, copies: Mapping[str, int]) -> None:
        if not self.folders:
            df.write.mode("overwrite").parquet(
                f"{self.path}/copy={copies[_WHOLE_TABLE]}"
            )
            return
        target_copy = F.lit(0)
        for copy in range(1, _COPIES):
            partitions = [
                partition for partition in copies if copies[partition] == copy
            ]
            target_copy = F.when(self._folder_name().isin(partitions), copy).otherwise(
                target_copy
            )
        output = (
            rebalance_for_write(df, self.folders)
            if len(copies) > _FEW_PARTITIONS_THRESHOLD
            else df
        )
        write_partitions(
            output.withColumn("copy", target_copy), self.path, (*self.folders, "copy")
        )

    def _read(self, manifest: _Manifest, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        paths = [
            f"{self.path}/{partition}copy={manifest.copies[partition]}"
            for partition in folders
        ]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.select(*schema.names)

    def _manifest(self) -> _Manifest:
        return _Manifest(**read_manifest(self.spark, self.path))
