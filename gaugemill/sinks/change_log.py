"""A merge-on-read table in which each batch writes only its changes.

Each batch is appended as a segment, and segments are merged at read time. Once enough segments of
a similar size accumulate, they are compacted into one (size-tiered compaction). Write amplification
and segment count therefore grow only logarithmically with table size.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import accumulate, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugemill import files
from gaugemill.functions.epochs import DAY, floor_to
from gaugemill.session import SAMPLE_ROWS_PER_TASK
from gaugemill.sinks.manifest import read_manifest, write_manifest

_SEGMENTS_PER_COMPACTION = 8

# A compaction task buffers its rows up to three times: partial aggregate, final aggregate and sort.
_ROWS_PER_COMPACTION_TASK = SAMPLE_ROWS_PER_TASK // 3


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    batch: str | None = None
    schema: dict | None = None
    segments: Sequence[tuple[int, int]] = ()
    """The size and ID (directory number) of each active segment."""
    retired: Sequence[int] = ()
    """Segment IDs replaced by the last compaction. Kept for active readers until the next one."""


class ChangeLog:
    """A single-writer table with exactly-once batch appends.

    ``combine`` reduces rows to one per key and must be commutative and associative. Segments are
    sorted by ``order`` so that filters on those columns can skip most of a large segment.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        order: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._combine = combine
        self._order = order

    def last_batch(self) -> str | None:
        """Return the ID of the last committed batch, if any. Only that batch is ever replayed."""
        return self._manifest().batch

    def changes(self, schema_if_new: StructType | str | None = None) -> DataFrame:
        """Return the unmerged rows. A new table reads as empty if ``schema_if_new`` is given."""
        manifest = self._manifest()
        if manifest.schema is not None:
            return self._read(manifest, manifest.segments)
        if schema_if_new is None:
            raise FileNotFoundError(f"Nothing has been appended to {self._path}")
        return self._spark.createDataFrame([], schema_if_new).limit(0)

    def read(self) -> DataFrame:
        """Return the current snapshot, with one row per key."""
        return self._combine(self.changes())

    def append(self, changes: DataFrame, batch_id: str) -> None:
        """Append a batch's ``changes``. Replaying the last committed batch is a no-op."""
        current = self._manifest()
        if current.batch == batch_id:
            return
        updated = self._compacted(current)
        segments = [*updated.segments, self._write(changes, current, updated)]
        schema = changes.schema.jsonValue()
        updated = _Manifest(
            current.version + 1, batch_id, schema, segments, updated.retired
        )
        write_manifest(self._spark, self._path, asdict(updated))

    def _compacted(self, manifest: _Manifest) -> _Manifest:
        """Compact the smallest segments if there are enough and none is over half their total."""
        segments = sorted(manifest.segments)
        cumulative_sizes = list(accumulate(size for size, _ in segments))
        counts = range(_SEGMENTS_PER_COMPACTION, len(segments) + 1)
        num_to_compact = max(
            (n for n in counts if 2 * segments[n - 1][0] <= cumulative_sizes[n - 1]),
            default=0,
        )
        if not num_to_compact:
            return manifest
        merged = self._write(
            self._combine(self._read(manifest, segments[:num_to_compact])), manifest
        )
        retired = [segment_id for _, segment_id in segments[:num_to_compact]]
        return replace(
            manifest, segments=[*segments[num_to_compact:], merged], retired=retired
        )

    def _write(self, df: DataFrame, *manifests: _Manifest) -> tuple[int, int]:
        """Write a segment under the lowest ID unused by ``manifests``. Return its size and ID."""
        used_ids = {
            segment_id for manifest in manifests for _, segment_id in manifest.segments
        }
        used_ids.update(*(manifest.retired for manifest in manifests))
        segment_id = next(
            segment_id for segment_id in count() if segment_id not in used_ids
        )
        sorted_df = df.sortWithinPartitions(*self._order) if self._order else df
        sorted_df.write.mode("overwrite").parquet(self._folder(segment_id))
        return files.get_folder_size(self._spark, self._folder(segment_id)), segment_id

    def _read(
        self, manifest: _Manifest, segments: Sequence[tuple[int, int]]
    ) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(manifest.schema))
        return reader.parquet(*(self._folder(segment_id) for _, segment_id in segments))

    def _folder(self, segment_id: int) -> str:
        return f"{self._path}/segment-{segment_id}"

    def _manifest(self) -> _Manifest:
        return _Manifest(**read_manifest(self._spark, self._path))


def combine_shared_days(
    stored: DataFrame, key: Sequence[str], combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``combine`` only to the days that appear in more than one change log segment.

    Each segment must have one row per ``key``, which must include ``timestamp``. Days in a single
    segment pass through unchanged. The rest are repartitioned according to their row count and
    then aggregated. Map-side aggregation would hold a whole input split in memory for little
    benefit, since a key has at most one row per segment.

    Calling this triggers a Spark job to count rows per day. Timestamps must be within 1970-2099,
    which also bounds the number of days collected to the driver.
    """
    day = floor_to(F.col("timestamp"), DAY)
    file_path = stored.metadataColumn("_metadata")["file_path"]
    segment_dir = F.regexp_replace("file", "/[^/]*$", "")
    daily_counts = (
        stored.groupBy(day.alias("day"), file_path.alias("file"))
        .count()
        .groupBy("day")
        .agg(
            F.sum("count").alias("rows"),
            (F.min(segment_dir) != F.max(segment_dir)).alias("is_shared"),
        )
    )
    shared_days = dict(daily_counts.filter("is_shared").select("day", "rows").collect())
    if not shared_days:
        return stored
    is_shared = day.isin(*shared_days)
    num_partitions = math.ceil(sum(shared_days.values()) / _ROWS_PER_COMPACTION_TASK)
    merged_df = combine(stored.filter(is_shared).repartition(num_partitions, *key))
    return merged_df.unionByName(stored.filter(~is_shared))
