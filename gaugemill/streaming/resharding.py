"""Consume a stream across shard splits and merges, reading parent shards before their children.

A producer switches to a child shard when its current shard closes. To preserve per-producer order,
a child's records are buffered until every parent has been read up to its closing seq.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugemill.operators.ordered import with_running_total
from gaugemill.session import cached, truncate_lineage
from gaugemill.sinks.folders import read_dataset, write_batch
from gaugemill.sinks.upsert import UpsertTable
from gaugemill.streaming.run import StreamRun
from gaugemill.streaming.shards import ShardLedger

_COLUMNS = ("shard_id", "seq", "partition_key", "payload")
_PENDING_SCHEMA = "shard_id long, seq long, partition_key string, payload string"
_GENERATION_SCHEMA = "shard_id long, generation int"


class ReshardedCapture:
    """A table of released records, plus a buffer of records whose parent shards are unfinished.

    ``read_lineage`` is called for each batch. It returns one row per ``shard_id`` and ``parent_id``,
    with the parent's ``closing_seq`` and a ``parent_empty`` flag for parents with no records. A shard
    must be listed there before its first record arrives, or it is treated as a root shard.
    """

    def __init__(
        self, spark: SparkSession, path: str, read_lineage: Callable[[], DataFrame]
    ) -> None:
        self._spark = spark
        self._path = path
        self._read_lineage = read_lineage
        self._children = UpsertTable(spark, f"{path}/generations")

    def start(self, run: StreamRun, records: DataFrame) -> None:
        """Capture ``records``, deduplicating by shard and seq and keeping the earliest fetched."""
        ledger = ShardLedger(run.spark, run.checkpoint)

        def capture_batch(batch_df: DataFrame, batch_id: str) -> None:
            if ledger.has_recorded(batch_id):
                return
            receipt = ledger.receive(batch_df, batch_id)
            with cached(receipt.records) as new_records:
                if not self._children.has_applied(batch_id):
                    committed_positions = ledger.entries().select(
                        F.col("shard").cast("long"), "position"
                    )
                    self._sort_out(
                        new_records,
                        new_records.select("shard_id", "seq").union(
                            committed_positions
                        ),
                        batch_id,
                    )
                ledger.record(receipt, new_records)

        shard = F.col("shard_id").cast("string").alias("shard")
        fetched = records.select(
            shard, F.col("fetched_ts").alias("arrival_ts"), *_COLUMNS
        )
        run.for_each_batch("resharded", fetched, capture_batch)

    def released(self) -> DataFrame:
        """Return the released records with their ``generation`` and per-producer ``position``."""
        records = read_dataset(
            self._spark, f"{self._path}/released", f"{_PENDING_SCHEMA}, generation int"
        )
        group_keys = ["partition_key", "generation", "shard_id"]
        producer_window = Window.partitionBy("partition_key").orderBy(
            "generation", "shard_id"
        )
        preceding_count = F.sum("count").over(producer_window) - F.col("count")
        offsets = (
            records.groupBy(*group_keys).count().withColumn("before", preceding_count)
        )
        ranked = with_running_total(
            records, group_keys, "seq", {"earlier": (F.sum, F.lit(1))}
        )
        position = F.col("before") + F.coalesce("earlier", F.lit(0)) + 1
        joined = ranked.join(offsets, group_keys)
        return joined.select(*_COLUMNS, "generation", position.alias("position"))

    def held(self) -> DataFrame:
        """Return the buffered records that are still blocked on a parent shard."""
        blocked_shards = self._children.read(_GENERATION_SCHEMA).filter(
            F.col("generation").isNull()
        )
        all_buffered = read_dataset(
            self._spark, f"{self._path}/held", f"{_PENDING_SCHEMA}, batch string"
        )
        return all_buffered.join(blocked_shards, "shard_id", "semi")

    def _sort_out(
        self, new_records: DataFrame, consumed_seqs: DataFrame, batch_id: str
    ) -> None:
        """Release all unblocked records, new or buffered, and buffer the remaining new records."""
        positions = consumed_seqs.groupBy("shard_id").agg(
            F.max("seq").alias("position")
        )
        children = compute_shard_generations(
            self._read_lineage(), positions, self._children.read(_GENERATION_SCHEMA)
        )
        generation = (
            F.when(F.col("is_child"), F.col("generation"))
            .otherwise(0)
            .alias("generation")
        )

        def with_generation(df: DataFrame) -> DataFrame:
            joined = df.join(
                children.withColumn("is_child", F.lit(True)), "shard_id", "left"
            )
            return joined.select(*_COLUMNS, generation)

        buffered = self.held().filter(F.col("batch") != batch_id)
        unblocked = (
            with_generation(new_records)
            .union(with_generation(buffered))
            .filter(F.col("generation").isNotNull())
        )
        ordered = unblocked.sortWithinPartitions(
            "partition_key", "generation", "shard_id", "seq"
        )
        write_batch(ordered, f"{self._path}/released", batch_id)
        blocked = (
            with_generation(new_records)
            .filter(F.col("generation").isNull())
            .select(*_COLUMNS)
        )
        write_batch(blocked, f"{self._path}/held", batch_id)
        self._children.replace(children, batch_id)


def compute_shard_generations(
    lineage: DataFrame, positions: DataFrame, previous_generations: DataFrame
) -> DataFrame:
    """Compute each child shard's ``generation``: its parents' maximum plus one, or null if blocked.

    ``previous_generations`` is the result of an earlier call. Uses pointer jumping: each iteration
    replaces a shard's ancestors with their ancestors, doubling the distance covered. A shard with
    an unfinished parent gets a self-loop so that, like a shard in a cycle, it never reaches a root.
    """
    resolved = previous_generations.filter(F.col("generation").isNotNull())
    unresolved = lineage.join(resolved, "shard_id", "anti")
    unresolved_parents = unresolved.select(
        F.col("shard_id").alias("parent_id"), F.lit(True).alias("waits")
    )
    is_parent_finished = F.col("parent_empty") | (
        F.col("position") >= F.col("closing_seq")
    )
    ancestor = F.when(is_parent_finished, F.when(F.col("waits"), F.col("parent_id")))
    paths = truncate_lineage(
        unresolved.join(
            positions.withColumnRenamed("shard_id", "parent_id"), "parent_id", "left"
        )
        .join(resolved.withColumnRenamed("shard_id", "parent_id"), "parent_id", "left")
        .join(unresolved_parents.distinct(), "parent_id", "left")
        .select(
            "shard_id",
            ancestor.otherwise(F.col("shard_id")).alias("ancestor"),
            (F.coalesce("generation", F.lit(0)).cast("long") + 1).alias("steps"),
        )
    )
    generation_agg = F.when(F.count("ancestor") == 0, F.max("steps").cast("int")).alias(
        "generation"
    )
    resolved_count = 0
    while True:
        generations = paths.groupBy("shard_id").agg(generation_agg)
        previous_count = resolved_count
        resolved_count = generations.filter(F.col("generation").isNotNull()).count()
        if resolved_count == previous_count:
            return truncate_lineage(resolved.union(generations))
        ancestor_paths = paths.toDF("ancestor", "further", "more")
        paths = truncate_lineage(
            paths.join(ancestor_paths, "ancestor")
            .select("shard_id", "further", F.col("steps") + F.col("more"))
            .toDF(*paths.columns)
            .union(paths.filter(F.col("ancestor").isNull()))
            .groupBy("shard_id", "ancestor")
            .agg(F.max("steps").alias("steps"))
        )
