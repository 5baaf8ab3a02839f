"""Search index maintenance: backfills, rebuilds and bulk exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugemill.operators.documents import (
    has_valid_window_key,
    stable_id,
    to_summary_documents,
    with_parsed_summary,
)
from gaugemill.operators.samples import filter_valid_timestamps
from gaugemill.operators.windows import WINDOW_SECONDS, compute_window_summaries
from gaugemill.schemas import INDEX_NAME
from gaugemill.session import get_shuffle_partition_count
from gaugemill.sinks.bulk import CREATED, BulkPolicy, Document, assign_bulk_requests
from gaugemill.sinks.folders import FULL_BATCH_NAME, save, write_batch
from gaugemill.sinks.search_index import FolderIndex, SearchIndex, read_dead_letters


def backfill_index(
    samples: DataFrame,
    index: SearchIndex,
    index_name: str = INDEX_NAME,
    window_seconds: int = WINDOW_SECONDS,
    batch: str = "backfill",
) -> None:
    """Publish event-time window summaries of archived samples.

    Document ids match those of the streaming job, so reruns create no duplicates. Use a distinct
    ``batch`` name for each archive range that is backfilled separately.
    """
    summaries = compute_window_summaries(
        filter_valid_timestamps(samples),
        F.timestamp_seconds("timestamp"),
        window_seconds,
    )
    index.publish(to_summary_documents(summaries, window_seconds, index_name), batch)


def rebuild_index(
    documents: DataFrame, index: SearchIndex, report_path: str, quarantine: str
) -> DataFrame:
    """Copy the latest document for each window into ``index``, using a stable id.

    Documents without a name or timestamp go to ``quarantine``. Returns the deduplicated documents,
    saved at ``report_path``, with their number of ``copies`` and a ``conflicting`` flag.
    """
    summaries = with_parsed_summary(documents)
    write_batch(
        summaries.filter(~has_valid_window_key()).select(*documents.columns), quarantine
    )

    key_columns = ("index_name", "name", "timestamp")
    deduplicated = (
        summaries.filter(has_valid_window_key())
        .groupBy("timestamp", "index_name", "name")
        .agg(
            F.max(F.struct("indexed_ts", "doc_id", "body")).alias("last"),
            F.count("*").alias("copies"),
            (F.min("body") != F.max("body")).alias("conflicting"),
        )
        .withColumn("stable_id", stable_id(*map(F.col, key_columns)))
        .select(
            *key_columns,
            "last.doc_id",
            "last.body",
            "copies",
            "conflicting",
            "stable_id",
        )
    )
    report = save(deduplicated, report_path)
    index.publish(
        report.select("index_name", report.stable_id.alias("doc_id"), "body"), "rebuild"
    )
    return report


def export_bulk_requests(
    documents: DataFrame, path: str, policy: BulkPolicy = BulkPolicy()
) -> DataFrame:
    """Export documents as bulk requests, for loading into an index that Spark cannot reach.

    ``<path>/lines`` is partitioned by writer and lists the requests in order, each action followed
    by its body. ``<path>/packed``, which is returned, records where each request starts.
    """
    assignments = save(
        assign_bulk_requests(documents.select("index_name", "doc_id", "body"), policy),
        f"{path}/packed",
    )
    bulk_entry = F.concat_ws("\n", "action", F.translate("body", "\r\n", "  "))
    lines = (
        assignments.repartitionById(
            get_shuffle_partition_count(documents.sparkSession),
            F.col("writer").cast("int"),
        )
        .sortWithinPartitions("writer", "request_no", "position")
        .select("writer", bulk_entry)
    )
    write_batch(lines, f"{path}/lines", file_format="text", folders=["writer"])
    return assignments


def simulate_delivery(
    documents: DataFrame,
    rejections: DataFrame,
    index_path: str,
    dead_letter_path: str,
    policy: BulkPolicy = BulkPolicy(strict=False, pause_seconds=0),
) -> DataFrame:
    """Evaluate a bulk policy by replaying recorded rejections against a file-backed index.

    ``rejections`` has the ``status`` for each rejected ``doc_id`` and ``attempt``; duplicates use
    the highest status. Returns each document's outcome, read from the index and the dead letters.
    """
    responses = rejections.groupBy("doc_id").agg(
        F.array(
            *(
                F.max(F.when(F.col("attempt") == attempt, F.col("status")))
                for attempt in range(1, policy.max_attempts + 1)
            )
        ).alias("answers")
    )
    with_responses = documents.select("index_name", "doc_id", "body").join(
        responses, "doc_id", "left"
    )
    index = FolderIndex(index_path, policy, _get_recorded_statuses, dead_letter_path)
    index.publish(with_responses, FULL_BATCH_NAME)

    spark = documents.sparkSession
    columns = ("doc_id", "outcome", "attempts", "last_status")
    stored = index.documents(spark).withColumns(
        {"outcome": F.lit("stored"), "last_status": F.lit(CREATED)}
    )
    outcomes = stored.select(*columns).unionByName(
        read_dead_letters(spark, dead_letter_path).select(*columns)
    )
    return outcomes.withColumn(
        "doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType)
    )


def _get_recorded_statuses(request: Sequence[Document], attempt: int) -> list[int]:
    statuses = [
        doc["answers"][attempt - 1] if doc["answers"] else None for doc in request
    ]
    return [CREATED if status is None else status for status in statuses]
