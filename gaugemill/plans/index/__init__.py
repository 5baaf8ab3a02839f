"""Plans for reading, validating, backfilling and rebuilding search indexes."""

from pyspark.sql import DataFrame, SparkSession

from gaugemill.jobs import indexing
from gaugemill.operators.documents import conform_to_index_schema, with_parsed_summary
from gaugemill.schemas import WINDOW_SUMMARY_SCHEMA
from gaugemill.session import new_work_dir
from gaugemill.sinks.bulk import BulkPolicy
from gaugemill.sinks.search_index import FolderIndex
from gaugemill.sources.tables import read_archived_samples, read_index_dump, read_table


def index_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all published documents and parse them into typed summaries."""
    summaries = with_parsed_summary(read_index_dump(spark, data_dir))
    return summaries.select("doc_id", "index_name", *WINDOW_SUMMARY_SCHEMA.names)


def index_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate documents against the index schema and return the values that would be indexed."""
    return conform_to_index_schema(read_index_dump(spark, data_dir))


def index_bulk_export(
    spark: SparkSession,
    data_dir: str,
    max_documents: int = BulkPolicy.max_documents,
    max_bytes: int = BulkPolicy.max_bytes,
) -> DataFrame:
    """Export the documents as bulk requests limited by document count and byte size."""
    batched_docs = indexing.export_bulk_requests(
        read_index_dump(spark, data_dir),
        new_work_dir(spark, "bulk-export"),
        BulkPolicy(max_documents, max_bytes),
    )
    return batched_docs.select(
        "doc_id", "action", "bytes", "writer", "request_no", "position"
    )


def index_write_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate writes with retries to an overloaded index and return each document's outcome."""
    work_dir = new_work_dir(spark, "busy-index")
    return indexing.simulate_delivery(
        read_index_dump(spark, data_dir),
        read_table(spark, data_dir, "index_refusals"),
        f"{work_dir}/index",
        f"{work_dir}/dead-letters",
    )


def index_dedup_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the indexes, deduplicating to one document per window with a stable ID."""
    work_dir = new_work_dir(spark, "rebuilt-index")
    return indexing.rebuild_index(
        read_index_dump(spark, data_dir),
        FolderIndex(f"{work_dir}/index"),
        f"{work_dir}/survivors",
        f"{work_dir}/quarantine",
    )


def index_backfill_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty index with five-second summaries of the archive and return its contents."""
    index = FolderIndex(new_work_dir(spark, "backfilled-index"))
    indexing.backfill_index(read_archived_samples(spark, data_dir), index)
    return index.summaries(spark)
