"""Convert between rows and the JSON documents of a search index.

A document is a row with ``index_name``, ``doc_id`` and ``body``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from gaugemill.functions import json_text
from gaugemill.functions.epochs import MAX_EPOCH_MILLIS
from gaugemill.functions.figures import cut_to_long
from gaugemill.operators.columns import with_column_once
from gaugemill.schemas import (
    DOCUMENT_TYPE,
    INDEX_NAME,
    SUMMARY_STAT_COLUMNS,
    WINDOW_SUMMARY_SCHEMA,
)

_KEEP_NULLS = {"ignoreNullFields": "false"}

_READERS = {
    StringType(): json_text.as_string,
    DoubleType(): json_text.as_double,
    LongType(): json_text.as_long,
}


def stable_id(*parts: Column) -> Column:
    """Hash ``parts`` into a deterministic ID, so that document writes are idempotent upserts."""
    return F.sha2(F.to_json(F.array(*(part.cast("string") for part in parts))), 256)


def to_documents(df: DataFrame, index_name: str, doc_id: Column) -> DataFrame:
    """Serialize each row as a JSON document, including null fields."""
    return df.select(
        F.lit(index_name).alias("index_name"),
        doc_id.alias("doc_id"),
        F.to_json(F.struct("*"), _KEEP_NULLS).alias("body"),
    )


def to_summary_documents(
    summaries: DataFrame, window_seconds: int, index_name: str = INDEX_NAME
) -> DataFrame:
    """Convert window summaries to documents keyed by metric, window length and timestamp."""
    window_id = stable_id(F.col("name"), F.lit(window_seconds), F.col("timestamp"))
    return to_documents(
        summaries.select("timestamp", "name", *SUMMARY_STAT_COLUMNS),
        index_name,
        window_id,
    )


def with_bulk_action(
    documents: DataFrame, document_type: str | None = DOCUMENT_TYPE
) -> DataFrame:
    """Add each document's bulk ``action`` line and the size of both its lines in ``bytes``.

    Pass None as ``document_type`` for newer index servers, which have no document types.
    """
    metadata = F.struct(
        F.col("index_name").alias("_index"),
        F.lit(document_type).cast("string").alias("_type"),
        F.col("doc_id").cast("string").alias("_id"),
    )
    action = F.to_json(F.struct(metadata.alias("index")), {"ignoreNullFields": "true"})
    return documents.withColumn("action", action).withColumn(
        "bytes", F.octet_length("action").cast("long") + F.octet_length("body") + 2
    )


def with_parsed_summary(documents: DataFrame) -> DataFrame:
    """Parse each body using the summary schema. Missing or wrongly typed fields become null."""
    return _with_json_tree(documents).select(*documents.columns, *_summary_columns())


def has_valid_window_key() -> Column:
    """Check that a :func:`with_parsed_summary` row has a name and a timestamp in 1970-2099.

    The result is never null.
    """
    return F.col("name").isNotNull() & _is_valid_index_timestamp(
        F.col("timestamp")
    ).eqNullSafe(True)


def conform_to_index_schema(documents: DataFrame) -> DataFrame:
    """Coerce each document to the index schema: a keyword, three integers and a date.

    The index rejects the whole document if any field has a type mismatch, so such a document
    has ``conforms`` set to false and null values. Missing and null fields are allowed.
    """
    index_fields = {
        "name": F.col("name"),
        **{stat: cut_to_long(F.col(stat)) for stat in SUMMARY_STAT_COLUMNS},
        "timestamp": F.when(
            _is_valid_index_timestamp(F.col("timestamp")),
            F.timestamp_millis("timestamp"),
        ),
    }
    conforms = F.col("_tree").isNotNull()
    for name, value in index_fields.items():
        conforms &= value.isNotNull() | ~json_text.is_present(
            json_text.get_member(F.col("_tree"), name)
        )
    return (
        _with_json_tree(documents)
        .select("doc_id", "_tree", *_summary_columns())
        .withColumn("conforms", conforms)
        .select(
            "doc_id",
            "conforms",
            *(
                F.when(F.col("conforms"), value).alias(name)
                for name, value in index_fields.items()
            ),
        )
    )


def _with_json_tree(documents: DataFrame) -> DataFrame:
    tree = json_text.parse_object(F.col("body"), WINDOW_SUMMARY_SCHEMA.names)
    return with_column_once(documents, "_tree", tree)


def _summary_columns() -> list[Column]:
    return [
        _READERS[field.dataType](
            json_text.get_member(F.col("_tree"), field.name)
        ).alias(field.name)
        for field in WINDOW_SUMMARY_SCHEMA
    ]


def _is_valid_index_timestamp(epoch_millis: Column) -> Column:
    return epoch_millis.between(0, MAX_EPOCH_MILLIS)
