"""Search index sinks for window summaries, backed by an HTTP server or by files."""

import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugemill.schemas import INDEX_FIELD_TYPES, INDEX_NAME, WINDOW_SUMMARY_SCHEMA
from gaugemill.session import cached
from gaugemill.sinks.bulk import (
    CREATED,
    QUEUE_FULL,
    BulkPolicy,
    Client,
    Document,
    deliver,
)
from gaugemill.sinks.connection import PersistentConnection
from gaugemill.sinks.folders import read_dataset, write_batch_if_nonempty

_STORED_DOCUMENT_SCHEMA = "index_name string, type string, doc_id string, body string, attempts int, stored_us long"
_DEAD_LETTER_SCHEMA = "index_name string, doc_id string, body string, outcome string, attempts int, last_status int"


class SearchIndex(Protocol):
    """A sink that upserts documents by id."""

    def publish(self, documents: DataFrame, batch_id: str) -> None:
        """Index a batch of documents. Publishing the same batch again is idempotent."""


def accept_all(request: Sequence[Document], attempt: int) -> list[int]:
    """Return ``CREATED`` for every document, simulating an index that never throttles."""
    return [CREATED] * len(request)


@dataclass(frozen=True)
class FolderIndex:
    """A search index backed by a directory of JSON Lines files instead of a server.

    Documents go through the same bulk request and retry logic, with ``client`` supplying the
    statuses. Under a non-strict policy, failed documents are written to the ``dead_letters`` table.
    """

    path: str
    policy: BulkPolicy = BulkPolicy()
    client: Client = accept_all
    dead_letters: str | None = None

    def __post_init__(self) -> None:
        _validate_dead_letter_config(self.policy, self.dead_letters)

    def publish(self, documents: DataFrame, batch_id: str) -> None:
        """Write a batch of documents, overwriting any earlier output of the same batch."""
        results = deliver(documents, self.client, self.policy)
        if self.policy.strict:
            self._store(results, batch_id)
            return
        with cached(results):
            self._store(results, batch_id)
            write_batch_if_nonempty(
                _select_dead_letters(results), self.dead_letters, batch_id
            )

    def documents(self, spark: SparkSession) -> DataFrame:
        """Return the latest version of each document."""
        versions = read_dataset(spark, self.path, _STORED_DOCUMENT_SCHEMA, "json")
        latest = F.max_by(F.struct("type", "body", "attempts"), "stored_us")
        indexed_ts = F.timestamp_micros(F.max("stored_us")).alias("indexed_ts")
        return (
            versions.groupBy("doc_id", "index_name")
            .agg(latest.alias("latest"), indexed_ts)
            .select("index_name", "doc_id", "latest.*", "indexed_ts")
        )

    def dump(self, spark: SparkSession) -> DataFrame:
        """Return all documents in the index reports' input schema, plus their original ``id``.

        The reports need a numeric key, so ``doc_id`` is a 64-bit hash of the index name and id.
        """
        return self.documents(spark).select(
            F.xxhash64("index_name", "doc_id").alias("doc_id"),
            "index_name",
            "indexed_ts",
            "body",
            F.col("doc_id").alias("id"),
        )

    def summaries(self, spark: SparkSession, index_name: str = INDEX_NAME) -> DataFrame:
        """Return the window summaries stored in the given index."""
        documents = self.documents(spark).filter(F.col("index_name") == index_name)
        return documents.select(
            F.inline(F.array(F.from_json("body", WINDOW_SUMMARY_SCHEMA)))
        )

    def _store(self, results: DataFrame, batch_id: str) -> None:
        stored = results.filter(F.col("outcome") == "stored").select(
            "index_name",
            F.lit(self.policy.document_type).cast("string").alias("type"),
            F.col("doc_id").cast("string"),
            "body",
            "attempts",
            F.unix_micros(F.current_timestamp()).alias("stored_us"),
        )
        write_batch_if_nonempty(stored, self.path, batch_id, "json")


@dataclass(frozen=True)
class HttpIndex:
    """A search index accessed through the ``_bulk`` API. Executors write to it in parallel.

    ``headers`` are sent with every request, for example for authentication. ``open_url`` sends a
    request, by default over one connection per task; override it to sign requests or use a proxy.
    """

    endpoint: str
    policy: BulkPolicy = BulkPolicy()
    dead_letters: str | None = None
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60.0
    open_url: Callable = field(default_factory=PersistentConnection)

    def __post_init__(self) -> None:
        _validate_dead_letter_config(self.policy, self.dead_letters)

    def create(self, index_name: str = INDEX_NAME) -> None:
        """Create an index for window summaries."""
        mapping = {
            "properties": {
                name: {"type": dtype} for name, dtype in INDEX_FIELD_TYPES.items()
            }
        }
        if self.policy.document_type:
            mapping = {self.policy.document_type: mapping}
        resource = urllib.parse.quote(index_name, safe="")
        self._call(
            "PUT", resource, json.dumps({"mappings": mapping}), "application/json"
        )

    def publish(self, documents: DataFrame, batch_id: str) -> None:
        """Send a batch of documents to the server."""
        results = deliver(documents, self.send, self.policy)
        if self.policy.strict:
            results.write.format("noop").mode("append").save()
        else:
            write_batch_if_nonempty(
                _select_dead_letters(results), self.dead_letters, batch_id
            )

    def send(self, request: Sequence[Document], attempt: int) -> list[int]:
        """Post one bulk request and return each document's status."""
        # NDJSON is newline-delimited, so replace line breaks with spaces (equivalent in JSON).
        newline_to_space = str.maketrans("\r\n", "  ")
        ndjson = "".join(
            f"{doc['action']}\n{doc['body'].translate(newline_to_space)}\n"
            for doc in request
        )
        try:
            response = self._call("POST", "_bulk", ndjson, "application/x-ndjson")
        except urllib.error.HTTPError as error:
            if error.code != QUEUE_FULL:
                raise
            return [QUEUE_FULL] * len(request)
        return [item["index"]["status"] for item in response["items"]]

    def _call(self, method: str, resource: str, body: str, content_type: str) -> dict:
        request = urllib.request.Request(
            f"{self.endpoint.rstrip('/')}/{resource}",
            data=body.encode(),
            headers={**self.headers, "Content-Type": content_type},
            method=method,
        )
        with self.open_url(request, timeout=self.timeout_seconds) as response:
            return json.load(response)


def open_index(
    location: str, policy: BulkPolicy = BulkPolicy(), dead_letters: str | None = None
) -> SearchIndex:
    """Return an :class:`HttpIndex` for an HTTP(S) URL, otherwise a :class:`FolderIndex`."""
    index_cls = (
        HttpIndex if location.startswith(("http://", "https://")) else FolderIndex
    )
    return index_cls(location, policy, dead_letters=dead_letters)


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents that failed to index, with their delivery outcomes."""
    return read_dataset(spark, path, _DEAD_LETTER_SCHEMA)


def _select_dead_letters(results: DataFrame) -> DataFrame:
    return results.filter(F.col("outcome") != "stored").select(
        "index_name",
        F.col("doc_id").cast("string"),
        "body",
        "outcome",
        "attempts",
        "last_status",
    )


def _validate_dead_letter_config(policy: BulkPolicy, dead_letters: str | None) -> None:
    if not policy.strict and dead_letters is None:
        raise ValueError("A policy that is not strict needs a dead-letter table")
