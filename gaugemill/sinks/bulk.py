"""Batch documents into bulk requests and send them to a search index.

Each task is one writer. It streams its documents, holding one Arrow batch in memory at a time.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from gaugemill.operators.documents import with_bulk_action
from gaugemill.schemas import DOCUMENT_TYPE

CREATED = 201
QUEUE_FULL = 429
_SUCCESS_STATUSES = (200, CREATED)

Document = Mapping[str, Any]

# Sends one request, given its documents and the attempt number, and returns a status per document.
Client = Callable[[Sequence[Document], int], Sequence[int]]


class DeliveryError(RuntimeError):
    """Raised when the index rejects a document."""


@dataclass(frozen=True)
class BulkPolicy:
    """Size limits, retries and error handling for bulk requests.

    Attributes:
        max_documents: Maximum documents per request. Increase to hundreds for a production index.
        max_bytes: Maximum bytes per request. An oversized document is sent in its own request.
        max_attempts: Maximum attempts per document while the index's queue is full (HTTP 429).
        pause_seconds: Backoff before the first retry. Doubles with each subsequent retry.
        strict: Whether to fail the job when a document cannot be indexed.
        document_type: The mapping type set in each action, or None for servers without types.
    """

    max_documents: int = 2
    max_bytes: int = 1_048_576
    max_attempts: int = 5
    pause_seconds: float = 0.05
    strict: bool = True
    document_type: str | None = DOCUMENT_TYPE

    def __post_init__(self) -> None:
        if min(self.max_documents, self.max_bytes, self.max_attempts) < 1:
            raise ValueError("Request limits and attempts must be at least 1")


class _RequestCounter:
    """Assigns each of a writer's documents a request number and a position in that request."""

    def __init__(self, policy: BulkPolicy) -> None:
        self._policy = policy
        self._request_no = self._position = self._bytes = 0

    def place(self, size: int) -> tuple[int, int]:
        has_capacity = 0 < self._position < self._policy.max_documents
        if not (has_capacity and self._bytes + size <= self._policy.max_bytes):
            self._request_no, self._position, self._bytes = self._request_no + 1, 0, 0
        self._position += 1
        self._bytes += size
        return self._request_no, self._position


def assign_bulk_requests(
    documents: DataFrame, policy: BulkPolicy = BulkPolicy()
) -> DataFrame:
    """Add ``action``, ``bytes`` and each document's ``writer``, ``request_no`` and ``position``."""

    def assign_request_numbers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = _RequestCounter(policy)
        for batch in batches:
            assignments = [counter.place(size) for size in batch["bytes"].to_pylist()]
            yield batch.append_column(
                "request_no",
                pa.array([request_no for request_no, _ in assignments], pa.int64()),
            ).append_column(
                "position",
                pa.array([position for _, position in assignments], pa.int32()),
            )

    actions = with_bulk_action(documents, policy.document_type).withColumn(
        "writer", F.spark_partition_id().cast("long")
    )
    schema = StructType(list(actions.schema)).add("request_no", LongType())
    return actions.mapInArrow(
        assign_request_numbers, schema.add("position", IntegerType())
    )


def deliver(
    documents: DataFrame, client: Client, policy: BulkPolicy = BulkPolicy()
) -> DataFrame:
    """Send documents through ``client`` and add ``attempts``, ``last_status`` and ``outcome``.

    The outcome is ``stored``, ``failed`` (non-retryable error) or ``exhausted`` (queue still full
    after all retries). Delivery is lazy: nothing is sent until an action runs. A re-executed task
    resends its documents, which is safe because document IDs make the writes idempotent.
    """

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            attempts, statuses = [], []
            for request in _iter_requests(batch, policy):
                request_attempts, request_statuses = send_request(
                    request, client, policy
                )
                attempts += request_attempts
                statuses += request_statuses
            yield batch.append_column(
                "attempts", pa.array(attempts, pa.int32())
            ).append_column("last_status", pa.array(statuses, pa.int32()))

    actions = with_bulk_action(documents, policy.document_type)
    schema = StructType(list(actions.schema)).add("attempts", IntegerType())
    status = F.col("last_status")
    outcome = (
        F.when(status.isin(*_SUCCESS_STATUSES), "stored")
        .when(status == QUEUE_FULL, "exhausted")
        .otherwise("failed")
    )
    results = actions.mapInArrow(
        send_partition, schema.add("last_status", IntegerType())
    )
    return results.withColumn("outcome", outcome)


class _Request(Sequence):
    """A lazy view of a row range in an Arrow batch, converted to Python objects only on access."""

    def __init__(
        self, get_documents: Callable[[], list[Document]], rows: range
    ) -> None:
        self._documents, self._rows = get_documents, rows

    def __len__(self) -> int:
        return len(self._rows)

    def __getitem__(self, index: int) -> Document:
        return self._documents()[self._rows[index]]


def _iter_requests(batch: pa.RecordBatch, policy: BulkPolicy) -> Iterator[_Request]:
    counter = _RequestCounter(policy)
    get_documents = cache(batch.to_pylist)
    sizes = batch["bytes"].to_numpy().tolist()
    offsets = [i for i, size in enumerate(sizes) if counter.place(size)[1] == 1]
    return (
        _Request(get_documents, range(*bounds))
        for bounds in pairwise([*offsets, len(batch)])
    )


def send_request(
    request: Sequence[Document], client: Client, policy: BulkPolicy
) -> tuple[list[int], list[int]]:
    """Send a request, retrying throttled documents. Return per-document attempts and statuses."""
    attempts = [0] * len(request)
    statuses = [0] * len(request)
    pending = list(range(len(request)))
    for attempt in range(1, policy.max_attempts + 1):
        if attempt > 1 and policy.pause_seconds:
            time.sleep(policy.pause_seconds * 2 ** (attempt - 2))
        response_statuses = client(
            request if attempt == 1 else [request[i] for i in pending], attempt
        )
        for position, status in zip(pending, response_statuses, strict=True):
            attempts[position], statuses[position] = attempt, status
        pending = [position for position in pending if statuses[position] == QUEUE_FULL]
        if not pending:
            break
    if policy.strict:
        for position, (attempt_count, status) in enumerate(
            zip(attempts, statuses, strict=True)
        ):
            if status not in _SUCCESS_STATUSES:
                document = request[position]
                raise DeliveryError(
                    f"Index {document['index_name']} refused document {document['doc_id']} "
                    f"with status {status} after {attempt_count} attempt(s)"
                )
    return attempts, statuses
