"""Tests for index documents, bulk requests and delivery. HTTP is stubbed; no network is used."""

import io
import json
import random
import urllib.error
from itertools import groupby, pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from gaugemill.jobs import indexing
from gaugemill.operators.documents import (
    conform_to_index_schema,
    to_summary_documents,
    with_parsed_summary,
)
from gaugemill.schemas import INDEX_DOCUMENT_SCHEMA, WINDOW_SUMMARY_SCHEMA
from gaugemill.sinks import bulk
from gaugemill.sinks.bulk import BulkPolicy
from gaugemill.sinks.folders import read_batches
from gaugemill.sinks.search_index import (
    FolderIndex,
    HttpIndex,
    open_index,
    read_dead_letters,
)
from tests.building import (
    INFINITY,
    NAN,
    make_df,
    datetime_at,
    epoch_millis_at,
    sample,
    make_samples,
)
from tests.comparing import assert_rows

REJECTION_SCHEMA = "doc_id long, attempt int, status int"


def documents(spark, bodies, index_name="site"):
    rows = [
        (doc_id, index_name, datetime_at(0), body) for doc_id, body in enumerate(bodies)
    ]
    return make_df(spark, rows, INDEX_DOCUMENT_SCHEMA)


def read_stored_lines(path):
    return [
        line
        for file in Path(path).rglob("part-*")
        for line in file.read_text().splitlines()
    ]


def test_summaries_round_trip_through_index(spark, folder):
    rows = [
        (None, None, None, None, 5000),
        ("null", NAN, NAN, NAN, 5000),
        ("", INFINITY, -INFINITY, 0.1 + 0.2, 5000),
        ('a"\\\n負', 1e300, 5e-324, 1.0, -5000),
    ]
    index = FolderIndex(folder)
    index.publish(
        to_summary_documents(make_df(spark, rows, WINDOW_SUMMARY_SCHEMA), 5), "one"
    )
    assert_rows(index.summaries(spark), rows)
    targets_df = index.documents(spark).select("index_name", "type").distinct()
    assert_rows(targets_df, [("metrics", "cpu")])
    null_fields_body = (
        '{"timestamp":5000,"name":null,"maxCPU":null,"minCPU":null,"avgCPU":null}'
    )
    assert index.documents(spark).filter(F.col("body") == null_fields_body).count() == 1


def test_fields_parse_independently_but_schema_conformance_is_per_document(spark):
    bodies = [
        '{"name":"a","maxCPU":20.9,"minCPU":"-20.9","avgCPU":null,"timestamp":0,"x":[]}',
        '{"name":7,"maxCPU":"NaN","minCPU":"low","avgCPU":true,"timestamp":1.0}',
        '{"Name":"a","maxCPU":1e19}',
        '{"timestamp":-1}',
        "{}",
        "[1]",
        '{"name":"a"} trailing',
    ]
    null_fields = (None,) * 5
    assert_rows(
        with_parsed_summary(documents(spark, bodies)).select(
            "doc_id", *WINDOW_SUMMARY_SCHEMA.names
        ),
        [
            (0, "a", 20.9, -20.9, None, 0),
            (1, None, NAN, None, None, None),
            (2, None, 1e19, None, None, None),
            (3, None, None, None, None, -1),
            *((doc_id, *null_fields) for doc_id in (4, 5, 6)),
        ],
    )
    assert_rows(
        conform_to_index_schema(documents(spark, bodies)).withColumn(
            "timestamp", F.unix_millis("timestamp")
        ),
        [
            (0, True, "a", 20, -20, None, 0),
            *((n, n == 4, *null_fields) for n in range(1, 7)),
        ],
    )


def test_exported_bulk_requests_are_packed_up_to_policy_limits(spark, folder):
    rng = random.Random(4)
    bodies = [
        '{\n"x":"' + "é" * rng.choice([1, 1, 30, 200]) + '"}' for _ in range(25_000)
    ]
    policy = BulkPolicy(max_documents=3, max_bytes=300)
    documents_df = documents(spark, bodies, 'q"').coalesce(2)
    packed_df = indexing.export_bulk_requests(documents_df, folder, policy)
    rows = packed_df.sort("writer", "request_no", "position").collect()

    assert sorted(row.doc_id for row in rows) == list(range(len(bodies)))
    for row in rows:
        assert (
            row.action
            == f'{{"index":{{"_index":"q\\"","_type":"cpu","_id":"{row.doc_id}"}}}}'
        )
        assert row.bytes == len(f"{row.action}\n{bodies[row.doc_id]}\n".encode())
    for writer, writer_rows in groupby(rows, lambda row: row.writer):
        requests = [
            list(request)
            for _, request in groupby(writer_rows, lambda row: row.request_no)
        ]
        assert [request[0].request_no for request in requests] == list(
            range(1, len(requests) + 1)
        )
        for request in requests:
            assert [row.position for row in request] == [1, 2, 3][: len(request)]
            assert len(request) == 1 or sum(row.bytes for row in request) <= 300
        for request, next_request in pairwise(requests):
            assert (
                len(request) == 3
                or sum(row.bytes for row in [*request, next_request[0]]) > 300
            )
        pairs = [
            (row.action, row.body.replace("\n", " "))
            for batch in requests
            for row in batch
        ]
        lines = read_stored_lines(f"{folder}/lines/batch=full/writer={writer}")
        assert list(zip(lines[::2], lines[1::2], strict=True)) == pairs


def test_every_document_is_stored_once_or_dead_lettered(spark, folder):
    rejections = [
        (1, 1, 429),
        *((2, attempt, 429) for attempt in range(1, 7)),
        (3, 1, 429),
        (3, 2, 429),
        (3, 2, 503),
        (4, 2, 400),
        (99, 1, 400),
    ]
    outcomes_df = indexing.simulate_delivery(
        documents(spark, ["{}"] * 5),
        make_df(spark, rejections, REJECTION_SCHEMA),
        f"{folder}/index",
        f"{folder}/dead",
    )
    stored = [(0, "stored", 1, 201), (1, "stored", 2, 201), (4, "stored", 1, 201)]
    assert_rows(outcomes_df, [*stored, (2, "exhausted", 5, 429), (3, "failed", 2, 503)])
    assert len(read_stored_lines(f"{folder}/index")) == 3
    dead_letters_df = read_dead_letters(spark, f"{folder}/dead")
    assert_rows(dead_letters_df.select("doc_id", "body"), [("2", "{}"), ("3", "{}")])


def test_strict_policy_raises_on_rejected_document(spark, folder):
    documents_df = documents(spark, ["{}"] * 2)
    rejections_df = make_df(spark, [(1, 1, 400)], REJECTION_SCHEMA)
    with pytest.raises(
        PythonException, match="refused document 1 with status 400 after 1"
    ):
        indexing.simulate_delivery(
            documents_df, rejections_df, folder, None, BulkPolicy()
        )


def test_non_strict_policy_requires_dead_letter_path(folder):
    with pytest.raises(ValueError, match="dead-letter"):
        open_index(folder, BulkPolicy(strict=False))


def test_retries_only_rejected_documents_with_exponential_backoff(monkeypatch):
    sent_ids, delays = [], []
    monkeypatch.setattr(bulk.time, "sleep", delays.append)

    def send_throttled(request, attempt):
        sent_ids.append([document["doc_id"] for document in request])
        return [429 if attempt <= document["doc_id"] else 200 for document in request]

    request = [{"doc_id": 0}, {"doc_id": 3}, {"doc_id": 1}]
    assert bulk.send_request(request, send_throttled, BulkPolicy(pause_seconds=1)) == (
        [1, 4, 2],
        [200] * 3,
    )
    assert sent_ids == [[0, 3, 1], [3, 1], [3], [3]]
    assert delays == [1, 2, 4]


def test_executors_post_bulk_requests_to_server(spark, folder):
    def capture_request(request, timeout):
        lines = request.data.decode().splitlines()
        captured = {
            "url": request.full_url,
            "type": request.headers["Content-type"],
            "lines": lines,
        }
        Path(folder, json.loads(lines[0])["index"]["_id"]).write_text(
            json.dumps(captured)
        )
        return io.StringIO(
            json.dumps({"items": [{"index": {"status": 201}}] * (len(lines) // 2)})
        )

    policy = BulkPolicy(document_type=None)
    index = HttpIndex("http://index.example/", policy, open_url=capture_request)
    index.publish(documents(spark, ['{"a":\n1}'] * 5).coalesce(1), "one")

    posts = [json.loads(path.read_text()) for path in sorted(Path(folder).iterdir())]
    assert [len(post["lines"]) // 2 for post in posts] == [2, 2, 1]
    assert posts[2] == {
        "url": "http://index.example/_bulk",
        "type": "application/x-ndjson",
        "lines": ['{"index":{"_index":"site","_id":"4"}}', '{"a": 1}'],
    }


def test_request_level_http_error_is_retryable_only_for_429():
    def make_failing_index(status):
        def raise_http_error(request, timeout):
            raise urllib.error.HTTPError(request.full_url, status, "refused", {}, None)

        return HttpIndex("http://index.example", open_url=raise_http_error)

    request = [{"action": "{}", "body": "{}"}] * 2
    assert make_failing_index(429).send(request, 1) == [429, 429]
    with pytest.raises(urllib.error.HTTPError):
        make_failing_index(500).send(request, 1)


def test_reuses_connection_until_server_closes_it(monkeypatch):
    requests_by_connection = []

    class FakeConnection:
        """HTTP connection stub that serves two requests, then raises ConnectionResetError."""

        def __init__(self, host, timeout):
            requests_by_connection.append([])

        def request(self, method, resource, body, headers):
            if len(requests_by_connection[-1]) == 2:
                raise ConnectionResetError
            requests_by_connection[-1].append(resource)

        def getresponse(self):
            return SimpleNamespace(
                status=200, read=lambda: b'{"items":[{"index":{"status":201}}]}'
            )

        def close(self):
            pass

    monkeypatch.setattr("http.client.HTTPConnection", FakeConnection)
    index = HttpIndex("http://index.example")
    assert [index.send([{"action": "{}", "body": "{}"}], 1) for _ in range(3)] == [
        [201]
    ] * 3
    assert requests_by_connection == [["/_bulk", "/_bulk"], ["/_bulk"]]


def test_creates_index_with_mapping():
    calls = []

    def capture_request(request, timeout):
        calls.append((request.method, request.full_url, json.loads(request.data)))
        return io.StringIO("{}")

    HttpIndex("http://index.example", open_url=capture_request).create()
    [(method, url, body)] = calls
    assert (method, url) == ("PUT", "http://index.example/metrics")
    types = [field["type"] for field in body["mappings"]["cpu"]["properties"].values()]
    assert types == ["keyword", "long", "long", "long", "date"]


def test_backfill_is_idempotent(spark, folder):
    rows = [sample(0, 1), sample(4, 3), sample(5, 9), *[sample(0, 7, timestamp=-1)] * 2]
    index = FolderIndex(folder)
    for _ in range(2):
        indexing.backfill_index(make_samples(spark, rows), index)
    assert_rows(
        index.summaries(spark), [("host_cpu", 3.0, 1.0, 2.0, epoch_millis_at(5))]
    )
    assert len(read_stored_lines(folder)) == 1


def test_rebuild_keeps_latest_document_per_window(spark, folder):
    first_body = '{"name":"a","timestamp":5}'
    second_body = '{"timestamp":5,"name":"a"}'
    other_body = '{"name":"b","timestamp":5}'
    dump_df = documents(
        spark, [first_body, second_body, other_body, other_body, '{"name":"a"}']
    )
    for _ in range(2):
        index = FolderIndex(f"{folder}/index")
        deduplicated_df = indexing.rebuild_index(
            dump_df, index, f"{folder}/report", f"{folder}/unplaced"
        )
    assert_rows(
        deduplicated_df.select("doc_id", "body", "copies", "conflicting"),
        [(1, second_body, 2, True), (3, other_body, 2, False)],
    )
    stored_ids = [
        (json.loads(line)["doc_id"],) for line in read_stored_lines(f"{folder}/index")
    ]
    assert_rows(deduplicated_df.select("stable_id").distinct(), stored_ids)
    assert_rows(read_batches(spark, f"{folder}/unplaced").select("doc_id"), [(4,)])


def test_oversized_or_duplicate_key_field_does_not_affect_other_fields(spark):
    valid_fields = '"name":"m","minCPU":"1.5","avgCPU":2.0,"timestamp":5000'
    duplicate_keys = '"x":{"a":1,"a":2}'
    huge_number = "9" * 1100
    edge_cases = [
        f'"maxCPU":{huge_number}',
        duplicate_keys,
        f'"{"k" * 60_000}":[{huge_number}]',
    ]
    malformed = [
        f"{{{duplicate_keys},{valid_fields}}}{suffix}" for suffix in (" x", ",{}", "]")
    ]
    malformed.append(f"{{{duplicate_keys},'a':1}}")
    dump_df = documents(
        spark, [f"{{{field},{valid_fields}}}" for field in edge_cases] + malformed
    )
    parsed_rows = [("m", max_cpu, 1.5, 2.0, 5000) for max_cpu in (INFINITY, None, None)]
    assert_rows(
        with_parsed_summary(dump_df).select(*WINDOW_SUMMARY_SCHEMA.names),
        parsed_rows + [(None,) * 5] * 4,
    )
    assert_rows(
        conform_to_index_schema(dump_df).filter("conforms").select("doc_id"),
        [(1,), (2,)],
    )
