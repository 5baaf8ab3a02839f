"""Create a randomly corrupted copy of a data directory for tests. All corruption is synthetic."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from gaugemill.functions.epochs import MAX_EPOCH_MILLIS, MAX_EPOCH_SECONDS
from tests.building import INFINITY, NAN

EDGE_CASE_TIMESTAMPS = [
    0,
    4,
    -1,
    MAX_EPOCH_SECONDS,
    MAX_EPOCH_SECONDS + 1,
    MAX_EPOCH_MILLIS + 1,
    2**63 - 1,
    -(2**63),
    None,
]
EDGE_CASE_STRINGS = ["", None, "null", "a\nb", "a/b=c%20", "\U0001f600", "￮"]


def write_corrupted_copy(source_dir, target_dir):
    """Write a shuffled, corrupted copy of each table.

    In tables without a primary key, a third of the output rows are duplicates.
    """
    rng = random.Random(1)
    for table_name, (corrupt_row, has_key) in _CORRUPTION_BY_TABLE.items():
        source_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        rows = source_table.to_pylist()
        for row in rng.sample(rows, len(rows) // 5):
            row.update(corrupt_row(row, rng))
        if not has_key:
            rows += [rows[len(rows) // 2]] * (len(rows) // 2)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            f"{target_dir}/{table_name}.parquet",
        )


def _corrupt_sample(row, chance):
    tag = chance.choice(["source", "cpu", "clustername", "esxhostname", "moid"])
    value = chance.choice([NAN, None, -5.5, 90.0, 100.0, 1234567.891])
    return chance.choice(
        [
            {"fields": {"usage_average": value}},
            {"timestamp": chance.choice(EDGE_CASE_TIMESTAMPS)},
            {"name": chance.choice(EDGE_CASE_STRINGS)},
            {"tags": {**(row["tags"] or {}), tag: chance.choice(EDGE_CASE_STRINGS)}},
            {"fields": None, "tags": None},
        ]
    )


def _corrupt_record(row, chance):
    arrival_ts = row["arrival_ts"].replace(microsecond=chance.choice([0, 1]))
    try:
        payload = dict(json.loads(row["payload"]))
    except (TypeError, ValueError):
        return {}
    overrides = chance.choice(
        [
            {"timestamp": chance.choice([*EDGE_CASE_TIMESTAMPS, 2**63, 1.0])},
            {
                "timestamp": int(arrival_ts.timestamp())
                + chance.choice([-901, -900, 60, 61])
            },
            {
                "fields": {
                    "usage_average": chance.choice(["NaN", "-Infinity", None, "1e1"]),
                    "": 1,
                }
            },
            {"tags": {"source": chance.choice([*EDGE_CASE_STRINGS, 7]), "a=b": True}},
            {},
        ]
    )
    payload_json = json.dumps(payload | overrides).replace('"name"', '"n\\u0061me"')
    return {
        "payload": payload_json + chance.choice([""] * 9 + [" x", "{}"]),
        "arrival_ts": arrival_ts
        + timedelta(seconds=0 if overrides else chance.randint(-4000, 4000)),
    }


def _corrupt_document(row, chance):
    key = chance.choice(["timestamp", "name", "maxCPU", "avgCPU"])
    value = chance.choice(
        [None, 7, 1_635_152_401_234, -20.9, "x", "12.5", True, [1], 1e19, 1.0]
    )
    body = json.dumps(json.loads(row["body"]) | {key: value})
    return {"body": chance.choice([body] * 5 + ["[1]", "", "null", f"{body} x"])}


def _make_corruptor(**values_by_column):
    def corrupt_row(row, chance):
        column = chance.choice(list(values_by_column))
        return {column: chance.choice(values_by_column[column])}

    return corrupt_row


_EDGE_CASE_NUMERIC_STRINGS = ["∞", "", "n/a", None, "-1,234.50"]

_CORRUPTION_BY_TABLE = {
    "metric_archive": (_corrupt_sample, False),
    "stream_records": (_corrupt_record, True),
    "feed_lines": (_corrupt_record, False),
    "index_documents": (_corrupt_document, True),
    "index_refusals": (_make_corruptor(attempt=[0, 1, 9], status=[400, 429]), False),
    "hourly_published": (
        _make_corruptor(
            name=EDGE_CASE_STRINGS,
            min=_EDGE_CASE_NUMERIC_STRINGS,
            avg=_EDGE_CASE_NUMERIC_STRINGS,
        ),
        False,
    ),
    "host_inventory": (
        _make_corruptor(
            cores=[None, 0, -4], team=EDGE_CASE_STRINGS, clustername=EDGE_CASE_STRINGS
        ),
        True,
    ),
    "reshard_records": (
        _make_corruptor(
            payload=EDGE_CASE_STRINGS[:1], partition_key=["", "A"], seq=[1, 2]
        ),
        False,
    ),
    "shard_lineage": (
        _make_corruptor(parent_empty=[True, False], closing_seq=[0]),
        False,
    ),
    "events": (
        _make_corruptor(value=[NAN, INFINITY, None], ts=[None, datetime(1969, 12, 31)]),
        False,
    ),
}
