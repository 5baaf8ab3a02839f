"""Tests for payload validation and parsing. The invalid payloads are synthetic."""

import json
import random
import re

import pytest
from gaugemill.operators import ingest
from gaugemill.sinks.folders import read_batches
from tests.building import payload, record, records
from tests.comparing import assert_rows

PAYLOADS_BY_REJECTION_REASON = {
    None: [
        "{}",
        ' \t{ "name" : null , "tags" : { } }\r\n',
        '{"n\\u0061me":"a\\"b\\\\","t\\u0069\\u006Destamp":-0}',
        '{"timestamp":9223372036854775807}',
        '{"timestamp":-9223372036854775808}',
        '{"fields":{"a":1e999,"b":"-1.5E3","c":"NaN","d":"-Infinity","":null}}',
        '{"tags":{"a":7,"b":true,"c":"}{,","d":"\U0001f600"}}',
        json.dumps({"tags": {"note": '"\\' * 50_000}}),
        json.dumps({"tags": dict.fromkeys(map(str, range(20_000)), "x")}),
    ],
    "empty": ["", " \t\r\n"],
    "malformed": [
        '{"name":',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{"name":"a",}',
        "{'name':'a'}",
        '{"fields":{"a":NaN}}',
        '{"timestamp":01}',
        '{"name":"a\tb"}',
        " ",
    ],
    "not_object": ["null", "7", '"ping"', "[{}]"],
    "unknown_key": ['{"Name":"a"}', '{"name":7,"agent":null}'],
    "bad_name": ['{"name":7}', '{"name":["a"],"timestamp":"x"}'],
    "bad_timestamp": [
        '{"timestamp":"7"}',
        '{"timestamp":7.0}',
        '{"timestamp":1e3}',
        '{"timestamp":9223372036854775808}',
        '{"timestamp":-9223372036854775809}',
    ],
    "bad_fields": [
        '{"fields":[]}',
        '{"fields":{"a":true}}',
        '{"fields":{"a":"12,5"}}',
        '{"fields":{"a":" 1"}}',
        '{"fields":{"a":"nan"},"tags":7}',
    ],
    "bad_tags": [
        '{"tags":"none"}',
        '{"tags":{"a":{}}}',
        '{"fields":null,"tags":{"a":[]}}',
    ],
}


def records_from_payloads(spark, payloads):
    return records(spark, [record(seq, 0, text) for seq, text in enumerate(payloads)])


def get_rejection_reasons(spark, payloads):
    return ingest.parse_and_validate_samples(
        records_from_payloads(spark, payloads)
    ).select("seq", ingest.rejection_reason({}))


def python_reason(text):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_numeric(value):
        numeric_pattern = r"NaN|-?Infinity|-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
        return type(value) in (int, float) or (
            type(value) is str and re.fullmatch(numeric_pattern, value)
        )

    def make_object_validator(is_valid):
        return lambda value: type(value) is dict and all(
            item is None or is_valid(item) for item in value.values()
        )

    validators = {
        "name": lambda value: type(value) is str,
        "timestamp": lambda value: type(value) is int and -(2**63) <= value < 2**63,
        "fields": make_object_validator(is_numeric),
        "tags": make_object_validator(lambda value: type(value) not in (dict, list)),
    }
    if not text.strip(" \t\r\n"):
        return "empty"
    try:
        root = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return "malformed"
    if type(root) is not dict:
        return "not_object"
    if root.keys() - validators.keys():
        return "unknown_key"
    non_null_keys = [key for key in validators if root.get(key) is not None]
    return next(
        (f"bad_{key}" for key in non_null_keys if not validators[key](root[key])), None
    )


def test_rejection_reason_is_first_failed_validation(spark):
    cases = [
        (text, reason)
        for reason, payloads in PAYLOADS_BY_REJECTION_REASON.items()
        for text in payloads
    ]
    expected = [(seq, reason) for seq, (_, reason) in enumerate(cases)]
    assert_rows(get_rejection_reasons(spark, [text for text, _ in cases]), expected)


def test_rejection_reasons_for_fuzzed_payloads_match_reference_parser(spark):
    rng = random.Random(7)
    valid_payload = '{"name":"a","timestamp":922337203685477580,"fields":{"u":1.5,"v":"2"},"tags":{"t":0}}'
    fuzz_tokens = [*'{}[]",:\\ 0789.eE-x\t', "", "", "null", "true", "{}", "[]", '"1"']
    payloads = []
    for _ in range(20_000):
        text = valid_payload
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(fuzz_tokens)
                + text[index + rng.randint(0, 3) :]
            )
        payloads.append(text)
    expected = list(enumerate(map(python_reason, payloads)))
    assert len({reason for _, reason in expected}) >= 7
    assert_rows(get_rejection_reasons(spark, payloads), expected)


def test_flat_sample_keys_are_case_sensitive(spark):
    text = '{"fields":{"Usage_Average":1},"tags":{"Source":"no","cpu":3}}'
    flat_df = ingest.parse_flat_samples(
        records_from_payloads(spark, [text]), ["source", "cpu"]
    )
    assert_rows(flat_df.select("usage_average", "source", "cpu"), [(None, None, "3")])


def test_timeliness_bounds_are_inclusive_at_microsecond_precision(spark):
    cases = [(0, -900), (0.000001, -900), (0, 60), (-0.000001, 60), (0, 2**63 - 2**31)]
    rows = [
        record(seq, arrival, payload(at=at)) for seq, (arrival, at) in enumerate(cases)
    ]
    timely_df = ingest.parse_flat_samples(records(spark, rows)).filter(
        ingest.is_timely()
    )
    assert_rows(timely_df.select("seq"), [(0,), (2,)])


def test_parses_keys_and_numbers_exceeding_parser_length_limits(spark):
    key, digits = 'k\\"' * 30_000, "1" * 1100
    fields = f'{{"usage_average":0.{digits},"{key}":2.5 ,"{key}x":null}}'
    tags = f'{{"{key}" : "a,}}","n":{digits},"source":"\\":{digits}"}}'
    text = f'{{"fields":{fields},"tags":{tags},"name":"m","timestamp":7}}'
    records_df = records(spark, [record(1, 0, text)])
    decoded_key = json.loads(f'"{key}"')

    flat_df = ingest.parse_flat_samples(records_df, ["source"]).drop(
        *records_df.columns
    )
    assert_rows(flat_df, [("m", 7, 1 / 9, f'":{digits}')])
    typed_row = ingest.parse_typed_samples(records_df).first()
    assert (typed_row.name, typed_row.fields) == (
        "m",
        {"usage_average": 1 / 9, decoded_key: 2.5},
    )
    assert typed_row.tags == {decoded_key: "a,}", "n": digits, "source": f'":{digits}'}
