from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gaugemill.operators import windows
from gaugemill.operators.ingest import parse_flat_samples, parse_typed_samples
from gaugemill.operators.samples import flatten, nest, samples_from_events
from tests.building import (
    NAN,
    START,
    make_df,
    epoch_millis_at,
    payload,
    record,
    records,
    sample,
    make_samples,
)
from tests.comparing import assert_rows, collect_rows

CPU_READINGS = [(0, 10), (1, 20), (4, 32), (5, 50), (10, 7), (3600, 1234.5)]
MEMORY_READINGS = [(2, 40), (6, 1), (9, 2)]


def summarise(spark, rows, *options):
    event_time = F.timestamp_seconds("timestamp")
    return windows.compute_window_summaries(
        make_samples(spark, rows), event_time, *options
    )


@pytest.mark.parametrize(
    ("seconds", "expected"),
    [
        (
            5,
            [
                ("cpu", 32.0, 10.0, 62 / 3, epoch_millis_at(5)),
                ("mem", 2.0, 1.0, 1.5, epoch_millis_at(10)),
            ],
        ),
        (
            10,
            [
                ("cpu", 50.0, 10.0, 28.0, epoch_millis_at(10)),
                ("mem", 40.0, 1.0, 43 / 3, epoch_millis_at(10)),
            ],
        ),
    ],
)
def test_window_end_is_exclusive_and_single_sample_windows_are_dropped(
    spark, seconds, expected
):
    rows = [sample(*point, "cpu") for point in CPU_READINGS] + [
        sample(*point, "mem") for point in MEMORY_READINGS
    ]
    assert_rows(summarise(spark, rows, seconds), expected)


def test_null_values_count_as_samples_and_nan_propagates_to_all_aggregates(spark):
    values_by_name = {
        None: [None, 4],
        "none": [None, None],
        "nan": [1, NAN],
        "a": [1],
        "A": [1],
    }
    rows = [
        sample(0, value, name)
        for name, values in values_by_name.items()
        for value in values
    ]
    window_end = epoch_millis_at(5)
    assert_rows(
        summarise(spark, rows),
        [
            (None, 4.0, 4.0, 4.0, window_end),
            ("none", None, None, None, window_end),
            ("nan", NAN, NAN, NAN, window_end),
        ],
    )


def test_first_sample_is_selected_by_arrival_order_even_if_value_is_null(spark):
    rows = [
        record(1, 2, payload(5)),
        record(9, 1, payload(6)),
        record(8, 1, payload(None)),
    ]
    first_samples_df = windows.finalize_first_samples(
        windows.compute_first_sample_partials(parse_flat_samples(records(spark, rows)))
    )
    assert_rows(first_samples_df, [("host_cpu", epoch_millis_at(5), 3, 8, None)])


def test_field_is_summarised_when_window_has_two_samples_regardless_of_their_fields(
    spark,
):
    payloads = [
        '{"fields":{"a.b":1,"c":null}}',
        "{}",
        '{"name":"lone","fields":{"x":1,"y":2}}',
    ]
    typed_df = parse_typed_samples(
        records(spark, [record(0, 0, text) for text in payloads])
    )
    summaries_df = windows.finalize_field_summaries(
        windows.compute_field_partials(typed_df)
    )
    assert_rows(summaries_df, [(None, "a.b", epoch_millis_at(5), 1, 1.0, 1.0, 1.0)])


def test_event_time_without_timezone_is_treated_as_utc(spark):
    event_times = [
        datetime(2024, 1, 1, 0, 0, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        None,
    ]
    events_df = make_df(
        spark,
        [(7, 1, event_time) for event_time in event_times],
        "kind int, size int, at timestamp_ntz",
    )
    samples_df = samples_from_events(events_df, "kind", "size", "at")
    assert_rows(
        samples_df.select(F.unix_micros("event_time")),
        [(START * 10**6 + 1,), (-1,), (None,)],
    )


def test_flatten_casts_types_reads_maps_and_fills_missing_fields_with_null(spark):
    schema = (
        "fields map<string,string>, tags struct<cpu: int>, timestamp int, extra string"
    )
    flat_df = flatten(
        make_df(spark, [({"usage_average": "1.5"}, {"cpu": 3}, 7, "x")], schema)
    )
    assert flat_df.schema == make_samples(spark, []).schema
    non_null_values = {
        name: value
        for name, value in flat_df.first().asDict().items()
        if value is not None
    }
    assert non_null_values == {"usage_average": 1.5, "cpu": "3", "timestamp": 7}


def test_nesting_is_the_inverse_of_flattening(spark):
    flat_df = make_samples(
        spark, [sample(0, NAN, "", moid="m"), sample(1, None, None, None)]
    )
    assert_rows(flatten(nest(flat_df)), collect_rows(flat_df))
