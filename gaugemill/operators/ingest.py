"""Parse raw records into typed samples and rejects. Supports batch and streaming DataFrames.

A record is any row with a ``payload``. Sharded stream records are identified by ``shard`` and
``seq``, and file feed lines by ``file_id`` and ``line_no``; both have an ``arrival_ts``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugemill.functions.epochs import MAX_EPOCH_SECONDS, floor_div
from gaugemill.functions.payloads import (
    parse_field_value,
    is_valid_payload,
    normalize_payload,
    reject_reason,
    restore_long_keys,
)
from gaugemill.operators.columns import with_column_once
from gaugemill.schemas import VALUE

# How far, in seconds, a sample's event time may be ahead of or behind its arrival time.
MAX_AHEAD_SECONDS = 60
MAX_AGE_SECONDS = 900
TIMELY_RANGE_SECONDS = MAX_AGE_SECONDS + MAX_AHEAD_SECONDS

TIME_UNITS = ("seconds", "milliseconds", "by-size")

_POSITION_COLUMNS = ("shard", "seq", "file_id", "line_no")
_MICROS_PER_SECOND = 1_000_000


def parse_typed_samples(records: DataFrame) -> DataFrame:
    """Parse valid records into ``name``, ``timestamp`` and non-null ``fields`` and ``tags``."""
    schema = "name string, timestamp long, fields map<string,string>, tags map<string,string>"
    payload = F.col("payload")
    parsed = with_column_once(
        _filter_valid_records(records),
        "_sample",
        F.from_json(normalize_payload(payload), schema),
    )

    def drop_null_values(map_col: str) -> Column:
        entries = F.coalesce(restore_long_keys(F.col(map_col), payload), F.create_map())
        return F.map_filter(entries, lambda _, value: value.isNotNull())

    return parsed.select(
        *records.columns,
        "_sample.name",
        "_sample.timestamp",
        F.transform_values(
            drop_null_values("_sample.fields"), lambda _, text: parse_field_value(text)
        ).alias("fields"),
        drop_null_values("_sample.tags").alias("tags"),
    )


def parse_flat_samples(records: DataFrame, tags: Sequence[str] = ()) -> DataFrame:
    """Parse valid records into ``name``, ``timestamp``, the measured value and the given tags.

    Other fields and tags are skipped by the parser, which makes this cheaper than
    :func:`parse_typed_samples`.
    """
    return _with_parsed_sample(_filter_valid_records(records), F.col("payload"), tags)


def parse_and_validate_samples(
    records: DataFrame, tags: Sequence[str] = ()
) -> DataFrame:
    """Add a ``valid`` flag and the :func:`parse_flat_samples` columns (null if invalid)."""
    flagged = with_column_once(records, "valid", is_valid_payload(F.col("payload")))
    return _with_parsed_sample(flagged, F.when(F.col("valid"), F.col("payload")), tags)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the original invalid records with an added ``reason`` column."""
    payload = F.col("payload")
    return records.filter(~is_valid_payload(payload)).withColumn(
        "reason", reject_reason(payload)
    )


def rejection_reason(validation_rules: Mapping[str, Column]) -> Column:
    """Return why a :func:`parse_and_validate_samples` row is rejected, or null if it passes.

    ``validation_rules`` maps additional rejection reasons to conditions a valid sample must meet.
    """
    reason = F.when(~F.col("valid"), reject_reason(F.col("payload")))
    for name, condition in validation_rules.items():
        reason = reason.when(~condition.eqNullSafe(True), name)
    return reason


def fail_on_rejects(rejects: DataFrame) -> DataFrame:
    """Fail on the first rejected record, reporting its position and reason (strict mode)."""
    position = [
        F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
        for name in _POSITION_COLUMNS
        if name in rejects.columns
    ]
    message = F.format_string(
        "Rejected record at %s: %s", F.concat_ws(" ", *position), "reason"
    )
    return rejects.withColumn("reason", F.coalesce(F.raise_error(message), "reason"))


def may_contain_metric(name: str) -> Column:
    """Return a cheap prefilter on raw payloads to avoid parsing most samples of other metrics."""
    return F.col("payload").contains(name) | F.col("payload").contains("\\")


def to_epoch_seconds(timestamp: Column, unit: str) -> Column:
    """Convert a timestamp in one of the ``TIME_UNITS`` to epoch seconds, rounding down.

    With ``by-size``, a value that would fall after 2099 as seconds is treated as milliseconds.
    Negative milliseconds return null.
    """
    from_milliseconds = F.when(timestamp >= 0, floor_div(timestamp, 1000))
    inferred = F.when(timestamp > MAX_EPOCH_SECONDS, from_milliseconds).otherwise(
        timestamp
    )
    return dict(zip(TIME_UNITS, (timestamp, from_milliseconds, inferred), strict=True))[
        unit
    ]


def has_valid_timestamp() -> Column:
    """Check that the event time is neither negative nor too far ahead of the arrival time."""
    return F.col("timestamp").between(
        0, F.unix_seconds("arrival_ts") + MAX_AHEAD_SECONDS
    )


def is_timely() -> Column:
    """Check that the event time is close enough to the arrival time for streaming windows."""
    arrival_rounded_up = -floor_div(-F.unix_micros("arrival_ts"), _MICROS_PER_SECOND)
    return F.col("timestamp").between(
        arrival_rounded_up - MAX_AGE_SECONDS,
        F.unix_seconds("arrival_ts") + MAX_AHEAD_SECONDS,
    )


def _filter_valid_records(records: DataFrame) -> DataFrame:
    return records.filter(is_valid_payload(F.col("payload")))


def _with_parsed_sample(
    records: DataFrame, payload: Column, tags: Sequence[str]
) -> DataFrame:
    schema = f"name string, timestamp long, fields struct<{VALUE}: string>"
    if tags:
        schema += f", tags struct<{', '.join(f'`{tag}`: string' for tag in tags)}>"
    return with_column_once(
        records, "_sample", F.from_json(normalize_payload(payload), schema)
    ).select(
        *records.columns,
        "_sample.name",
        "_sample.timestamp",
        parse_field_value(F.col("_sample.fields")[VALUE]).alias(VALUE),
        *(F.col("_sample.tags")[tag].alias(tag) for tag in tags),
    )
