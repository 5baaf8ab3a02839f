"""Date and time arithmetic on epoch timestamps, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

# The last second and millisecond of 2099. Later values are assumed to have a wrong unit or clock.
MAX_EPOCH_SECONDS = 4_102_444_799
MAX_EPOCH_MILLIS = MAX_EPOCH_SECONDS * 1000 + 999


def epoch_seconds(moment: str) -> int:
    """Parse an ISO date or datetime to epoch seconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(moment)
    return int(parsed.replace(tzinfo=parsed.tzinfo or UTC).timestamp())


def is_valid_epoch(seconds: Column) -> Column:
    """Check for epoch seconds in 1970-2099. Returns false for null, so it is safe to negate."""
    return seconds.isNotNull() & seconds.between(0, MAX_EPOCH_SECONDS)


def epoch_unit(number: Column) -> Column:
    """Infer an epoch timestamp's unit from its magnitude: seconds, millis, missing or unusable."""
    return (
        F.when(number.isNull(), "missing")
        .when(number.between(0, MAX_EPOCH_SECONDS), "seconds")
        .when(number.between(0, MAX_EPOCH_MILLIS), "millis")
        .otherwise("unusable")
    )


def repaired_seconds(number: Column) -> Column:
    """Convert epoch seconds or milliseconds to whole seconds, or null if out of range."""
    return F.when(number.between(0, MAX_EPOCH_SECONDS), number).when(
        number.between(0, MAX_EPOCH_MILLIS), floor_div(number, 1000)
    )


def floor_to(number: Column, step: int | Column) -> Column:
    """Round ``number`` down to the start of its epoch-aligned interval of length ``step``."""
    return number - F.pmod(number, F.lit(step))


def floor_div(number: Column, divisor: int | Column) -> Column:
    """Floor-divide ``number`` by ``divisor`` using exact integer arithmetic."""
    return F.call_function("div", floor_to(number, divisor), F.lit(divisor))


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(floor_div(seconds, DAY).cast("int"))


def hour_of_day(seconds: Column) -> Column:
    """Extract the UTC hour (0-23) from epoch seconds."""
    return floor_div(F.pmod(seconds, F.lit(DAY)), HOUR).cast("int")


def local_seconds(seconds: Column, time_zone: str) -> Column:
    """Shift epoch seconds so this module's UTC functions return local time in ``time_zone``."""
    if time_zone == "UTC":
        return seconds
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(seconds), time_zone))


def hour_label(seconds: Column) -> Column:
    """Format epoch seconds truncated to the hour, e.g. ``2021-10-26 07:00:00``."""
    return F.format_string(
        "%s %02d:00:00", utc_date(seconds).cast("string"), hour_of_day(seconds)
    )


def calendar_parts(seconds: Column) -> dict[str, Column]:
    """Extract year, month, day and hour as integer columns."""
    date = utc_date(seconds)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": hour_of_day(seconds),
    }


def folder_parts(seconds: Column) -> dict[str, Column]:
    """Return the archive partition values: year, month, day and hour as zero-padded strings."""
    return {
        name: F.lpad(part.cast("string"), 4 if name == "year" else 2, "0")
        for name, part in calendar_parts(seconds).items()
    }
