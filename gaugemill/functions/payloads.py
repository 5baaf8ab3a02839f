"""Wire format validation for metric samples, and reject reasons for invalid payloads.

A valid payload is one JSON object with at most these members, each of which may be null:

* ``name``: a string
* ``timestamp``: a 64-bit integer, interpreted as epoch seconds
* ``fields``: an object of numbers, which may be quoted, ``"NaN"`` or ``"[-]Infinity"``
* ``tags``: an object of strings, numbers or booleans, all parsed as strings

``from_json`` is too permissive to enforce this: it ignores unknown members and trailing text and
coerces any value to a string. The format nests only two levels deep, so one regex specifies it in
full and validates a payload in a single pass, without building a parse tree.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugemill.functions import json_text
from gaugemill.functions.json_text import (
    SAFE_PARSE_LENGTH,
    LONG_KEY,
    LONG_NUMBER,
    NUMBER,
)

_SPACE = r"[ \t\r\n]*"
_PLAIN_TEXT = r'[^"\\\x00-\x1f]*'
_ESCAPE = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
_STRING = rf'"(?>{_PLAIN_TEXT})(?:{_ESCAPE}{_PLAIN_TEXT})*+"'


def _integer_range_pattern(limit: int) -> str:
    """Build a regex matching the integers from 0 to ``limit`` inclusive."""
    digits = str(limit)
    alternatives = [f"0|[1-9][0-9]{{0,{len(digits) - 2}}}", digits]
    for position, digit in enumerate(map(int, digits)):
        min_digit = 0 if position else 1
        if digit > min_digit:
            suffix_len = len(digits) - position - 1
            alternatives.append(
                f"{digits[:position]}[{min_digit}-{digit - 1}][0-9]{{{suffix_len}}}"
            )
    return f"(?:{'|'.join(alternatives)})"


def _key_pattern(name: str) -> str:
    """Build a regex matching a JSON key, allowing any character to be Unicode-escaped."""
    escaped = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
    return f'"(?:{name}|{escaped})"'


def _member_pattern(key: str, value: str) -> str:
    return f"{key}{_SPACE}:{_SPACE}(?:{value}|null)"


def _object_pattern(members: str) -> str:
    return rf'\{{{_SPACE}(?:(?:{members}){_SPACE}(?:,{_SPACE}(?=")|(?=\}})))*+\}}'


_MEMBER_PATTERNS = {
    "name": _STRING,
    "timestamp": f"{_integer_range_pattern(2**63 - 1)}|-{_integer_range_pattern(2**63)}",
    "fields": _object_pattern(
        _member_pattern(_STRING, f'{NUMBER}|"(?:{NUMBER}|NaN|-?Infinity)"')
    ),
    "tags": _object_pattern(_member_pattern(_STRING, f"{_STRING}|{NUMBER}|true|false")),
}
_SAMPLE_PATTERN = _object_pattern(
    "|".join(
        _member_pattern(_key_pattern(name), value)
        for name, value in _MEMBER_PATTERNS.items()
    )
)


def is_valid_payload(payload: Column) -> Column:
    """Check for a valid metric sample. Returns false for null, so it is safe to negate."""
    return payload.isNotNull() & payload.rlike(
        rf"\A{_SPACE}{_SAMPLE_PATTERN}{_SPACE}\z"
    )


def reject_reason(payload: Column) -> Column:
    """Return the first validation error for a payload that is known to be invalid.

    Checked in order: empty, malformed, not_object, unknown_key, bad_name, bad_timestamp,
    bad_fields and bad_tags.
    """

    def get_first_error(root: Column) -> Column:
        name, timestamp, fields = (
            json_text.get_member(root, key) for key in ("name", "timestamp", "fields")
        )
        unknown_keys = F.array_except(
            F.json_object_keys(payload), F.lit(list(_MEMBER_PATTERNS))
        )
        return (
            F.when(root.isNull(), "malformed")
            .when(json_text.json_type(root) != "object", "not_object")
            .when(F.size(unknown_keys) > 0, "unknown_key")
            .when(
                json_text.is_present(name) & json_text.as_string(name).isNull(),
                "bad_name",
            )
            .when(
                json_text.is_present(timestamp) & json_text.as_long(timestamp).isNull(),
                "bad_timestamp",
            )
            .when(
                ~F.to_json(fields).rlike(rf"\A(?:{_MEMBER_PATTERNS['fields']}|null)\z"),
                "bad_fields",
            )
            .otherwise("bad_tags")
        )

    # Bind the variant to a lambda variable so the payload is parsed once, not once per branch.
    reason = F.transform(F.array(json_text.parse_strictly(payload)), get_first_error)[0]
    return F.when(
        payload.isNull() | payload.rlike(rf"\A{_SPACE}\z"), "empty"
    ).otherwise(reason)


def drop_unknown_members(payload: Column) -> Column:
    """Drop members outside the sample schema; return null if the payload is not one JSON object."""

    def serialize_known_members(root: Column) -> Column:
        timestamp = json_text.get_member(root, "timestamp")
        members = F.struct(
            *(json_text.get_member(root, key).alias(key) for key in _MEMBER_PATTERNS)
        )
        # Serializing would turn an invalid timestamp like 1.0 into an integer.
        is_valid_timestamp = (
            ~json_text.is_present(timestamp) | json_text.as_long(timestamp).isNotNull()
        )
        return F.when(root.isNotNull() & is_valid_timestamp, F.to_json(members))

    cleaned = F.transform(
        F.array(json_text.parse_object(payload, list(_MEMBER_PATTERNS))),
        serialize_known_members,
    )[0]
    return F.when(is_valid_payload(payload), payload).otherwise(cleaned)


def normalize_payload(payload: Column) -> Column:
    """Rewrite a valid payload so that ``from_json`` is guaranteed to parse it.

    Oversized numbers are quoted. A member with an oversized key becomes a key-value pair under a
    placeholder key, which :func:`restore_long_keys` reverses.
    """
    quoted = F.regexp_replace(payload, LONG_NUMBER, '$1"$2"')
    long_member_pattern = rf"{LONG_KEY}{_SPACE}:{_SPACE}({_STRING}|[^,}}]++)"
    normalized = F.regexp_replace(
        quoted, long_member_pattern, f'$1"{"_" * SAFE_PARSE_LENGTH}":[$2,$3]'
    )
    return F.when(F.octet_length(payload) > SAFE_PARSE_LENGTH, normalized).otherwise(
        payload
    )


def restore_long_keys(members: Column, payload: Column) -> Column:
    """Restore the keys of a fields or tags map that :func:`normalize_payload` replaced."""

    def restore_entry(entry: Column) -> Column:
        pair = F.from_json(entry["value"], "array<string>")
        original = F.struct(pair[0].alias("key"), pair[1].alias("value"))
        return F.when(F.length(entry["key"]) < SAFE_PARSE_LENGTH, entry).otherwise(
            original
        )

    def deduplicate_keys(entries: Column) -> Column:
        keys = entries["key"]
        return F.filter(
            entries, lambda entry, i: F.array_position(keys, entry["key"]) == i + 1
        )

    entries = F.transform(
        F.array(F.transform(F.map_entries(members), restore_entry)), deduplicate_keys
    )
    is_oversized = F.octet_length(payload) > SAFE_PARSE_LENGTH
    has_placeholder = F.exists(
        F.map_keys(members), lambda key: F.length(key) >= SAFE_PARSE_LENGTH
    )
    return F.when(
        is_oversized & has_placeholder, F.map_from_entries(entries[0])
    ).otherwise(members)


def parse_field_value(text: Column) -> Column:
    """Cast a valid payload's field value, which ``from_json`` parsed as a string, to double."""
    # A number that overflows a double is returned as "Infinity", including the quotes.
    return F.btrim(text, F.lit('"')).try_cast("double")
