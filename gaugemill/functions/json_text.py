"""Strict parsing of JSON strings with arbitrary schemas."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON number (RFC 8259).
NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# Spark's parser rejects the entire input if one number or key is too long. Inputs up to this many
# bytes cannot exceed either limit.
SAFE_PARSE_LENGTH = 1000

_ANY_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SHORT_STRING = rf'"(?:[^"\\]|\\.){{0,{SAFE_PARSE_LENGTH - 1}}}+"'
# These patterns are anchored to the end of the previous match to keep track of string boundaries.
LONG_KEY = rf'\G((?:[^"]++|{_SHORT_STRING}|{_ANY_STRING}(?!\s*:))*+)({_ANY_STRING})'
LONG_NUMBER = (
    rf'\G((?:{_ANY_STRING}|[^"0-9-]++|[-+.0-9eE]{{1,999}}+(?![-+.0-9eE]))*+)({NUMBER})'
)
# Beyond 320 digits, an integer overflows a double and extra fractional digits have no effect.
_SURPLUS_DIGITS = (
    rf'\G((?:{_ANY_STRING}|[^"0-9]++|[0-9]{{1,320}}+(?![0-9]))*+[0-9]{{320}})[0-9]++'
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_TYPE_NAMES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
}


def parse_strictly(text: Column) -> Column:
    """Parse the text to a variant, or return null unless it is exactly one JSON value.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text
    is wrapped in an array and followed by a sentinel: its own hash, which it cannot contain. The
    sentinel is parsed as the second element only if the text is a single complete value.
    """
    sentinel = F.xxhash64(text)
    pair = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    return F.when(
        F.try_variant_get(pair, "$[1]", "long") == sentinel,
        F.variant_get(pair, "$[0]", "variant"),
    )


def parse_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse the text to a variant, or return null unless it is exactly one JSON object.

    Only the members in ``keys`` are guaranteed to be retained. If a duplicate key or an oversized
    number prevents a full parse, they are parsed individually and the rest are only validated.
    """
    sentinel = F.xxhash64(text)
    sanitized = F.regexp_replace(
        F.regexp_replace(text, _SURPLUS_DIGITS, "$1"), LONG_KEY, '$1""'
    )
    members_ddl = ", ".join(f"`{key}`: variant" for key in (*keys, "_seal"))
    parsed = F.from_json(
        F.format_string('{"pair":[%s,{"_seal":%d}]}', sanitized, sentinel),
        f"pair array<struct<{members_ddl}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    sentinel_matches = F.get(parsed["pair"], 1)["_seal"].try_cast("long") == sentinel
    is_valid = parsed["corrupt"].isNull() & sentinel_matches
    fallback = F.when(is_valid, F.to_variant_object(F.get(parsed["pair"], 0)))
    return F.when(text.rlike(r"\A\s*\{"), F.coalesce(parse_strictly(text), fallback))


def get_member(value: Column, key: str) -> Column:
    """Return a member of a variant, or null if it is missing or the variant is not an object."""
    return F.variant_get(value, f"$.{key}", "variant")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type name: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(value)
    type_expr = F.when(schema == "VOID", "null")
    for prefix, name in _TYPE_NAMES.items():
        type_expr = type_expr.when(schema.startswith(prefix), name)
    return type_expr.when(schema.isNotNull(), "number")


def as_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_long(value: Column) -> Column:
    """Cast a variant to long if it is a 64-bit integer literal; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def as_double(value: Column) -> Column:
    """Cast a variant number, quoted number or ``"NaN"`` to double; otherwise return null."""
    # A plain cast would also accept booleans and numeric strings that are not valid JSON numbers.
    skip_format_check = ~F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    can_cast = skip_format_check | value.try_cast("string").rlike(
        rf"\A(?:{NUMBER}|NaN)\z"
    )
    return F.when(can_cast, value.try_cast("double"))


def is_present(value: Column) -> Column:
    """Check that a member exists and is not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)
