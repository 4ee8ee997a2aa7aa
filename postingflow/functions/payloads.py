"""Strict parsing of JSON response bodies."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    from_json,
    lit,
    map_keys,
    regexp_replace,
    schema_of_variant,
    size,
    when,
    zip_with,
)

from postingflow.functions.columns import let, string_array

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Sentinel keys for the envelope around a body. They are random so that a body cannot spoof them.
_OPENING = secrets.token_hex(8)
_CLOSING = secrets.token_hex(8)


def parse_strict_json(body: Column, data_type: str) -> Column:
    """Parse `body` as `data_type`, returning null unless the entire body is one valid JSON value of that type.

    `from_json` alone stops after the first value and returns partial results. Wrapping the body in an
    envelope forces it to parse to the end, which detects truncated bodies and trailing text. The envelope
    is parsed as a map, so a body that closes and reopens it is detected as an extra key.
    """
    envelope = concat(
        lit(f'{{"frame":{{"{_OPENING}":['), body, lit(f'],"{_CLOSING}":[]}}}}')
    )

    def unwrap_envelope(parsed: Column) -> Column:
        is_valid = parsed["fault"].isNull() & (
            map_keys(parsed["frame"]) == string_array([_OPENING, _CLOSING])
        )
        values = parsed["frame"][_OPENING]
        return when(is_valid & (size(values) == 1), values[0])

    return let(
        from_json(
            envelope,
            f"frame map<string, array<{data_type}>>, fault string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap_envelope,
    )


def extract_json_objects(body: Column, key: str | None) -> Column:
    """Extract the elements of the array under `key`, or of the top-level array if `key` is None.

    Objects are returned as JSON strings and all other elements as null, preserving positions. The
    result is null if the body is not valid JSON with the expected structure.
    """

    def parse_elements(text: Column) -> Column:
        if key is None:
            return parse_strict_json(text, "array<string>")
        return parse_strict_json(text, f"struct<{key}:array<string>>")[key]

    # Once parsed, a string element that starts with a brace looks like an object. To distinguish them,
    # the rare bodies that may contain one are parsed again with those braces masked.
    is_ambiguous = body.contains('"{') | body.contains("\\u007")
    masked_elements = parse_elements(
        when(is_ambiguous, regexp_replace(body, r'"(?:\{|\\u007[bB])', '" '))
    )
    return zip_with(
        parse_elements(body),
        coalesce(masked_elements, string_array(())),
        lambda text, masked_text: when(
            coalesce(masked_text, text).startswith("{"), text
        ),
    )


def string_value(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def integer_value(value: Column) -> Column:
    """Return the variant's value if it is a JSON integer, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def nonzero_number_text(value: Column) -> Column:
    """Format a variant as a string ('50000', '50000.0' or '50000.5') if it is a nonzero JSON number, otherwise null."""
    variant_type = schema_of_variant(value)
    number = value.try_cast("double")
    is_fractional = variant_type.startswith("DECIMAL") | (variant_type == "DOUBLE")
    formatted = when(variant_type == "BIGINT", value.try_cast("string")).when(
        is_fractional, call_function("format_number", number, lit("0.0" + "#" * 16))
    )
    return when(number != 0, formatted)


def own_title(element: Column) -> Column:
    """Return the top-level `title` field of a serialized JSON object if it is a string, otherwise null."""
    return let(from_json(element, "title variant")["title"], string_value)
