"""Strictly typed accessors for JSON values stored as variants.

Journal exports write every value as a string, so ``6`` and ``"6"`` mean different things. Each accessor
accepts a single JSON type and returns null for all others.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    lpad,
    parse_json,
    pmod,
    regexp_replace,
    schema_of_variant,
    timestamp_micros,
    to_json,
    transform,
    try_variant_get,
    unhex,
    when,
)

from hostlake.functions.text import repair_utf8, replace_each, parse_strict_integer

# Characters always written as \u escapes in stored JSON, so that it is safe to embed in a web page.
_ALWAYS_ESCAPED = "<>&\u2028\u2029"


def string_of(value: Column) -> Column:
    """Extract a JSON string unchanged. Spark casts any variant to string, so the binary cast enforces the type."""
    return try_variant_get(value, "$", "binary").cast("string")


def quoted_integer_of(value: Column) -> Column:
    """Parse an integer encoded as a JSON string, such as ``"42"``."""
    return parse_strict_integer(string_of(value))


def quoted_time_of(value: Column) -> Column:
    """Parse a timestamp from a JSON string of epoch microseconds."""
    return timestamp_micros(quoted_integer_of(value))


def integer_of(value: Column) -> Column:
    """Extract a JSON number that has no fraction or exponent and fits in 64 bits."""
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", "bigint")
    )


def json_array_to_binary(value: Column) -> Column:
    """Convert an all-numeric JSON array to binary, truncating each element and reducing it modulo 256."""

    def to_hex_byte(number: Column) -> Column:
        # Numbers that overflow 64 bits are floating-point values, which at that magnitude are multiples of 256.
        return lpad(F.hex(pmod(coalesce(number, lit(0)), lit(256))), 2, "0")

    is_numeric_array = to_json(value).rlike(r"\A\[[-+0-9.,E]*+\]\z")
    numbers = try_variant_get(value, "$", "array<bigint>")
    return when(
        is_numeric_array, unhex(array_join(transform(numbers, to_hex_byte), ""))
    )


def message_of(value: Column) -> Column:
    """Decode a journal message, either a string or a byte array, to valid Unicode."""
    return coalesce(string_of(value), repair_utf8(json_array_to_binary(value)))


def json_type(value: Column) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``; SQL null for a missing value."""
    variant_type = schema_of_variant(value)
    return (
        when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.isNotNull(), "number")
    )


def canonical_json(json_text: Column) -> Column:
    """Normalize Spark's compact, key-sorted variant JSON to the canonical storage format.

    ``json_text`` is evaluated several times, so pass a plain column rather than an expensive expression.
    """
    escapes = {char: f"\\u{ord(char):04x}" for char in _ALWAYS_ESCAPED}
    slow_path = replace_each(
        _lower_case_escapes(_sort_keys_by_code_point(json_text)), escapes
    )
    # Nearly all text has no control characters or code points from U+2028 up, so three replacements are enough.
    fast_path = replace_each(
        json_text, {char: escapes[char] for char in escapes if char.isascii()}
    )
    return when(
        json_text.contains("\\u00") | json_text.rlike(r"[^\x00-\x{2027}]"), slow_path
    ).otherwise(fast_path)


def replace_lone_surrogates(text: Column) -> Column:
    """Replace unpaired surrogate escapes in JSON text with U+FFFD. Spark would otherwise decode them as ``?``."""
    high = r"\\u[dD][89abAB]\p{XDigit}{2}"
    low = r"\\u[dD][c-fC-F]\p{XDigit}{2}"
    escaped = replace_each(text, {"\\\\": "\\u005c"})
    repaired = regexp_replace(escaped, f"{high}(?!{low})|(?<!{high}){low}", r"\\ufffd")
    return when(text.contains("\\u") & text.rlike(r"\\u[dD]"), repaired).otherwise(text)


def _sort_keys_by_code_point(text: Column) -> Column:
    """Sort JSON object keys by Unicode code point at every nesting level.

    Spark sorts by UTF-16 code unit, which puts U+E000 to U+FFFF after the supplementary planes. Temporarily
    prefixing those characters with U+D7FF and re-sorting restores code point order.
    """
    prefixed = regexp_replace(text, r"[\ud7ff\ue000-\uffff]", "\ud7ff$0")
    sorted_json = regexp_replace(to_json(parse_json(prefixed)), r"\ud7ff(.)", "$1")
    return when(text.rlike(r"[\x{10000}-\x{10ffff}]"), sorted_json).otherwise(text)


def _lower_case_escapes(text: Column) -> Column:
    """Lowercase control character escapes, temporarily masking escaped backslashes to avoid false matches."""
    escapes = {
        f"\\u{code:04X}": f"\\u{code:04x}" for code in range(0x20) if code % 16 > 9
    }
    return replace_each(text, {"\\\\": "\x01", **escapes, "\x01": "\\\\"})
