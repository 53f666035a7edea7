"""Strict integer parsing, UTF-8 repair, and tokenization and pattern extraction for log messages.

The regular expressions run in linear time and never recurse, so they are safe for messages of any length.
"""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    translate,
    trim,
)

WHITE_SPACE = r"\p{IsWhite_Space}"
WILDCARD = "<*>"
REPLACEMENT_CHARACTER = "\ufffd"


def replace_each(text: Column, replacements: dict[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def parse_strict_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint. Return null for padded, malformed or overflowing input."""
    return regexp_substr(text, lit(r"\A[+-]?[0-9]++\z")).try_cast("bigint")


def trim_white_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def repair_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each run of invalid bytes with a single U+FFFD.

    Spark emits one U+FFFD per invalid sequence, so consecutive ones are collapsed afterwards. Any U+FFFD
    already in the input is temporarily escaped so that it is preserved.
    """
    escaped = replace_each(
        data.cast("string"), {"~": "~0", REPLACEMENT_CHARACTER: "~1"}
    )
    collapsed = regexp_replace(
        make_valid_utf8(escaped), f"{REPLACEMENT_CHARACTER}+", REPLACEMENT_CHARACTER
    )
    return replace_each(collapsed, {"~1": REPLACEMENT_CHARACTER, "~0": "~"})


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def contains_phrase(text: Column, phrase: str) -> Column:
    """Check whether ``text`` contains the literal ``phrase``, ignoring ASCII case."""
    return text.rlike("(?i)" + "".join(f"\\x{{{ord(char):x}}}" for char in phrase))


def utf8_byte_length(text: Column | str) -> Column:
    """Return the length of the text in bytes, or 0 for null."""
    return coalesce(octet_length(text).cast("bigint"), lit(0))


def message_pattern(message: Column | str) -> Column:
    """Build a log template by normalizing whitespace and masking tokens that contain a digit with ``<*>``."""
    normalized = trim(regexp_replace(message, r"[ \t\r\n]{2,}|[\t\r\n]", " "))
    return regexp_replace(normalized, "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", WILDCARD)


def words(message: Column | str) -> Column:
    """Extract Unicode alphanumeric tokens that contain at least one letter, lowercasing ASCII letters."""
    word_pattern = r"(?<![\p{L}\p{N}])\p{N}*+\p{L}[\p{L}\p{N}]*+"
    return regexp_extract_all(ascii_lower(message), lit(word_pattern), 0)
