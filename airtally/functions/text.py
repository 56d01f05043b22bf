"""Normalization of free-text feed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

NOT_AVAILABLE = "n/a"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def clean_label(text: ColumnOrName) -> Column:
    """Trim spaces from a display name. Tabs and non-breaking spaces are preserved."""
    return F.trim(text)


def clean_key(text: ColumnOrName) -> Column:
    """Trim spaces and lowercase a code, show name or ID for use as a join key."""
    return F.lower(F.trim(text))


def strip_whitespace(text: ColumnOrName, extra_chars: str = "") -> Column:
    """Strip Unicode whitespace and any `extra_chars` from both ends of the text."""
    char_class = rf"[\p{{IsWhite_Space}}{extra_chars}]"
    return F.regexp_replace(
        text, rf"\A{char_class}++|(?<!{char_class}){char_class}++\z", ""
    )


def is_non_empty(text: ColumnOrName) -> Column:
    """Check whether the text is neither null nor empty."""
    return F.octet_length(text) > 0


def or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def or_not_available(text: ColumnOrName) -> Column:
    """Replace null with the placeholder that reports use for a missing code or show."""
    return F.coalesce(text, F.lit(NOT_AVAILABLE))


def is_valid_code(code: ColumnOrName) -> Column:
    """Check that a promo code is not null, empty or the `NOT_AVAILABLE` placeholder."""
    return ~as_column(code).isin("", NOT_AVAILABLE)


def join_with_pipes(values: ColumnOrName) -> Column:
    """Join an array into a pipe-delimited string, treating nulls as empty strings."""
    return F.array_join(values, "|", "")


def parse_json(text: ColumnOrName, data_type: str) -> Column:
    """Parse `text` as `data_type`, or return null unless the entire text is valid JSON.

    `from_json` alone ignores trailing content and returns partial results on error. To validate the text, it is first
    parsed inside an array, followed by a sentinel: its own hash, which it cannot contain. If the array has exactly
    these two elements, the parser consumed the whole text as a single value without errors.
    """
    sentinel = F.sha2(text, 256)
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.when(
        F.slice(elements, 2, 2) == F.array(sentinel),
        F.from_json(text, data_type, _STRICT_JSON_OPTIONS),
    )
