"""Parsing of client-formatted monetary amounts and counts. Currency symbols are stripped without conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.functions.text import ColumnOrName

# Characters ignored anywhere in an amount: currency symbols and ASCII whitespace.
_IGNORED_CHARS = r"₹$€£\s"

# Matches a decimal comma followed only by digits, and captures the optional minus sign and digits before it.
_DECIMAL_COMMA = rf"([{_IGNORED_CHARS}]*+-?[{_IGNORED_CHARS}]*+\d[\d{_IGNORED_CHARS}]*+),(?=[{_IGNORED_CHARS}]*+\d[\d{_IGNORED_CHARS}]*+\z)"

# For each `single_comma` mode, a negative lookahead that excludes values whose comma is not a decimal separator.
_DECIMAL_COMMA_EXCLUSIONS = {
    "decimal": "",
    "thousands": rf"(?![-{_IGNORED_CHARS}]*+[1-9]\d{{0,2}},\d{{3}}[{_IGNORED_CHARS}]*+\z)",
}

_PLAIN_NUMBER = rf"[{_IGNORED_CHARS}]*+(-?\d++(?:[.,]\d++)?)[{_IGNORED_CHARS}]*+"
_NUMBER = r"(-?(?:\d++\.?\d*+|\.\d++))"


def strip_symbols(col: ColumnOrName) -> Column:
    """Remove currency symbols and ASCII whitespace."""
    return F.regexp_replace(col, f"[{_IGNORED_CHARS}]", "")


def parse_amount(col: ColumnOrName, single_comma: str = "decimal") -> Column:
    """Parse a monetary amount or count as a double, or return null if it is invalid.

    A single comma between digits is a decimal separator. All else but digits, periods and minus signs is dropped, so
    "$1,234.56" is 1234.56 and "€ 12,50" is 12.5, but also "$1,234" is 1.234 and "(45.00)" is 45. With
    `single_comma="thousands"`, a comma before exactly three digits is a thousands separator instead.
    """
    if single_comma not in _DECIMAL_COMMA_EXCLUSIONS:
        raise ValueError(
            f"single_comma must be one of {sorted(_DECIMAL_COMMA_EXCLUSIONS)}, not {single_comma!r}"
        )
    normalized = F.regexp_replace(
        col, rf"\A{_DECIMAL_COMMA_EXCLUSIONS[single_comma]}{_DECIMAL_COMMA}", "$1."
    )
    fallback = _extract_full_match(
        F.regexp_replace(normalized, "[^0-9.-]", ""), _NUMBER
    )
    # Most values are a plain number with at most a currency symbol, so a single match avoids the regex replacements.
    fast_path = F.replace(
        _extract_full_match(
            col, _DECIMAL_COMMA_EXCLUSIONS[single_comma] + _PLAIN_NUMBER
        ),
        F.lit(","),
        F.lit("."),
    )
    return F.coalesce(fast_path, fallback).cast("double")


def parse_amount_or_default(
    col: ColumnOrName, default: float = 0.0, single_comma: str = "decimal"
) -> Column:
    """Apply `parse_amount`, returning `default` for invalid values. Used for counts, never for revenue."""
    return F.coalesce(parse_amount(col, single_comma), F.lit(default))


def is_positive_amount(col: ColumnOrName) -> Column:
    """Check `parse_amount_or_default(col) > 0` with one regex: no minus sign, at most one period, a nonzero digit."""
    return F.coalesce(
        F.rlike(col, F.lit(r"\A(?=[^1-9]*+[1-9])[^.-]*+\.?[^.-]*+\z")), F.lit(False)
    )


def _extract_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return the first capture group if `pattern` matches the entire text, otherwise null.

    Avoids `regexp_substr` and `nullif`, which generate code for their input twice. With several amounts per row, that
    makes the stage's generated code too large for the JVM to compile.
    """
    return F.get(F.regexp_extract_all(text, F.lit(rf"\A{pattern}\z"), 1), 0)
