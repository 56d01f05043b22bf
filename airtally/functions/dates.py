"""Parsing of client-formatted dates, and timestamp handling that is independent of the session time zone."""

import re
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.functions.text import ColumnOrName

# Supported formats in priority order. Ambiguous slash-separated dates are parsed as month-first.
DATE_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
    "MM/dd/yyyy HH:mm:ss",
    "MM/dd/yyyy",
    "dd-MM-yyyy HH:mm:ss",
    "dd-MM-yyyy",
    "dd/MM/yyyy HH:mm:ss",
    "dd/MM/yyyy",
    "yyyy/MM/dd",
)

# Regex for the valid values of each format field.
_DATE_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "(?:0[1-9]|1[0-2])",
    "dd": "(?:0[1-9]|[12][0-9]|3[01])",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}

# Captures year, month, day, hour, minute, second, fraction and offset. Groups from the hour onward are optional.
_ISO_INSTANT = r"\A(\d{4})-?(\d\d)-?(\d\d)(?:T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"

# Date and time must both use ISO 8601 extended format (with separators) or both use basic format. The offset is
# exempt, because common formatters append a basic offset to an extended time.
_CONSISTENT_ISO_FORMAT = r"\A(?:\d{8}(?!T\d*:)|\d{4}-\d\d-\d\d(?!T(?:\d\d:)?\d{3}))"


def _format_to_regex(date_format: str) -> str:
    return re.sub(
        "|".join(_DATE_FIELD_PATTERNS),
        lambda match: _DATE_FIELD_PATTERNS[match[0]],
        re.escape(date_format),
    )


def _get_date_field_positions(date_format: str) -> list[tuple[int, int]]:
    """Return the 1-based position and length of the year, month and day fields."""
    fields = ("yyyy", "MM", "dd")
    if any(date_format.count(field) != 1 for field in fields):
        raise ValueError(
            f"A date format needs each of {', '.join(fields)} once, unlike {date_format!r}"
        )
    return [(date_format.index(field) + 1, len(field)) for field in fields]


def _parse_fixed_width_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse `text` as a date if it matches one of `formats`, which must share year, month and day positions."""
    matches_format = F.rlike(
        text, F.lit(rf"\A(?:{'|'.join(map(_format_to_regex, formats))})\z")
    )
    iso_date = F.concat_ws(
        "-",
        *(
            F.substring(text, start, length)
            for start, length in _get_date_field_positions(formats[0])
        ),
    )
    return F.when(matches_format, iso_date.try_cast("date"))


def parse_date(col: ColumnOrName, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse the trimmed value using the first fixed-width format that fully matches, or return null.

    Values are matched by regex and sliced at fixed positions. Spark's timestamp parser would throw and catch an
    exception for every non-matching format, and its handling of near matches depends on session settings.
    """
    text = F.trim(col)
    return F.coalesce(
        *(
            _parse_fixed_width_date(text, list(format_group))
            for _, format_group in groupby(formats, _get_date_field_positions)
        )
    )


def detect_date_format(
    col: ColumnOrName, formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Return the format that `parse_date` uses for the value, or null if it cannot be parsed."""
    text = F.trim(col)
    return F.coalesce(
        *(
            F.when(
                F.isnotnull(_parse_fixed_width_date(text, [date_format])), date_format
            )
            for date_format in formats
        )
    )


def parse_first_valid_date(
    cols: Sequence[ColumnOrName], formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Return the first valid date in `cols`.

    Higher-order functions are interpreted and slow, so the fallback runs only if the first non-null value is invalid.
    """
    fallback = F.get(
        F.array_compact(
            F.transform(F.array(*cols), lambda col: parse_date(col, formats))
        ),
        0,
    )
    return F.coalesce(parse_date(F.coalesce(*cols), formats), fallback)


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for any other input."""
    normalized = F.regexp_replace(text, _ISO_INSTANT, "$1-$2-$3 $4:$5:$6.$7 UTC$8")
    zero_filled = F.replace(
        F.regexp_replace(normalized, "(?<=[ :.])(?=[ :.])", "00"), F.lit("Z")
    )
    is_iso = F.rlike(text, F.lit(_ISO_INSTANT)) & F.rlike(
        text, F.lit(_CONSISTENT_ISO_FORMAT)
    )
    return F.when(is_iso, zero_filled.try_cast("timestamp"))


def to_utc_timestamp_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC, truncated to whole seconds."""
    return F.timestamp_add(
        "SECOND",
        F.unix_seconds(timestamp),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )


def explode_date_range(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Generate one row per day from `start_date` to `end_date`, inclusive."""
    return F.explode(F.sequence(start_date, end_date))
