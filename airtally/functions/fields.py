"""Field lookup for rows that carry their source file's header, where column names and order vary between files."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.functions.text import ColumnOrName, clean_key


def header_names(headers: ColumnOrName = "headers") -> Column:
    """Trim and lowercase headers for matching."""
    return F.transform(headers, clean_key)


def find_field_position(headers: ColumnOrName, aliases: Sequence[str]) -> Column:
    """Return the 1-based position of the first alias present in `headers` (leftmost if duplicated), or null."""
    return F.get(
        F.array_remove(
            F.array(*(F.array_position(headers, alias) for alias in aliases)), 0
        ),
        0,
    ).cast("int")


def get_field_value(
    headers: ColumnOrName, aliases: Sequence[str], values: ColumnOrName = "cells"
) -> Column:
    """Return the value for the first alias present, with no fallback if it is null or missing from a short row."""
    return F.try_element_at(values, find_field_position(headers, aliases))
