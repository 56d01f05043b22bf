"""Audit schema drift in the ad feed: header usage, column profiles and alias suggestions for unknown headers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.feeds.ads import DATE_HEADERS, FIELD_HEADERS
from airtally.functions.fields import find_field_position, header_names
from airtally.functions.measures import or_zero, total
from airtally.functions.text import ColumnOrName, join_with_pipes, or_empty
from airtally.operators.joins import null_safe_join, with_group_aggregates
from airtally.operators.rows import first_matching_label, last_per_group
from airtally.storage.scratch import checkpoint_eagerly

KNOWN_HEADERS = {"date": DATE_HEADERS, **FIELD_HEADERS}

# Ordered regex replacements that reduce a cell to a pattern: "$1,250.00" -> "$9,999.99", "The Late Show" -> "Aa Aa".
_CELL_PATTERN_RULES = (
    (r"[\p{Ll}\p{Lo}]+", "a"),
    (r"\p{Lu}+", "A"),
    (r"\d", "9"),
    ("9{6,}", "99999"),
    (r"( [Aa]++)\1++", "$1"),
)

# Assumed frequency of any pattern in a column that matches no known field. Rarer patterns are weak evidence.
_SMOOTHING_SHARE = 0.005


def summarize_header_usage(ad_rows_df: DataFrame) -> DataFrame:
    """Return the source column of each field and the unused columns, by original name, per batch and header list."""
    date_positions = [find_field_position("names", [header]) for header in DATE_HEADERS]
    field_positions = {
        field: find_field_position("names", aliases)
        for field, aliases in FIELD_HEADERS.items()
    }
    layouts_df = (
        ad_rows_df.groupBy("batch_id", "headers")
        .agg(F.count("*").alias("row_count"))
        .withColumn("names", header_names())
        .withColumn(
            "used", F.array_compact(F.array(*date_positions, *field_positions.values()))
        )
    )
    return layouts_df.select(
        "batch_id",
        join_with_pipes("headers").alias("header_text"),
        F.concat_ws(
            "|", *(F.try_element_at("headers", position) for position in date_positions)
        ).alias("date_columns"),
        *(
            F.try_element_at("headers", position).alias(f"{field}_column")
            for field, position in field_positions.items()
        ),
        join_with_pipes(
            F.filter("headers", lambda _, index: ~F.array_contains("used", index + 1))
        ).alias("unused_columns"),
        "row_count",
    )


def profile_columns(rows_df: DataFrame) -> DataFrame:
    """Compute the row count, non-null count, distinct count and maximum length per batch, position and header."""
    exploded_df = rows_df.select(
        "batch_id", "cells", F.posexplode("headers").alias("index", "column_name")
    )
    cells_df = exploded_df.withColumns(
        {"column_no": F.col("index") + 1, "cell": F.get("cells", "index")}
    )
    return cells_df.groupBy("batch_id", "column_no", "column_name").agg(
        F.count("*").alias("row_count"),
        F.count("cell").alias("filled_count"),
        F.count_distinct("cell").alias("distinct_count"),
        F.max(F.length("cell")).alias("max_length"),
    )


def to_cell_pattern(cell: ColumnOrName) -> Column:
    """Reduce a cell to its format pattern by masking letters and digits. A null or empty cell gives an empty string."""
    cell_pattern = F.trim(or_empty(cell))
    for regex, replacement in _CELL_PATTERN_RULES:
        cell_pattern = F.regexp_replace(cell_pattern, regex, replacement)
    return cell_pattern


def suggest_aliases(
    ad_rows_df: DataFrame, known_headers: Mapping[str, Sequence[str]] = KNOWN_HEADERS
) -> DataFrame:
    """Return one row per unrecognised header with the field it most likely maps to.

    Each field's distribution of cell patterns is learned from the columns in `known_headers`. Bayes' rule then gives
    each cell a probability of belonging to each field, and `confidence` is the mean over the header's cells.
    `fills_gap_rows` counts the header's rows whose file has no column for that field. A field is proposed only if
    `confidence` exceeds 0.5 and the field is missing from most of the header's rows. This prevents, for example, a
    column of small numbers from being mapped to orders when the file already has an orders column.
    """
    counts_df = checkpoint_eagerly(_count_cell_patterns(ad_rows_df, known_headers))
    unknown_df = counts_df.filter(F.isnull("field")).drop("field")
    field_shares_df = _compute_pattern_shares(
        counts_df.filter(F.isnotnull("field")), "field"
    )
    likelihoods_df = with_group_aggregates(
        field_shares_df, ["shape"], all_shares=F.sum("field_share") + _SMOOTHING_SHARE
    )
    confidence = F.sum(
        F.col("header_share") * F.col("field_share") / F.col("all_shares")
    )
    scores_df = (
        null_safe_join(
            _compute_pattern_shares(unknown_df, "header"), likelihoods_df, ["shape"]
        )
        .groupBy("header", F.col("field").alias("closest_field"))
        .agg(F.round(confidence, 6).alias("confidence"))
    )
    best_match_df = null_safe_join(
        unknown_df,
        last_per_group(scores_df, ["header"], ["confidence", "closest_field"]),
        ["header"],
        "left",
    )
    headers_df = best_match_df.groupBy("header", "closest_field").agg(
        or_zero(F.max("confidence")).alias("confidence"),
        F.sum("cells").alias("row_count"),
        total("cells", where=F.find_in_set("closest_field", "lacking") > 0).alias(
            "fills_gap_rows"
        ),
    )
    is_likely_alias = (F.col("confidence") > 0.5) & (
        F.col("fills_gap_rows") * 2 > F.col("row_count")
    )
    return headers_df.withColumn(
        "proposed_field", F.when(is_likely_alias, F.col("closest_field"))
    )


def _count_cell_patterns(
    ad_rows_df: DataFrame, known_headers: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count cells by `header`, its `field` if known, the file's missing fields (`lacking`) and pattern (`shape`)."""
    field = first_matching_label(
        {
            name: F.col("header").isin(*aliases)
            for name, aliases in known_headers.items()
        }
    )
    missing_fields = (
        F.when(F.isnull(find_field_position("names", aliases)), name)
        for name, aliases in known_headers.items()
    )
    return (
        ad_rows_df.withColumn("names", header_names())
        .withColumn("lacking", F.concat_ws(",", *missing_fields))
        .select("lacking", "cells", F.posexplode("names").alias("index", "header"))
        .groupBy(
            "header", "lacking", to_cell_pattern(F.get("cells", "index")).alias("shape")
        )
        .agg(F.count("*").alias("cells"), field.alias("field"))
    )


def _compute_pattern_shares(counts_df: DataFrame, group_col: str) -> DataFrame:
    """Compute the relative frequency of each cell pattern within each `group_col` value."""
    pattern_counts_df = counts_df.groupBy(group_col, "shape").agg(
        F.sum("cells").alias("cells")
    )
    with_totals_df = with_group_aggregates(
        pattern_counts_df, [group_col], all_cells=F.sum("cells")
    )
    return with_totals_df.select(
        group_col,
        "shape",
        (F.col("cells") / F.col("all_cells")).alias(f"{group_col}_share"),
    )
