"""Audit landed CSV files for malformed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.operators.joins import null_safe_join
from airtally.sources.csv_files import CsvFiles


def summarize_malformed_rows(source: CsvFiles, key_col: str = "file_path") -> DataFrame:
    """Count total, short, long and multiline rows per file, and locate broken quoting.

    Files are identified by `key_col`. Loading silently pads short rows and truncates long ones, so this audit is
    where those rows are reported.
    """
    files_df = source.files.withColumn("header_cells", F.array_size("headers"))
    is_data_row = F.col("line_no") > F.col("header_line")
    extra_cells = F.array_size("cells") - F.col("header_cells")
    conditions = {
        "row_count": is_data_row,
        "short_rows": is_data_row & (extra_cells < 0),
        "long_rows": is_data_row & (extra_cells > 0),
        "multiline_rows": is_data_row & (F.col("line_count") > 1),
        "broken_lines": F.col("is_broken"),
    }
    metrics_df = (
        source.records(files_df, [key_col, "header_line", "header_cells"])
        .groupBy(key_col)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            F.min(F.when(F.col("is_broken"), F.col("line_no"))).alias(
                "first_broken_line"
            ),
        )
    )
    return null_safe_join(
        files_df.select(key_col, "well_quoted", "header_cells"),
        metrics_df,
        [key_col],
        "left",
    ).fillna(0, list(conditions))
