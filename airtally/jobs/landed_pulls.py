"""Run ad pulls through the full pipeline: each lands as a raw CSV file and is ingested like any other upload."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.feeds import ads
from airtally.feeds.runs import cells_to_json
from airtally.functions.dates import explode_date_range
from airtally.functions.facts import is_ad
from airtally.functions.fields import find_field_position, get_field_value, header_names
from airtally.jobs.ad_pulls import Season, report_out_of_season, with_windows
from airtally.jobs.ingestion import Ingestion, with_stored_totals
from airtally.jobs.loading import LOADED, SKIPPED_NO_ROWS
from airtally.operators.joins import null_safe_join
from airtally.operators.rows import first_matching_label, union_all
from airtally.schemas import AD_CLIENT
from airtally.sources.file_writing import csv_line, write_files
from airtally.sources.landing_zone import CsvLandingZone
from airtally.storage.lake import Lake
from airtally.storage.scratch import materialize_to_parquet

OUT_OF_SEASON = "out_of_season"
ALREADY_PROCESSED = "already_processed"
FAILED = "failed"


def ingest_pulls(
    lake: Lake,
    zone: CsvLandingZone,
    ad_rows: DataFrame,
    requests: DataFrame,
    name: str,
    season: Season = Season(),
    check_widths: bool = False,
) -> DataFrame:
    """Write each request's window of the provider's `ad_rows` to the landing zone and ingest it under `name`.

    Expects one request per as-of date. A pull counts as already processed if an earlier one, in this call or in the
    ledger, landed identical content. Rows without a date belong to no window, so they are written to the first file
    and then quarantined. Returns each pull's `pull_status`, `object_key` and totals in the landing zone and the lake.
    """
    object_key = F.format_string(
        "%s%s/adscribe_%s_%2$s.csv",
        F.lit(zone.specs[AD_CLIENT].key_prefix),
        *_window_bounds_as_strings()
    )
    pulls = materialize_to_parquet(
        with_windows(requests, season).withColumn(
            "object_key", F.when(F.isnotnull("window_end"), object_key)
        )
    )
    windows = (
        pulls.select("object_key", "window_start", "window_end").dropna().distinct()
    )
    written_files = _write_window_files(zone, ad_rows, windows)
    report_out_of_season(lake, pulls)

    landed_pulls = null_safe_join(
        pulls,
        written_files.join(zone.files(windows), "object_key"),
        ["object_key"],
        "left",
    )
    is_first = (
        F.row_number().over(Window.partitionBy("etag").orderBy("as_of_date")) == 1
    )
    pulls = materialize_to_parquet(landed_pulls.withColumn("is_first", is_first))
    ingestion = Ingestion(lake, zone, name, zone.transforms, check_widths)
    ingestion.plan(pulls.filter("is_first").select("object_key")).run()

    runs = with_stored_totals(lake, ingestion.planned()).withColumns(
        {"object_key": zone.key_of("source_file"), "is_first": F.lit(True)}
    )
    outcomes = null_safe_join(
        pulls,
        runs.drop("gold_rows", "gold_revenue"),
        ["object_key", "is_first"],
        "left",
    )
    status = first_matching_label(
        {
            OUT_OF_SEASON: F.isnull("object_key"),
            ALREADY_PROCESSED: F.isnull("run_id"),
            FAILED: F.col("ledger_rows") == 0,
            SKIPPED_NO_ROWS: F.col("fact_rows") == 0,
        },
        otherwise=LOADED,
    )
    metric_columns = (
        "file_rows",
        "curated_rows",
        "quarantined_rows",
        "ledger_rows",
        "gold_rows",
        "gold_revenue",
    )
    outcomes = null_safe_join(
        outcomes, _aggregate_gold_by_window(lake, windows), ["object_key"], "left"
    )
    return outcomes.select(
        "as_of_date", status.alias("pull_status"), "object_key", *metric_columns
    ).fillna(0)


def _window_bounds_as_strings() -> list[Column]:
    return [F.col(name).cast("string") for name in ("window_end", "window_start")]


def _explode_window_dates(windows: DataFrame) -> DataFrame:
    return windows.select(
        "object_key",
        explode_date_range("window_start", "window_end").alias("fact_date"),
    )


def _write_window_files(
    zone: CsvLandingZone, ad_rows: DataFrame, windows: DataFrame
) -> DataFrame:
    """Write one CSV file per window and return its row count as `file_rows`.

    Headers vary between exports, so each file has one column per field, plus a final column with the original row.
    """
    cells = F.transform("cells", lambda cell: F.nullif(cell, F.lit("")))
    parsed_rows = ads.parse(
        ad_rows.select("headers", cells.alias("cells")), zone.specs[AD_CLIENT].options
    )
    fields = {header: get_field_value("names", [header]) for header in ads.DATE_HEADERS}
    fields |= {
        field: get_field_value("names", aliases)
        for field, aliases in ads.FIELD_HEADERS.items()
    }
    fields["revenue"] = F.nvl2(
        find_field_position("names", ads.FIELD_HEADERS["revenue"]),
        fields["revenue"],
        F.lit("0"),
    )
    fields["exported_row"] = cells_to_json(["headers", "cells"])
    csv_text = csv_line(F.array(*fields.values())).alias("text")
    lines = parsed_rows.withColumn("names", header_names()).select(
        "fact_date", csv_text
    )

    first_file = windows.agg(F.min("object_key").alias("object_key")).dropna()
    # The window dates are safe to broadcast: there are at most seven per requested pull.
    lines_with_keys = null_safe_join(
        lines,
        F.broadcast(union_all(_explode_window_dates(windows), first_file)),
        ["fact_date"],
    )
    output_lines = union_all(lines_with_keys, windows.select("object_key")).withColumn(
        "head", csv_line(F.lit(list(fields)))
    )
    return write_files(
        output_lines.withColumnRenamed("object_key", "path"), zone.root
    ).toDF("object_key", "file_rows")


def _aggregate_gold_by_window(lake: Lake, windows: DataFrame) -> DataFrame:
    gold_ads = lake.gold.read(
        *windows.agg(F.min("window_start"), F.max("window_end")).first()
    ).filter(is_ad())
    daily_totals = gold_ads.groupBy("fact_date").agg(
        F.count("*").alias("rows"), F.sum("revenue").alias("revenue")
    )
    by_window = (
        _explode_window_dates(windows)
        .join(daily_totals, "fact_date")
        .groupBy("object_key")
    )
    return by_window.agg(
        F.sum("rows").alias("gold_rows"), F.sum("revenue").alias("gold_revenue")
    )
