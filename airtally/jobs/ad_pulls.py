"""Daily ad results pull. Each pull fetches a short date window that ends yesterday, clamped to the season."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.feeds import ads
from airtally.feeds.runs import make_run_number
from airtally.functions.dates import explode_date_range
from airtally.functions.measures import total
from airtally.operators.joins import null_safe_join
from airtally.schemas import AD_CLIENT
from airtally.session import run_concurrently
from airtally.storage.lake import Lake
from airtally.storage.scratch import materialized

OUT_OF_SEASON = "pull_out_of_season"

_RUN_ID_PREFIX = "ad-pull-"
_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class Season:
    """The ad provider's limits: the first and last available (month, day) each year, and the maximum window length."""

    first: tuple[int, int] = (3, 15)
    last: tuple[int, int] = (4, 15)
    max_days: int = 7


def build_pull_requests(
    spark: SparkSession,
    start_date: date,
    end_date: date,
    lookback_days: Sequence[int] = (1,),
) -> DataFrame:
    """Build one request per `as_of_date` in the inclusive date range and per lookback, stored as `requested_days`."""
    day_offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return day_offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("as_of_date"),
        F.explode(F.lit(list(lookback_days))).alias("requested_days"),
    )


def with_windows(requests: DataFrame, season: Season = Season()) -> DataFrame:
    """Add `window_start` and `window_end`. Both are null before the season; after it, the last window repeats."""
    season_start, season_end = (
        F.make_date(F.year("as_of_date"), F.lit(m), F.lit(d))
        for m, d in (season.first, season.last)
    )
    end = F.least(F.date_sub("as_of_date", 1), season_end)
    window_days = F.greatest(
        F.lit(1), F.least("requested_days", F.lit(season.max_days))
    )
    start = F.greatest(F.date_sub(end, window_days - 1), season_start)
    return requests.withColumns(
        {
            "window_start": F.when(end >= season_start, start),
            "window_end": F.when(end >= season_start, end),
        }
    )


def _explode_window_dates(requests: DataFrame, season: Season) -> DataFrame:
    return with_windows(requests, season).withColumn(
        "fact_date", explode_date_range("window_start", "window_end")
    )


def compute_window_volumes(
    spots: DataFrame, requests: DataFrame, season: Season = Season()
) -> DataFrame:
    """Compute the row count, revenue and impressions that each in-season request would fetch."""
    spots_by_date = spots.groupBy("fact_date")
    daily_totals = spots_by_date.agg(
        F.count("*").alias("row_count"),
        *(F.sum(m).alias(m) for m in ("revenue", "impressions")),
    )
    return (
        null_safe_join(
            _explode_window_dates(requests, season), daily_totals, ["fact_date"], "left"
        )
        .groupBy("as_of_date", "requested_days", "window_start", "window_end")
        .agg(
            *(
                total(name).alias(name)
                for name in ("row_count", "revenue", "impressions")
            )
        )
    )


def build_pull_facts(
    spots: DataFrame, requests: DataFrame, season: Season = Season()
) -> DataFrame:
    """Build the facts for every requested date, attributed to the run of the latest pull that covers it.

    A later pull overwrites a date with the same rows as an earlier one, so only the latest pull is needed.
    """
    latest_pulls = (
        _explode_window_dates(requests, season)
        .groupBy("fact_date")
        .agg(F.max("as_of_date").alias("as_of_date"))
    )
    return null_safe_join(
        ads.aggregate_daily_facts(spots), latest_pulls, ["fact_date"]
    ).withColumns(
        {
            "client_id": F.lit(AD_CLIENT),
            "run_no": make_run_number(
                F.timestamp_seconds(
                    F.unix_date("as_of_date").cast("bigint") * _SECONDS_PER_DAY
                )
            ),
            "run_id": F.concat(
                F.lit(_RUN_ID_PREFIX), F.col("as_of_date").cast("string")
            ),
        }
    )


def extract_pull_date() -> Column:
    """Extract the pull's as-of date from a gold row's `run_id`, or null if the row was not loaded by a pull."""
    return F.when(
        F.startswith("run_id", F.lit(_RUN_ID_PREFIX)),
        F.right("run_id", F.lit(10)).try_cast("date"),
    )


def pull_ads(
    lake: Lake,
    spots: DataFrame,
    requests: DataFrame,
    source_file: str,
    season: Season = Season(),
) -> None:
    """Overwrite the pulled dates in the ad table, and report the requests that fall before the season.

    `spots` are the provider's dated rows, read from `source_file`. Dates with no spots keep their existing gold rows.
    This only repairs gold; `landed_pulls` also writes the raw files, history, rejected rows and ledger.
    """
    facts = build_pull_facts(spots, requests, season).withColumn(
        "source_file", F.lit(source_file)
    )
    with materialized(facts) as staged_facts:
        run_concurrently(
            lake.spark,
            lambda: lake.gold.load(staged_facts, [AD_CLIENT]),
            lambda: report_out_of_season(lake, with_windows(requests, season)),
        )


def report_out_of_season(lake: Lake, pulls: DataFrame) -> None:
    """Record a notice for each pull that has no date window."""
    skipped_pulls = pulls.filter(F.isnull("window_end")).withColumn(
        "client_id", F.lit(AD_CLIENT)
    )
    lake.notify(
        skipped_pulls, OUT_OF_SEASON, "as_of_date", F.lit("the season has not begun")
    )
