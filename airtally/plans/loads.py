"""Jobs that load facts into the curated history and the gold tables."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.feeds import ads
from airtally.functions.facts import is_ad
from airtally.jobs import ad_pulls, loading
from airtally.jobs.ingestion import Ingestion, compute_ingestion_totals
from airtally.jobs.landed_pulls import ingest_pulls
from airtally.operators.merge import merge_runs, replace_dates
from airtally.operators.rows import split_by_range
from airtally.schemas import AD_CLIENT, FACT_KEY, FACT_WITHOUT_RATIOS, MEASURES
from airtally.session import run_concurrently
from airtally.sources.landing_zone import CsvLandingZone
from airtally.sources.tables import Tables
from airtally.storage.filesystem import create_directory
from airtally.storage.lake import Lake
from airtally.storage.scratch import new_scratch_path

PULL_YEAR = 2024


def create_seeded_lake(tables: Tables) -> Lake:
    """Create a lake seeded with the gold facts and ledger entries from the input tables."""
    lake = Lake.scratch_for(tables["gold_facts"])
    run_concurrently(
        tables.spark,
        lambda: lake.gold.import_facts(tables["gold_facts"]),
        lambda: lake.ledger.import_entries(tables["ledger_entries"]),
    )
    return lake


def read_gold_with_batch_id(lake: Lake) -> DataFrame:
    """Read all gold rows with the id of the batch that loaded them (null for pre-existing rows)."""
    return lake.gold.read().select(
        *FACT_KEY, *MEASURES, F.col("run_no").alias("batch_id")
    )


def ingest_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all ready, unprocessed batches, merge their facts into gold, and commit the ledger."""
    tables = Tables(spark, data_dir)
    lake = create_seeded_lake(tables)
    Ingestion(lake, tables, "backfill").plan().run()
    return read_gold_with_batch_id(lake)


def resume_ingest_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an ingestion failure between the gold merge and the ledger commit, then resume the ingestion.

    The first attempt loads the oldest two thirds of the plan but commits only the oldest third. The second recovers
    its state from the lake directory alone. The returned totals match those of an uninterrupted ingestion.
    """
    tables = Tables(spark, data_dir)
    first_attempt = Ingestion(create_seeded_lake(tables), tables, "backfill").plan()
    committed, interrupted, _ = split_by_range(first_attempt.planned(), "batch_id", 3)
    first_attempt.load(committed.union(interrupted))
    first_attempt.commit(committed)

    second_attempt = Ingestion(
        Lake(spark, first_attempt.lake.root), tables, first_attempt.name
    )
    second_attempt.run()
    return compute_ingestion_totals(second_attempt.lake, tables.specs)


def load_gold_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged runs into the two gold tables, upserting by key or replacing dates per the client's strategy."""
    tables = Tables(spark, data_dir)
    lake = Lake.scratch_for(tables["gold_facts"])
    lake.gold.import_facts(tables["gold_facts"])
    loading.load_staged(lake, tables["staged_facts"], tables.specs.date_clients)
    lake.gold.register(f"gold_{uuid.uuid4().hex}")
    return lake.gold.read().select("target_table", *FACT_WITHOUT_RATIOS)


def upsert_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the clients' staged runs into their gold facts, keyed on date, client, code and show."""
    tables = Tables(spark, data_dir)
    merged = merge_runs(
        tables["gold_facts"].filter(~is_ad()), tables["staged_facts"].filter(~is_ad())
    )
    return merged.select(*FACT_WITHOUT_RATIOS)


def replace_fact_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged ad runs into the ad facts by replacing whole dates."""
    tables = Tables(spark, data_dir)
    return replace_dates(
        tables["gold_facts"], tables["staged_facts"], AD_CLIENT
    ).select(*FACT_WITHOUT_RATIOS)


def stage_run_snapshots(
    spark: SparkSession, data_dir: str, attempts: int = 2
) -> DataFrame:
    """Snapshot the staged runs `attempts` times to simulate retries, and report which stored runs are valid for gold."""
    snapshots = Lake.scratch(spark, run_key="run_no").snapshots
    for _ in range(attempts):
        snapshots.replace(Tables(spark, data_dir)["staged_facts"])
    return loading.summarize_runs(loading.stage_snapshots(snapshots.read()))


def catalog_curated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged runs to the curated history and summarize it through its catalog table.

    The table is registered after the older half of the runs is written. The newer half is then appended twice to
    simulate a retry.
    """
    older_runs, newer_runs = split_by_range(
        Tables(spark, data_dir)["staged_facts"], "run_no", 2
    )
    history = Lake.scratch(spark, run_key="run_no").curated
    table_name = f"curated_{uuid.uuid4().hex}"
    history.append(older_runs)
    history.register(table_name)
    history.append(newer_runs)
    history.append(newer_runs)
    return (
        history.register(table_name)
        .groupBy("client_id", "fact_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("run_no").alias("run_count"),
            F.max("run_no").alias("latest_run_no"),
            F.sum("revenue").alias("revenue"),
        )
    )


def daily_ad_pull(
    spark: SparkSession, data_dir: str, year: int = PULL_YEAR, look_back: int = 1
) -> DataFrame:
    """Backfill a year of daily ad pulls, each overwriting the dates of its look-back window in the ad table."""
    tables = Tables(spark, data_dir)
    lake = Lake.scratch_for(tables["gold_facts"])
    lake.gold.import_facts(tables["gold_facts"].filter(is_ad()))
    requests = ad_pulls.build_pull_requests(
        spark, date(year, 1, 1), date(year, 12, 31), [look_back]
    )
    ad_pulls.pull_ads(
        lake,
        ads.parse_valid_spots(tables["ad_rows"]),
        requests,
        tables.main_input(AD_CLIENT),
    )
    return lake.gold.read().select(
        *(
            "fact_date",
            "discount_code",
            "show_name",
            "revenue",
            "order_count",
            "impressions",
        ),
        ad_pulls.extract_pull_date().alias("pulled_on"),
    )


def ingest_ad_pulls(
    spark: SparkSession, data_dir: str, year: int = PULL_YEAR, look_back: int = 1
) -> DataFrame:
    """Land a year of daily ad pulls as raw files, ingest them as regular uploads, and return each pull's outcome."""
    tables = Tables(spark, data_dir)
    landing_root = new_scratch_path(spark, "landing")
    lake = Lake.scratch_for(tables["gold_facts"])
    create_directory(spark, landing_root)
    lake.gold.import_facts(tables["gold_facts"].filter(is_ad()))
    requests = ad_pulls.build_pull_requests(
        spark, date(year, 1, 1), date(year, 12, 31), [look_back]
    )
    return ingest_pulls(
        lake,
        CsvLandingZone(spark, landing_root, tables.specs),
        tables["ad_rows"],
        requests,
        f"pulls-{year}",
    )


def ad_lookback_windows(
    spark: SparkSession,
    data_dir: str,
    year: int = PULL_YEAR,
    look_backs: tuple[int, ...] = (0, 3, 30),
) -> DataFrame:
    """Compute each day's look-back windows and the volume of ad data that each pull would fetch."""
    requests = ad_pulls.build_pull_requests(
        spark, date(year, 1, 1), date(year, 12, 31), look_backs
    )
    return ad_pulls.compute_window_volumes(
        ads.parse_valid_spots(Tables(spark, data_dir)["ad_rows"]), requests
    )
