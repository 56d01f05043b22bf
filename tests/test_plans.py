"""Test every predefined job against its reference SQL, on dirty and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from airtally.plans import intake
from airtally.plans.index import discover_jobs
from airtally.plans.statements import build_statement, find_statement_files
from tests.comparing import assert_matches_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(JOBS.keys() & find_statement_files().keys())


@pytest.fixture(scope="module")
def results(request, spark, rough_dir, empty_dir):
    """Yield futures for the selected cases, keyed by job and dataset. Small jobs mostly wait, so they run concurrently."""
    data_dirs = {"rough": rough_dir, "empty": empty_dir}
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_job(name, tables):
        return JOBS[name](spark, data_dirs[tables]).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["rough", "empty"])
def test_job_matches_reference_sql(request, results, name, tables):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    assert_matches_sql(
        results[name, tables].result(),
        build_statement(name),
        data_dir,
        at_least=2 * (tables == "rough"),
    )


@pytest.mark.parametrize("name", sorted(JOBS.keys() - JOBS_WITH_SQL))
@pytest.mark.parametrize("tables", ["empty"])
def test_job_without_reference_sql_handles_empty_input(results, name, tables):
    assert results[name, tables].result().num_rows == 0


def test_committed_entries_match_reference_sql_and_have_one_run_id_per_batch(
    spark, rough_dir
):
    entries_df = intake.commit_ledger(spark, rough_dir)
    assert_matches_sql(
        entries_df.drop("run_id"),
        build_statement("new_ledger_entries"),
        rough_dir,
        at_least=50,
    )
    runs = entries_df.select("client_id", "batch_id", "run_id").distinct().collect()
    assert (
        len(runs) == len({run[:2] for run in runs}) == len({run.run_id for run in runs})
    )
