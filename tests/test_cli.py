"""Test the CLI in-process using the shared Spark session."""

import json
import os

import pytest

from airtally.cli import main
from airtally.plans.index import discover_jobs, parse_parameters
from airtally.storage.lake import Lake
from tests.building import START, make_fact, facts, write_files
from tests.sample_feeds import ADS, ALPHA, GAMMA

pytestmark = pytest.mark.usefixtures("spark")


def test_latest_data_is_kept_across_uploads_pulls_and_manual_runs(
    spark, tmp_path, capsys
):
    lake_args = ["--lake", str(tmp_path / "lake")]
    landing_args = ["--landing", str(tmp_path / "zone")]
    write_files(
        tmp_path / "zone/raw/alpha/monday",
        {f"{file_type}.csv": text for file_type, text in ALPHA.items()},
    )
    paths = write_files(
        tmp_path, {**GAMMA, **ADS, "restated": ADS["adscribe"].replace(",60,", ",70,")}
    )

    def run_and_read_kpis(command, *extra_args):
        output_args = [
            "--output",
            str(tmp_path / command),
            "--format",
            "json",
            "--view",
            "kpis",
        ]
        assert (
            main(
                [
                    command,
                    *lake_args,
                    "--start",
                    "2024-03-15",
                    "--end",
                    "2024-03-16",
                    *output_args,
                    *extra_args,
                ]
            )
            == 0
        )
        [row] = [
            json.loads(path.read_text()) for path in (tmp_path / command).glob("*.json")
        ]
        return row["row_count"], row["total_revenue"], row["client_count"]

    assert (
        main(
            [
                "run-feed",
                *lake_args,
                "--client",
                "gamma",
                "--run-id",
                "g1",
                "--input",
                f"sales={paths['sales']}",
            ]
        )
        == 0
    )
    pull_args = [
        "--name",
        "pull",
        "--exports",
        paths["adscribe"],
        "--as-of",
        "2024-03-16",
    ]
    assert main(["pull-ads", *lake_args, *landing_args, *pull_args]) == 0
    stale_files = {
        "raw/gamma/late/sales.csv": GAMMA["sales"].replace(",20,", ",999,"),
        "raw/adscribe/late/adscribe.csv": "date,revenue\n2024-03-15,999\n",
    }
    for path in write_files(tmp_path / "zone", stale_files).values():
        os.utime(path, (START.timestamp(),) * 2)
    assert main(["ingest", *lake_args, *landing_args, "--name", "first"]) == 0
    stdout_lines = capsys.readouterr().out.splitlines()
    expected_pull_line = "2024-03-16|loaded|raw/adscribe/2024-03-15/adscribe_2024-03-15_2024-03-15.csv|3|1|1|1|1|100.0"
    assert [stdout_lines[0], *stdout_lines[2:]] == [
        "loaded",
        expected_pull_line,
        "batches loaded: 3",
    ]

    assert run_and_read_kpis("report") == (5, 1350.5 + 27.5 + 100, 3)
    assert run_and_read_kpis(
        "refresh", "--exports", paths["restated"], "--run-id", "r1"
    ) == (6, 1350.5 + 27.5 + 110, 3)
    ledger_df = Lake.existing(spark, lake_args[1]).ledger.entries()
    assert dict(ledger_df.groupBy("client_id").count().collect()) == {
        "alpha": 2,
        "gamma": 2,
        "adscribe": 3,
    }


def test_all_rows_flag_disables_row_limit(spark, lake, capsys):
    lake.gold.import_facts(
        facts(spark, *(make_fact(15, f"code{i}", 1.0) for i in range(1_200)))
    )
    for flags, expected_count in ([], 1_000), (["--all-rows"], 1_200):
        main(
            [
                "report",
                "--lake",
                lake.root,
                "--start",
                "2024-03-15",
                "--end",
                "2024-03-15",
                *flags,
            ]
        )
        assert capsys.readouterr().out.count("2024-03-15|alpha") == expected_count


def test_jobs_are_listed_and_run_by_name(tiny_dir, capsys):
    main(["jobs"])
    assert "dashboard_kpis" in capsys.readouterr().out
    main(["job", "dashboard_kpis", tiny_dir])
    assert "shown" in capsys.readouterr().out
    main(
        [
            "job",
            "client_report",
            tiny_dir,
            "--set",
            "client_id=gamma",
            "--set",
            "today=2024-01-02",
        ]
    )
    stdout = capsys.readouterr().out
    assert "2024-01-02|gamma" in stdout and "2024-01-03" not in stdout


def test_job_parameter_types_are_inferred_from_defaults():
    jobs = discover_jobs()
    assert parse_parameters(jobs["report_as_of"], {"moment": "2024-03-15T12:00"}) == {
        "moment": START
    }
    assert parse_parameters(jobs["ad_lookback_windows"], {"look_backs": "1,2"}) == {
        "look_backs": (1, 2)
    }
    with pytest.raises(ValueError, match="no parameter 'days'"):
        parse_parameters(jobs["daily_ad_pull"], {"days": "3"})


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["report", "--start", "last week"], "must be a date"),
        (
            [
                "run-feed",
                "--client",
                "alpha",
                "--run-id",
                "r",
                "--input",
                "orders=x.csv",
            ],
            "also needs: codes",
        ),
        (
            [
                "run-feed",
                "--client",
                "delta",
                "--run-id",
                "r",
                "--input",
                "orders=x.csv",
            ],
            "not configured",
        ),
        (
            ["run-feed", "--client", "alpha", "--run-id", "r", "--input", "x.csv"],
            "TYPE=PATH",
        ),
        (["report"], "no lake"),
    ],
)
def test_invalid_arguments_fail_before_any_write(
    tmp_path, capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        main([*arguments, "--lake", str(tmp_path / "lake")])
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "lake").exists()
