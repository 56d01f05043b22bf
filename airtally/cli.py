"""Command-line interface: `python -m airtally <command>` or `spark-submit airtally/__main__.py <command>`."""

import csv
import inspect
import sys
import uuid
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from airtally.jobs import ad_pulls, loading, manual_runs
from airtally.jobs.csv_runs import SOURCE_TYPE, load_feed, missing_types
from airtally.jobs.ingestion import Ingestion
from airtally.jobs.landed_pulls import ingest_pulls
from airtally.jobs.reports import run_report
from airtally.plans.index import get_default_parameters, discover_jobs, parse_parameters
from airtally.reporting.performance import (
    MAX_REPORT_ROWS,
    ReportRequest,
    ad_view,
    compute_kpis,
    uploads_view,
)
from airtally.schemas import AD_CLIENT
from airtally.session import build_session
from airtally.sources.csv_files import CsvFiles
from airtally.sources.landing_zone import CsvLandingZone
from airtally.sources.tables import read_stream
from airtally.specs import FeedSpecs
from airtally.storage.filesystem import get_qualified_uri
from airtally.storage.gold import PERIODS
from airtally.storage.lake import Lake
from airtally.streaming.gold import RestatementStream

_VIEWS = {
    "rows": lambda df: df,
    "uploads": uploads_view,
    "ads": ad_view,
    "kpis": lambda df: compute_kpis({"report": df}),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        return args.command(args) or 0
    except ValueError as error:
        parser.error(str(error))


def _cmd_ingest(args: Namespace) -> None:
    """Load every ready batch in a landing zone that is not yet recorded in the ledger."""
    lake = _create_lake(args)
    ingestion = Ingestion(
        lake,
        _create_landing_zone(lake, args),
        args.name,
        check_widths=not args.any_width,
    )
    ingestion.plan(match=args.match, lenient_headers=args.lenient_headers)
    print(f"batches loaded: {ingestion.run()}")


def _cmd_watch(args: Namespace) -> None:
    """Load each batch in a landing zone as soon as its file notifications arrive."""
    lake = _create_lake(args)
    notifications_df = read_stream(lake.spark, "notifications", args.notifications)
    options = {
        "match": args.match,
        "lenient_headers": args.lenient_headers,
        "check_widths": not args.any_width,
    }
    for query in RestatementStream(lake, args.every).start(
        notifications_df, _create_landing_zone(lake, args), **options
    ):
        query.awaitTermination()


def _cmd_run_feed(args: Namespace) -> int:
    """Transform the given files for one client and load them into gold, bypassing the ledger check."""
    spec = _load_specs(args)[args.client]
    input_paths = dict(args.input)
    if missing := missing_types(spec, input_paths):
        raise ValueError(f"Client {args.client!r} also needs: {', '.join(missing)}")
    outcome = load_feed(_create_lake(args), spec, input_paths, args.run_id)
    print(outcome)
    return int(outcome == loading.VALUE_TOO_WIDE)


def _cmd_run_manual(args: Namespace) -> None:
    """Process the corrections submitted under manual/<client>/, bypassing the ledger check."""
    lake = _create_lake(args)
    landing_zone = _create_landing_zone(lake, args)
    requests_df = manual_runs.list_pending_requests(landing_zone)
    selected_df = requests_df.filter(requests_df["folder"].startswith(args.folder))
    _write_output(
        manual_runs.run_requests(lake, landing_zone, selected_df, args.name), args
    )


def _cmd_pull_ads(args: Namespace) -> None:
    """Extract daily windows for a date range from the provider's exports into the landing zone and ingest them."""
    lake = _create_lake(args)
    exports_df = CsvFiles.at(lake.spark, args.exports).rows()
    requests_df = ad_pulls.build_pull_requests(
        lake.spark, args.as_of, args.through or args.as_of, [args.look_back]
    )
    _write_output(
        ingest_pulls(
            lake,
            _create_landing_zone(lake, args),
            exports_df,
            requests_df,
            args.name,
            check_widths=not args.any_width,
        ),
        args,
    )


def _cmd_refresh(args: Namespace) -> int:
    """Reload ad exports, bypassing the ledger check, and then generate the report."""
    ReportRequest.of(args.start, args.end)
    outcome = load_feed(
        _open_existing_lake(args),
        _load_specs(args)[AD_CLIENT],
        {SOURCE_TYPE: args.exports},
        args.run_id,
    )
    _cmd_report(args)
    return int(outcome == loading.VALUE_TOO_WIDE)


def _cmd_report(args: Namespace) -> None:
    """Generate the performance report from the gold tables."""
    request = ReportRequest.of(args.start, args.end, args.client)
    _write_output(
        _VIEWS[args.view](
            run_report(
                _open_existing_lake(args),
                request,
                None if args.all_rows else MAX_REPORT_ROWS,
            )
        ),
        args,
    )


def _cmd_list_notices(args: Namespace) -> None:
    """List operator notices: failed batches, failed runs and skipped pulls."""
    _write_output(_open_existing_lake(args).notices.read(), args)


def _cmd_run_job(args: Namespace) -> None:
    """Run a built-in job on a folder of input tables."""
    job = discover_jobs()[args.name]
    parameters = parse_parameters(job, dict(args.set))
    _write_output(job(_get_spark_session(args), args.data_dir, **parameters), args)


def _cmd_list_jobs(_: Namespace) -> None:
    """List the built-in jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        for parameter, default in get_default_parameters(job).items():
            print(f"{'':32}--set {parameter}=... (default: {default})")


def _get_spark_session(args: Namespace) -> SparkSession:
    spark = build_session()
    spark.sparkContext.setLogLevel(args.log_level)
    return spark


def _load_specs(args: Namespace) -> FeedSpecs:
    return (
        FeedSpecs.from_json(args.clients.read_text(encoding="utf-8"))
        if args.clients
        else FeedSpecs.built_in()
    )


def _create_lake(args: Namespace) -> Lake:
    return Lake(
        _get_spark_session(args),
        args.lake,
        runs_per_lot=args.runs_per_lot,
        gold_period=args.gold_period,
    )


def _open_existing_lake(args: Namespace) -> Lake:
    return Lake.existing(_get_spark_session(args), args.lake)


def _create_landing_zone(lake: Lake, args: Namespace) -> CsvLandingZone:
    manifest_path = f"{lake.root}/manifests/{uuid.uuid5(uuid.NAMESPACE_URL, get_qualified_uri(lake.spark, args.landing))}"
    return CsvLandingZone(
        lake.spark,
        args.landing,
        _load_specs(args),
        manifest_path,
        skip_bookkeeping=True,
    )


def _write_output(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.format(args.format).option("header", True).save(args.output)
    else:
        writer = csv.writer(sys.stdout, delimiter="|", lineterminator="\n")
        writer.writerow(df.columns)
        writer.writerows(
            df.select(
                *(df[name].cast("string") for name in df.columns)
            ).toLocalIterator()
        )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    if not value:
        raise ArgumentTypeError(
            f"expected a name, an equals sign and a value, not {text!r}"
        )
    return key, value


def _build_parser() -> ArgumentParser:
    (
        lake_opts,
        client_opts,
        landing_opts,
        validation_opts,
        width_opts,
        report_opts,
        output_opts,
    ) = (ArgumentParser(add_help=False) for _ in range(7))
    lake_opts.add_argument(
        "--lake", required=True, help="root folder of the output tables"
    )
    client_opts.add_argument(
        "--clients",
        type=Path,
        help="JSON file of client settings; default: the built-in clients",
    )
    load_opts = ArgumentParser(add_help=False, parents=[lake_opts, client_opts])
    load_opts.add_argument(
        "--runs-per-lot",
        type=int,
        help="for a new lake: runs whose snapshots share a folder",
    )
    load_opts.add_argument(
        "--gold-period",
        choices=PERIODS,
        help="for a new lake: how the gold tables are partitioned",
    )
    landing_opts.add_argument(
        "--landing", required=True, help="folder that holds raw/<client>/<batch>/"
    )
    validation_opts.add_argument(
        "--match",
        choices=("substring", "longest"),
        default="substring",
        help="how files get a type",
    )
    validation_opts.add_argument(
        "--lenient-headers",
        action="store_true",
        help="ignore quotes and byte-order marks in headers",
    )
    width_opts.add_argument(
        "--any-width",
        action="store_true",
        help="load values that exceed the gold column widths",
    )
    report_opts.add_argument("--start", help="default: 30 days ago")
    report_opts.add_argument("--end", help="default: today")
    report_opts.add_argument("--client")
    report_opts.add_argument("--view", choices=_VIEWS, default="rows")
    report_opts.add_argument(
        "--all-rows", action="store_true", help="do not cut the report at 1,000 rows"
    )
    plan_opts = ArgumentParser(add_help=False, parents=[load_opts, landing_opts])
    plan_opts.add_argument(
        "--name",
        required=True,
        help="a new name makes a new plan; a used one finishes its plan",
    )
    output_opts.add_argument(
        "--output", help="new folder for the rows; default: print them"
    )
    output_opts.add_argument(
        "--format", choices=("parquet", "json", "csv"), default="parquet"
    )

    parser = ArgumentParser(
        prog="airtally",
        description="Promo-code and advertising attribution on Apache Spark.",
    )
    parser.add_argument(
        "--log-level",
        choices=("ERROR", "WARN", "INFO"),
        default="ERROR",
        help="of Spark's own log",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], int | None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("ingest", _cmd_ingest, plan_opts, validation_opts, width_opts)

    watch_parser = add_command(
        "watch", _cmd_watch, load_opts, landing_opts, validation_opts, width_opts
    )
    watch_parser.add_argument(
        "--notifications",
        required=True,
        help="folder in which notifications arrive as Parquet files",
    )
    watch_parser.add_argument(
        "--every",
        help='trigger interval, such as "1 minute"; default: work off the backlog and stop',
    )

    run_feed_parser = add_command("run-feed", _cmd_run_feed, load_opts)
    run_feed_parser.add_argument("--client", required=True)
    run_feed_parser.add_argument(
        "--run-id",
        required=True,
        help="the same id for a retry, a new one for new files",
    )
    run_feed_parser.add_argument(
        "--input",
        required=True,
        action="append",
        type=_parse_key_value,
        metavar="TYPE=PATH",
    )

    run_manual_parser = add_command(
        "run-manual", _cmd_run_manual, plan_opts, output_opts
    )
    run_manual_parser.add_argument(
        "--folder",
        required=True,
        help="the request's folder in the zone, or manual/ for all",
    )

    pull_ads_parser = add_command(
        "pull-ads", _cmd_pull_ads, plan_opts, width_opts, output_opts
    )
    pull_ads_parser.add_argument(
        "--exports", required=True, help="CSV file, folder or glob of ad results"
    )
    pull_ads_parser.add_argument(
        "--as-of", required=True, type=date.fromisoformat, help="day of the first pull"
    )
    pull_ads_parser.add_argument(
        "--through", type=date.fromisoformat, help="day of the last pull, to catch up"
    )
    pull_ads_parser.add_argument(
        "--look-back", type=int, default=1, help="days that each pull covers, up to 7"
    )

    add_command("report", _cmd_report, lake_opts, report_opts, output_opts)

    refresh_parser = add_command(
        "refresh", _cmd_refresh, lake_opts, client_opts, report_opts, output_opts
    )
    refresh_parser.add_argument(
        "--exports", required=True, help="CSV file, folder or glob of ad results"
    )
    refresh_parser.add_argument(
        "--run-id",
        required=True,
        help="the same id for a retry, a new one for new files",
    )

    add_command("notices", _cmd_list_notices, lake_opts, output_opts)

    job_parser = add_command("job", _cmd_run_job, output_opts)
    job_parser.add_argument("name", choices=discover_jobs(), metavar="name")
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="PARAMETER=VALUE",
    )

    add_command("jobs", _cmd_list_jobs)
    return parser
