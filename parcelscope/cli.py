"""The command line."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from parcelscope.jobs.intake import ingest_uploads, uploads_to_deliveries
from parcelscope.jobs.reporting import export_to_findings, export_to_report
from parcelscope.operators.diagnostics import run_sql
from parcelscope.plans import all_plans
from parcelscope.schema import HOTSPOT_COUNT, MIN_ROWS
from parcelscope.session import get_session
from parcelscope.sources.tables import load_deliveries, publish
from parcelscope.streaming import intake, monitors
from parcelscope.streaming.inbox import watch_scans, watch_uploads

Results = dict[str, DataFrame]

# The streaming jobs that need nothing but a folder to watch.
_STREAMING_JOBS = {
    "uploads": (intake.UploadIngest, watch_uploads),
    "clean": (intake.CleanDeliveries, watch_scans),
    "latest-status": (intake.LatestStatus, watch_scans),
    "late-scans": (intake.LateScans, watch_scans),
    "daily-kpis": (monitors.DailyKpis, watch_scans),
    "hotspots": (monitors.LiveHotspots, watch_scans),
    "alerts": (monitors.FailureAlerts, watch_scans),
}

# What a caller can set, for the plans that have a parameter of that name.
_PLAN_OPTIONS = {
    "regions": {"nargs": "+", "help": "cover only these regions"},
    "carriers": {"nargs": "+", "help": "cover only these carriers"},
    "min_rows": {"type": int, "help": "fewest deliveries of a hotspot"},
    "hotspot_count": {"type": int, "help": "how many hotspots to list"},
    "parcels_per_year": {"type": int, "help": "the volume to scale costs to"},
    "period": {
        "nargs": 2,
        "type": date.fromisoformat,
        "help": "first and last day of the table",
    },
    "cutoff": {"type": date.fromisoformat, "help": "first day a model may not see"},
}


def _get_provided_options(args: argparse.Namespace) -> dict:
    return {
        name: value
        for name in _PLAN_OPTIONS
        if (value := vars(args).get(name)) is not None
    }


def _run(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Run a plan on a folder of Parquet tables."""
    plan = all_plans()[args.plan]
    options = _get_provided_options(args)
    if "out_dir" in inspect.signature(plan).parameters:
        return {args.plan: plan(spark, args.data_dir, args.out, **options)}
    result = plan(spark, args.data_dir, **options)
    return {
        args.plan: publish(result, f"{args.out}/{args.plan}") if args.out else result
    }


def _findings(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Clean and diagnose one export."""
    return {"findings": export_to_findings(spark, args.export, args.out, args.format)}


def _report(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Clean one export and publish the whole report."""
    settings = args.regions, args.min_rows, args.hotspot_count
    return {
        "figures": export_to_report(
            spark, args.export, args.out, args.format, *settings
        )
    }


def _deliveries(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Take a folder of uploaded CSV files to a clean table."""
    return {"deliveries": uploads_to_deliveries(spark, args.folder, args.out)}


def _ingest(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Ingest a folder of uploaded CSV files."""
    return {
        "lines": ingest_uploads(spark, args.folder, args.out).groupBy("verdict").count()
    }


def _sql(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Run SQL files, of one statement each, on the table deliveries."""
    statements = {file.stem: file.read_text("utf-8") for file in args.files}
    return run_sql(load_deliveries(spark, args.data_dir), statements)


def _watch(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Keep tables current from the files that appear in a folder."""
    job_type, source = _STREAMING_JOBS[args.job]
    job = job_type(spark, args.out)
    job.start(source(spark, args.folder), args.every).awaitTermination()
    return {args.job: job.result()}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="parcelscope", description="Parcel delivery analytics."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the plans.")

    def command(action, *settings: str) -> argparse.ArgumentParser:
        added = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        added.set_defaults(action=action)
        for name in settings:
            added.add_argument(f"--{name.replace('_', '-')}", **_PLAN_OPTIONS[name])
        return added

    run = command(_run, *_PLAN_OPTIONS)
    run.add_argument("plan", choices=sorted(all_plans()), metavar="plan")
    run.add_argument("data_dir")
    run.add_argument("--out", help="folder for what the plan stores")

    report = command(_report, "regions", "min_rows", "hotspot_count")
    report.set_defaults(regions=(), min_rows=MIN_ROWS, hotspot_count=HOTSPOT_COUNT)
    for on_export in (command(_findings), report):
        on_export.add_argument("export", help="file or folder")
        on_export.add_argument("out")
        on_export.add_argument("--format", choices=["csv", "parquet"], default="csv")

    for on_uploads in (command(_ingest), command(_deliveries)):
        on_uploads.add_argument("folder")
        on_uploads.add_argument("out")

    sql = command(_sql)
    sql.add_argument("data_dir")
    sql.add_argument("files", nargs="+", type=Path)

    watch = command(_watch)
    watch.add_argument("job", choices=_STREAMING_JOBS)
    watch.add_argument("folder")
    watch.add_argument("out")
    watch.add_argument(
        "--every", help='such as "5 minutes"; without it, catch up and stop'
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Carry out one command and print the first rows of its results."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, plan in sorted(all_plans().items()):
            print(f"{name:28} {inspect.getdoc(plan).splitlines()[0]}")
        return
    if args.command == "run":
        accepted = inspect.signature(all_plans()[args.plan]).parameters
        for name in _get_provided_options(args).keys() - accepted.keys():
            parser.error(f"{args.plan} takes no {name}")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("parcelscope").setLevel(logging.INFO)
    for name, result in args.action(get_session(args.master), args).items():
        print(name)
        result.show(args.rows, truncate=100)
