"""Command-line interface: ``python -m monthbook <command>``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from monthbook import analytics, jobs, models, quality, streaming
from monthbook.jobs import intake
from monthbook.jobs.backfill import backfill
from monthbook.jobs.monthly import run_month
from monthbook.periods import ALL_MONTHS, Months, parse_folder
from monthbook.plans import catalog
from monthbook.quality.old_files import check_legacy_files
from monthbook.session import build_session
from monthbook.sources.inputs import Inputs
from monthbook.sources.outputs import Outputs
from monthbook.streaming.watch import STREAMING_JOB_NAMES, catch_up

MAX_DISPLAY_ROWS = 50

# Parsers for job parameters, keyed by the type of the parameter's default value.
PARAMETER_PARSERS = {str: str, int: int, date: date.fromisoformat}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the library's public functions whose first two parameters are ``spark`` and ``data_dir``."""
    modules = [
        importlib.import_module(module.name)
        for package in (jobs, quality, analytics, models, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _show(df: DataFrame) -> None:
    df.orderBy(*df.columns[:2]).show(MAX_DISPLAY_ROWS, truncate=40)


def _intake(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    inputs = Inputs(spark, args.tables)
    months = Months.only(*args.months) if args.months else ALL_MONTHS
    if args.lookups:
        print(
            "Lookups taken in:",
            ", ".join(intake.take_in_lookups(inputs, args.lookups)) or "none",
        )
    if args.old_histories and intake.take_in_old_histories(inputs, args.old_histories):
        print(
            "Old history files that need attention; all are listed in audit/old_files:"
        )
        _show(
            check_legacy_files(inputs, Outputs(spark, args.output)).filter(
                "file_status != 'present'"
            )
        )
    if args.extracts:
        intake.land_extracts(inputs, args.extracts, months)
        return intake.load_feed_tables(inputs, Outputs(spark, args.output), months)
    return None


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    reports = (
        {name: [catalog.REPORTS[name]] for name in args.reports}
        if args.reports
        else catalog.REPORTS_BY_ROUTE
    )
    inputs = Inputs(spark, args.tables)
    outputs = Outputs(spark, args.output)
    return outputs.save(
        run_month(inputs, outputs, args.run_date, reports, args.export, args.reload),
        "results",
        "run",
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    inputs = Inputs(spark, args.tables)
    outputs = Outputs(spark, args.output)
    return outputs.save(
        backfill(inputs, outputs, months_per_step=args.months_per_step),
        "results",
        "backfill",
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    catch_up(Inputs(spark, args.tables), Outputs(spark, args.output), args.names)


def _job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[args.name]
    parameters = inspect.signature(job).parameters
    kwargs = {"output_dir": args.output} if "output_dir" in parameters else {}
    if args.published:
        if "published_dir" not in parameters:
            raise SystemExit(f"{args.name} does not read published reports")
        kwargs["published_dir"] = args.output
    for name, _, raw_value in (setting.partition("=") for setting in args.set):
        parse = (
            PARAMETER_PARSERS.get(type(parameters[name].default))
            if name in parameters
            else None
        )
        if parse is None:
            raise SystemExit(f"{args.name} has no parameter {name} to set")
        kwargs[name] = parse(raw_value)
    return Outputs(spark, args.output).save(
        job(spark, args.tables, **kwargs), "results", args.name
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "monthbook", description="Monthly partner-marketing reports on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs that 'job' runs")

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--tables",
            required=True,
            metavar="DIR",
            help="the folder of the input tables",
        )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="DIR",
            help="the folder of histories and other output",
        )
        subparser.set_defaults(action=action)
        return subparser

    subparser = add_command(
        "intake", _intake, "build or update the input tables from text files"
    )
    subparser.add_argument(
        "--extracts",
        metavar="DIR",
        help="holds a folder of TSV extracts for each month",
    )
    subparser.add_argument(
        "--months",
        nargs="+",
        type=parse_folder,
        metavar="1-2023",
        help="only these monthly folders",
    )
    subparser.add_argument(
        "--lookups", metavar="DIR", help="holds the lookup CSV files"
    )
    subparser.add_argument(
        "--old-histories",
        metavar="DIR",
        help="holds the cumulative CSV files of earlier runs",
    )

    subparser = add_command(
        "run", _run, "publish the reports for the month before the run date"
    )
    subparser.add_argument(
        "--run-date", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    subparser.add_argument(
        "--reports",
        nargs="+",
        choices=catalog.REPORTS,
        metavar="NAME",
        help="of: %(choices)s",
    )
    subparser.add_argument(
        "--export", action="store_true", help="also publish each whole history as CSV"
    )
    subparser.add_argument(
        "--reload",
        nargs="+",
        type=parse_folder,
        default=[],
        metavar="1-2023",
        help="months to redo",
    )

    subparser = add_command(
        "backfill",
        _backfill,
        "load all delivered months of the file-fed reports; resumes after a stop",
    )
    subparser.add_argument("--months-per-step", type=int, default=12, metavar="N")

    subparser = add_command(
        "watch",
        _watch,
        "bring live tables up to date with the files added to the input tables",
    )
    subparser.add_argument(
        "names",
        nargs="+",
        choices=STREAMING_JOB_NAMES,
        metavar="NAME",
        help="of: %(choices)s",
    )

    subparser = add_command(
        "job", _job, "run one job and store its result in <output>/results/<name>"
    )
    subparser.add_argument(
        "name", choices=discover_jobs(), metavar="NAME", help="see 'list'"
    )
    subparser.add_argument(
        "--published",
        action="store_true",
        help="read the stored histories instead of the feeds",
    )
    subparser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    result = args.action(build_session(), args)
    if result is not None:
        _show(result)
        print(f"The whole result is stored below {args.output}/results.")
