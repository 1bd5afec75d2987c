"""Command-line interface for loading, querying and publishing a persistent warehouse."""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnhouse.functions.dates import key_of_day
from churnhouse.plans.inputs import read_core_or_fallback
from churnhouse.reports import lifecycle, movements
from churnhouse.session import build_session
from churnhouse.sources.database import Database
from churnhouse.sources.extracts import read_sources
from churnhouse.warehouse import deliveries, monthly
from churnhouse.warehouse.kpi_view import query_kpi_view
from churnhouse.warehouse.publishing import publish_star
from churnhouse.warehouse.snapshot_store import read_snapshots, refresh_snapshots
from churnhouse.warehouse.store import Warehouse

_JOB_MODULES = (
    "loading",
    "intake",
    "dimensions",
    "quality",
    "reports",
    "customers",
    "predictions",
)
_MAX_DISPLAY_ROWS = 240
_FORMATS = {"xlsx": deliveries.WORKBOOKS, "csv": deliveries.CSV_FILES}
_REPORTS = {
    "retention": movements.retention,
    "revenue_bridge": movements.revenue_bridge,
    "cohort_retention": lifecycle.cohort_retention,
    "subscription_spells": lifecycle.subscription_spells,
    "winback_rates": lifecycle.winback_rates,
    "value_deciles": lifecycle.value_deciles,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("churnhouse").setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or build_session(), options)


def get_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in jobs in `churnhouse.plans`, keyed by name."""
    modules = [
        importlib.import_module(f"churnhouse.plans.{name}") for name in _JOB_MODULES
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if getattr(job, "__module__", None) == module.__name__
        and not name.startswith("_")
    }


def _etl(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the warehouse and stage a folder of deliveries. Fails if none of them can be staged."""
    file_format = _FORMATS[options.format]
    files = file_format.read(spark, options.workbooks, options.as_of)
    warehouse = _get_warehouse(spark, options)
    try:
        deliveries.stage_workbooks(
            warehouse, files, file_format, append=options.append, require_any=True
        )
    except deliveries.NothingStagedError as error:
        raise SystemExit(str(error)) from error


def _promote(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the dimensions from a folder of deliveries and promote their staged rows into facts."""
    file_format = _FORMATS[options.format]
    append_date = options.as_of if options.append else None
    if append_date and any(_get_match_options(options).values()):
        raise SystemExit(
            "--append cannot be combined with --ignore-case or --dated-keys."
        )
    files = file_format.read(spark, options.workbooks, options.as_of)
    deliveries.promote_workbooks(
        _get_warehouse(spark, options),
        files,
        append_date,
        file_format,
        **_get_match_options(options),
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stage and promote the monthly extracts of a data folder."""
    raw_df = read_core_or_fallback(spark, options.data)
    sources = replace(read_sources(spark, options.data), core=raw_df)
    monthly.load(
        _get_warehouse(spark, options),
        raw_df,
        sources,
        options.dates,
        **_get_match_options(options),
    )


def _kpis(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the warehouse's monthly KPIs."""
    query_kpi_view(_get_warehouse(spark, options)).show(_MAX_DISPLAY_ROWS)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring the warehouse's monthly snapshots up to date and run a customer report on them."""
    warehouse = _get_warehouse(spark, options)
    refresh_snapshots(warehouse)
    _write_or_show(_REPORTS[options.name](read_snapshots(warehouse)), options)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the star, with its keys and KPI view, to a relational database."""
    date_keys = options.dates and map(key_of_day, options.dates)
    publish_star(_get_warehouse(spark, options), Database(options.url), date_keys)


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made job over a data folder."""
    _write_or_show(get_jobs()[options.name](spark, options.data), options)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(_MAX_DISPLAY_ROWS)


def _get_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database)


def _get_match_options(options: argparse.Namespace) -> dict[str, bool]:
    return {"ignore_case": options.ignore_case, "as_of": options.dated_keys}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="churnhouse", description="A subscriber churn warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    etl = add_command("etl", _etl)
    promote = add_command("promote", _promote)
    load = add_command("load", _load)
    kpis = add_command("kpis", _kpis)
    publish = add_command("publish", _publish)
    job = add_command("job", _job)
    report = add_command("report", _report)
    report.add_argument(
        "name", choices=_REPORTS, metavar="name", help="one of: %(choices)s"
    )
    for subparser in (etl, promote, load, kpis, report, publish):
        subparser.add_argument(
            "--warehouse", required=True, help="the warehouse's folder"
        )
        subparser.add_argument(
            "--database", help="the warehouse's name in the Spark catalog"
        )
    for subparser in (etl, promote):
        subparser.add_argument(
            "workbooks", help="a folder of files, or of one such folder per delivery"
        )
        subparser.add_argument(
            "--format",
            choices=_FORMATS,
            default="xlsx",
            help="the kind of files (default: xlsx)",
        )
        subparser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=date.today(),
            help="load date (default: today)",
        )
        subparser.add_argument(
            "--append",
            action="store_true",
            help="add all rows again, whatever is already loaded",
        )
    job.add_argument(
        "name", choices=sorted(get_jobs()), metavar="name", help="one of: %(choices)s"
    )
    for subparser in (load, job):
        subparser.add_argument("data", help="a folder of Parquet input tables")
    for subparser in (promote, load):
        subparser.add_argument(
            "--ignore-case",
            action="store_true",
            help="match keys whatever their case and accents",
        )
        subparser.add_argument(
            "--dated-keys",
            action="store_true",
            help="link the place and services valid on each date",
        )
    for subparser in (load, publish):
        subparser.add_argument(
            "--dates",
            nargs="+",
            type=date.fromisoformat,
            help="the load dates (default: all)",
        )
    publish.add_argument("url", help="the database's JDBC URL")
    for subparser in (report, job):
        subparser.add_argument(
            "--output",
            help="a new folder for the result (default: show its first rows)",
        )
    return parser
