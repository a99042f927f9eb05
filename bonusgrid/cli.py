"""The command line. Each command prints a JSON summary and exits with 1 if a part of it failed."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from bonusgrid import settings
from bonusgrid.functions.dates import days_between
from bonusgrid.operators.pricing import MarginPolicy
from bonusgrid.plans.business_day import BusinessDay
from bonusgrid.plans.calculation.configuration import Configuration, RunRequest
from bonusgrid.plans.calculation.engine import usable_snapshot_dates
from bonusgrid.plans.calculation.job import (
    ResultStore,
    RunOutcome,
    run_backfill,
    run_calculations,
)
from bonusgrid.plans.export.database_load import publish_to_database
from bonusgrid.plans.export.from_database import latest_results
from bonusgrid.plans.export.job import MAIL_SUBJECT, Export, mail_drafts, notices
from bonusgrid.plans.ingest.deliveries import IngestReport, ingest_landing
from bonusgrid.plans.ingest.folders import CsvFolder, ingest_folders
from bonusgrid.plans.ingest.snapshots import read_stored_market
from bonusgrid.schemas import TABLE_SCHEMAS
from bonusgrid.session import build_session
from bonusgrid.sources.database import Database
from bonusgrid.sources.store import save_table
from bonusgrid.sources.tables import read_market, read_results, read_table
from bonusgrid.sources.workspace import stage
from bonusgrid.streaming.ingest import StreamingIngest


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    summary = arguments.command(build_session(), arguments)
    print(json.dumps(summary, default=str))
    return 1 if summary.get("failed") else 0


def ingest(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    """Turn the archives in a landing folder into snapshots."""
    work_dir = arguments.work
    days = arguments.days and days_between(*arguments.days)
    folders = (arguments.landing, f"{work_dir}/snapshots", f"{work_dir}/quarantine")
    return _summarise_ingestion(ingest_landing(spark, *folders, days))


def ingest_csv(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    """Turn a folder of loose CSV files into the snapshot of one feed and day."""
    work_dir = arguments.work
    folder = CsvFolder(arguments.folder, arguments.feed, arguments.date)
    return _summarise_ingestion(
        ingest_folders(
            spark, [folder], f"{work_dir}/snapshots", f"{work_dir}/csv_quarantine"
        )
    )


def watch(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    """Ingest only the archives that have reached a landing folder since the last call."""
    report = StreamingIngest(spark, arguments.work).watch(
        arguments.landing, arguments.files_per_batch
    )
    return {"snapshots": report.snapshots, "quarantined": report.rejections()}


def calculate(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    """Calculate, store and bill one day's bonuses."""
    config = _load_configuration(spark, arguments)
    overrides = (arguments.campaign, arguments.use_feed, arguments.department)
    if arguments.calculations:
        config = config.as_requested(
            [RunRequest(calc_id, *overrides) for calc_id in set(arguments.calculations)]
        )
    elif overrides != (None, None, None):
        raise SystemExit(
            "name the --calculations that the campaign, feed or department is for"
        )
    market = _load_market(spark, arguments, [arguments.date])
    store = ResultStore(spark, arguments.work)
    outcomes = run_calculations(
        market, config, store, arguments.date, **_get_pricing_options(arguments)
    )
    return _summarise_outcomes(outcomes)


def backfill(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    """Calculate the unfinished runs of a range of days."""
    date_range = (arguments.first, arguments.last)
    market = _load_market(spark, arguments, days_between(*date_range))
    config = _load_configuration(spark, arguments).limited_to(arguments.calculations)
    store = ResultStore(spark, arguments.work)
    return _summarise_outcomes(
        run_backfill(
            market, config, store, *date_range, **_get_pricing_options(arguments)
        )
    )


def export(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    """Publish the campaigns' latest bonuses as ZIP archives or CSV folders."""
    if arguments.results == "database":
        if not arguments.database:
            raise SystemExit("results from the database need --database")
        results = latest_results(_get_database(spark, arguments), arguments.campaigns)
    else:
        history = arguments.history and read_results(spark, arguments.history)
        results = ResultStore(spark, arguments.work).results.read_over(history)
    read = _make_table_reader(spark, arguments)
    tariffs = read("tariffs_available")
    export_job = Export.prepare(
        results, tariffs, arguments.campaigns, arguments.sales_organisation
    )
    if arguments.format == "csv":
        export_job.write_sheets(arguments.output)
    else:
        members = export_job.write_bundles(arguments.output, arguments.sheet_prefix)
        if arguments.announce:
            notifications = notices(
                export_job.sheets, read("bonus_calculation_1"), read("app_users")
            )
            drafts = mail_drafts(
                notifications, members, arguments.announce, arguments.subject
            )
            save_table(drafts, f"{arguments.work}/outbox")
    return export_job.outcome()


def publish(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    """Copy one day's finished runs and the billing ledger to the database."""
    store = ResultStore(spark, arguments.work)
    return {
        "runs": publish_to_database(
            store, _get_database(spark, arguments), arguments.date
        )
    }


def day(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    """Run or resume a business day, from <work>/landing/<date> to <work>/exports."""
    stages = BusinessDay(
        spark,
        arguments.date,
        arguments.work,
        _load_configuration(spark, arguments),
        market_history=arguments.history and read_market(spark, arguments.history),
        results_history=arguments.history and read_results(spark, arguments.history),
        sales_organisation=arguments.sales_organisation,
        sheet_prefix=arguments.sheet_prefix,
        **_get_pricing_options(arguments),
    ).run()
    return {
        **stages,
        "failed": [name for name, entry in stages.items() if entry.get("failed")],
    }


def report(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    """Write the rows of a ready-made query to a new Parquet folder."""
    query = pkgutil.resolve_name(f"bonusgrid.{arguments.query}")
    date_kwargs = (
        {"day": arguments.date} if "day" in inspect.signature(query).parameters else {}
    )
    query(spark, arguments.tables, **date_kwargs).write.parquet(arguments.output)
    return {"output": arguments.output}


def _build_parser() -> argparse.ArgumentParser:
    today = datetime.now(ZoneInfo(settings.BUSINESS_TIME_ZONE)).date()
    options = {
        "query": {"help": "for example analytics.competition.town_top_rivals"},
        "--work": {
            "required": True,
            "help": "the folder of the stored tables and logs",
        },
        "--landing": {"required": True, "help": "the folder of the delivered archives"},
        "--days": {
            "type": date.fromisoformat,
            "nargs": 2,
            "help": "the first and last day folder",
        },
        "--folder": {"required": True, "help": "the folder of the CSV files"},
        "--feed": {"required": True},
        "--output": {"required": True, "help": "the folder to write to"},
        "--tables": {"required": True, "help": "a folder of Parquet tables"},
        "--database": {
            "required": True,
            "help": "a JSON file with the JDBC url and properties",
        },
        "--history": {"help": "a folder with older market_snapshots and bonus_results"},
        "--date": {"type": date.fromisoformat, "default": today},
        "--first": {"type": date.fromisoformat, "required": True},
        "--last": {"type": date.fromisoformat, "required": True},
        "--calculations": {
            "type": int,
            "nargs": "+",
            "help": "all of them unless given",
        },
        "--campaign": {"type": int, "help": "in place of the calculations' own"},
        "--use-feed": {"help": "in place of the calculations' own"},
        "--department": {"help": "in place of the calculations' own"},
        "--results": {
            "choices": ["work", "database"],
            "default": "work",
            "help": "their source",
        },
        "--campaigns": {"type": int, "nargs": "+", "help": "all of them unless given"},
        "--own-provider": {"default": settings.OWN_PROVIDER},
        "--policy": {
            "choices": list(MarginPolicy),
            "default": MarginPolicy.SPEND_MARGIN,
        },
        "--sales-organisation": {"default": settings.SALES_ORGANISATION},
        "--sheet-prefix": {"default": settings.SHEET_PREFIX},
        "--format": {"choices": ["zip", "csv"], "default": "zip"},
        "--announce": {
            "help": "draft mails under this name about the ZIPs, in <work>/outbox"
        },
        "--subject": {
            "default": MAIL_SUBJECT,
            "help": "of the mails, with %%s for the name",
        },
        "--files-per-batch": {"type": int, "default": 1000},
    }
    storage_flags = ("--work", "--history")
    pricing_flags = ("--own-provider", "--policy")
    sheet_flags = ("--sales-organisation", "--sheet-prefix")
    request_flags = ("--calculations", "--campaign", "--use-feed", "--department")
    mail_flags = ("--announce", "--subject")
    commands = {
        ingest: ("--landing", "--work", "--days"),
        ingest_csv: ("--folder", "--feed", "--date", "--work"),
        watch: ("--landing", "--work", "--files-per-batch"),
        calculate: (*storage_flags, "--date", *request_flags, *pricing_flags),
        backfill: (
            *storage_flags,
            "--first",
            "--last",
            "--calculations",
            *pricing_flags,
        ),
        export: (
            *storage_flags,
            "--results",
            "--output",
            "--campaigns",
            "--format",
            *mail_flags,
            *sheet_flags,
        ),
        publish: ("--work", "--database", "--date"),
        day: (*storage_flags, "--date", *pricing_flags, *sheet_flags),
        report: ("query", "--tables", "--output", "--date"),
    }
    parser = argparse.ArgumentParser(prog="bonusgrid", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for command, names in commands.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in names:
            subparser.add_argument(name, **options[name])
        if command in (calculate, backfill, export, day):
            config_group = subparser.add_mutually_exclusive_group(required=True)
            for name in ("--tables", "--database"):
                config_group.add_argument(name, help=options[name]["help"])
    return parser


def _make_table_reader(
    spark: SparkSession, arguments: argparse.Namespace
) -> Callable[[str], DataFrame]:
    if arguments.tables:
        return lambda name: read_table(spark, arguments.tables, name)
    database = _get_database(spark, arguments)
    # Stage each table so it is read only once, stays fixed during the run and has size statistics.
    return lambda name: stage(database.read(name, TABLE_SCHEMAS[name]))


def _load_configuration(
    spark: SparkSession, arguments: argparse.Namespace
) -> Configuration:
    return Configuration.load(_make_table_reader(spark, arguments))


def _get_database(spark: SparkSession, arguments: argparse.Namespace) -> Database:
    return Database(spark, **json.loads(Path(arguments.database).read_text()))


def _load_market(
    spark: SparkSession, arguments: argparse.Namespace, days: list[date]
) -> DataFrame:
    history = arguments.history and read_market(spark, arguments.history)
    return read_stored_market(
        spark, f"{arguments.work}/snapshots", usable_snapshot_dates(days), history
    )


def _get_pricing_options(arguments: argparse.Namespace) -> dict:
    return {
        "own_provider": arguments.own_provider,
        "policy": MarginPolicy(arguments.policy),
    }


def _summarise_ingestion(report: IngestReport) -> dict:
    return {"snapshots": report.snapshots, "failed": report.rejections()}


def _summarise_outcomes(outcomes: Sequence[RunOutcome]) -> dict:
    failed = [
        (run.day, run.calculation_id, run.failure) for run in outcomes if run.failure
    ]
    return {"finished": len(outcomes) - len(failed), "failed": sorted(failed)}
