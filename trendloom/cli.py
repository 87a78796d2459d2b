"""Command-line interface for scheduled and manual jobs."""

import argparse
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from trendloom.period import HOUR, Cadence, as_utc, date_range
from trendloom.plans.audits.freshness import ERROR_HOURS, WARN_HOURS, source_freshness
from trendloom.plans.maintenance.landing import LandedLogs, purge_excluded_users
from trendloom.plans.maintenance.retention import RETENTION_DAYS, archive_expired_logs
from trendloom.plans.nightly.job import run_trend_job
from trendloom.plans.nightly.recovery import NightlyRunner
from trendloom.plans.snapshots.daily import daily_snapshots
from trendloom.session import build_session
from trendloom.settings import TrendSettings
from trendloom.sources.trend_tables import publish_view


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build, validate and write one trend table, then post and print its digest."""
    result = run_trend_job(
        spark, args.sources, args.warehouse, args.as_of, args.settings
    )
    if args.database:
        publish_view(spark, args.warehouse, args.settings, args.database)
    print(result.digest.first().message)
    return 0


def backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Backfill the history table for a date range, without posting digests."""
    snapshots = daily_snapshots(
        spark,
        args.sources,
        args.warehouse,
        args.first_date,
        args.last_date,
        args.settings,
    )
    print(f"stored {snapshots.count()} rows")
    return 0


def catch_up(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write and post incomplete nightly runs in a date range; make the latest the current table."""
    runner = NightlyRunner(
        spark, args.sources, args.warehouse, args.settings, args.database
    )
    outbox = runner.catch_up(date_range(args.first_date, args.last_date))
    print(f"the outbox holds {outbox.count()} digests")
    return 0


def freshness(spark: SparkSession, args: argparse.Namespace) -> int:
    """Print the freshness status of each log, and fail if any has an error status."""
    single_run = Cadence(args.as_of, args.as_of, HOUR)
    logs = source_freshness(
        spark, args.sources, single_run, args.warn_hours, args.error_hours
    ).collect()
    for log in logs:
        age = (
            "no dated rows"
            if log.age_hours is None
            else f"{log.age_hours:.1f} hours old"
        )
        print(f"{log.source}: {log.status} ({age})")
    return int(any(log.status == "error" for log in logs))


def purge(spark: SparkSession, args: argparse.Namespace) -> int:
    """Purge excluded users from the landed logs, and print the superseded folders to expire."""
    purge_excluded_users(spark, args.sources, args.warehouse)
    return _print_folders_to_expire(spark, args.warehouse)


def archive(spark: SparkSession, args: argparse.Namespace) -> int:
    """Roll up and drop landed logs past retention, and print the superseded folders to expire."""
    archive_expired_logs(
        spark, args.sources, args.warehouse, args.as_of, args.keep_days
    )
    return _print_folders_to_expire(spark, args.warehouse)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per function above."""
    now = datetime.now(UTC)
    parser = argparse.ArgumentParser(prog="trendloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    parsers = {}
    for command in (run, backfill, catch_up, freshness, purge, archive):
        name = command.__name__.replace("_", "-")
        parsers[command] = subparsers.add_parser(name, help=command.__doc__)
        parsers[command].set_defaults(command=command)
        parsers[command].add_argument(
            "--sources", required=True, help="folder or catalog:<name>"
        )

    for command in (run, backfill, catch_up):
        parsers[command].add_argument(
            "--warehouse", required=True, help="folder for the output"
        )
        _add_trend_settings(parsers[command])
    for command in (run, freshness, archive):
        parsers[command].add_argument(
            "--as-of", type=_instant, default=now, help="default: now"
        )
    for command in (backfill, catch_up):
        parsers[command].add_argument(
            "--first-date", type=date.fromisoformat, required=True
        )
        parsers[command].add_argument(
            "--last-date", type=date.fromisoformat, default=now.date()
        )
    for command in (run, catch_up):
        parsers[command].add_argument(
            "--database", help="also serve the table as a view there"
        )
    for command in (purge, archive):
        parsers[command].add_argument(
            "--warehouse", required=True, help="holds the landed logs"
        )
    parsers[archive].add_argument("--keep-days", type=int, default=RETENTION_DAYS)
    parsers[freshness].add_argument("--warn-hours", type=float, default=WARN_HOURS)
    parsers[freshness].add_argument("--error-hours", type=float, default=ERROR_HOURS)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. Settings are validated before Spark starts."""
    parser = build_parser()
    args = parser.parse_args(argv)
    settings_kwargs = {
        f.name: getattr(args, f.name) for f in fields(TrendSettings) if f.name in args
    }
    try:
        args.settings = TrendSettings(**settings_kwargs)
    except ValueError as error:
        parser.error(str(error))
    return args.command(build_session(), args)


def _print_folders_to_expire(spark: SparkSession, warehouse: str) -> int:
    for table in LandedLogs.at(spark, warehouse):
        for folder in table.superseded_folders():
            print(folder)
    return 0


def _add_trend_settings(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("trend settings")
    for field in fields(TrendSettings):
        flag = f"--{field.name.replace('_', '-')}"
        if field.name == "stop_words":
            group.add_argument(
                flag, nargs="*", default=field.default, help="replaces the list"
            )
        else:
            help_text = f"default: {field.default}"
            group.add_argument(
                flag, type=field.type, default=field.default, help=help_text
            )


def _instant(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))
