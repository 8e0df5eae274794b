"""Command-line interface with one subcommand per job, for use by a scheduler. Exits with 0 only on full success."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, time

from pyspark.sql import SparkSession

from orderloom.catalog import QUERIES
from orderloom.functions.times import utc_now, utc_today
from orderloom.plans.backfill import backfill
from orderloom.plans.batch import TextTooLongError, run_batch, run_daily_batches
from orderloom.plans.live import publish_live_star
from orderloom.plans.platform import (
    FACT_ZONE,
    QUALITY_ZONE,
    STAR_ZONE,
    publish_stored_tables,
)
from orderloom.plans.publish import control_totals, publish_to_catalog
from orderloom.plans.refresh import fact_with_changes, refresh_fact
from orderloom.plans.staging import STAGING_ZONE, open_staged
from orderloom.quality.attrition import write_quarantine
from orderloom.quality.integrity import log_orphan_counts
from orderloom.session import build_session
from orderloom.sources.loader import REJECTED, Drop, load_drops
from orderloom.sources.raw import RAW_ZONE, open_raw
from orderloom.sources.upkeep import RETAINED_VERSIONS, unused_folders
from orderloom.sources.zone import Zone
from orderloom.streaming.jobs import STREAM_JOBS

log = logging.getLogger(__name__)

STREAM_ZONES_DIR = "streams"

Command = Callable[[SparkSession, argparse.Namespace], int]


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        registry = STREAM_JOBS if arguments.streams else QUERIES
        print(
            "\n".join(
                f"{name:30}{function.__doc__}" for name, function in registry.items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    return arguments.run(
        SparkSession.getActiveSession() or build_session(arguments.master), arguments
    )


def _run_load(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Validate CSV file drops and append them to the raw tables."""
    reports = load_drops(
        Zone(spark, f"{arguments.root}/{RAW_ZONE}"),
        [Drop(folder) for folder in arguments.drops],
    )
    return int(any(report.status == REJECTED for report in reports))


def _run_stage(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Audit the new raw rows and merge them into the staging tables."""
    raw = open_raw(spark, arguments.raw or arguments.root)
    zone = Zone(spark, f"{arguments.root}/{STAGING_ZONE}")
    if arguments.day_by_day:
        reports = run_daily_batches(raw, zone, arguments.enforce_widths)
        return int(bool(reports) and not reports[-1].is_committed)
    try:
        run_batch(raw, zone, arguments.date, arguments.enforce_widths)
    except TextTooLongError as error:
        log.error("%s", error)
        return 1
    return 0


def _run_backfill(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Rebuild the staging tables from all previously processed raw rows."""
    backfill(
        open_raw(spark, arguments.raw or arguments.root),
        Zone(spark, f"{arguments.root}/{STAGING_ZONE}"),
    )
    return 0


def _run_refresh(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Incrementally refresh the order-item fact table from new raw rows."""
    zone = Zone(spark, f"{arguments.root}/{FACT_ZONE}")
    refresh_fact(
        zone,
        open_raw(spark, arguments.raw or arguments.root),
        date.max,
        _resolve_as_of(arguments),
    )
    if arguments.changes:
        fact_with_changes(zone.snapshot()).filter(
            "change_type <> 'SAME'"
        ).write.parquet(arguments.changes)
    return 0


def _run_inspect(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Quarantine newly dropped rows and log orphan counts for every foreign key."""
    zone = Zone(spark, f"{arguments.root}/{QUALITY_ZONE}")
    write_quarantine(zone, open_raw(spark, arguments.raw or arguments.root))
    log_orphan_counts(zone, open_staged(spark, arguments.root))
    log.info(
        "%s",
        "; ".join(
            f"{name}: {table.rows} rows"
            for name, table in sorted(zone.snapshot().stored.items())
        ),
    )
    return 0


def _run_publish(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Publish the staging tables, both quality logs and the star schema to a catalog database."""
    staging_zone = Zone(spark, f"{arguments.root}/{STAGING_ZONE}")
    if arguments.live or staging_zone.latest_version():
        publish_stored_tables(spark, arguments.root, arguments.database)
    if arguments.live:
        table_names = publish_live_star(staging_zone, arguments.database)
    else:
        star_zone = Zone(spark, f"{arguments.root}/{STAR_ZONE}")
        staged = open_staged(spark, arguments.root)
        table_names = publish_to_catalog(
            star_zone, staged, arguments.database, _resolve_as_of(arguments)
        )
    control_totals(spark, table_names).show(truncate=False)
    return 0


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run a query and show its first rows, or write the full result to Parquet."""
    query = QUERIES[arguments.name]
    options = (
        {"as_of": arguments.as_of or utc_now()}
        if "as_of" in inspect.signature(query).parameters
        else {}
    )
    result = query(spark, arguments.root, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)
    return 0


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Resume a streaming job, either until all available data is processed or on a trigger interval."""
    job = STREAM_JOBS[arguments.job](spark, arguments.source)
    zone = Zone(spark, f"{arguments.root}/{STREAM_ZONES_DIR}/{arguments.job}")
    if arguments.every:
        job.start(zone, arguments.every).awaitTermination()
    else:
        job.drain(zone)
    return 0


def _run_unused(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """List a zone's data directories that are no longer referenced by its recent commits."""
    for folder in unused_folders(
        Zone(spark, f"{arguments.root}/{arguments.zone}"), arguments.keep
    ):
        print(folder)
    return 0


def _resolve_as_of(arguments: argparse.Namespace) -> datetime:
    return arguments.as_of or datetime.combine(utc_today(), time.min)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    list_parser = subparsers.add_parser("list", help="Name and describe all queries.")
    list_parser.add_argument(
        "--streams", action="store_true", help="the streaming jobs instead"
    )

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("root", help="the platform folder")
        subparser.set_defaults(run=handler)
        return subparser

    load_parser = add_command("load", _run_load)
    load_parser.add_argument(
        "drops", nargs="+", help="folders of CSV files, oldest first"
    )

    stage_parser = add_command("stage", _run_stage)
    stage_parser.add_argument(
        "--enforce-widths", action=argparse.BooleanOptionalAction, default=True
    )
    batch_group = stage_parser.add_mutually_exclusive_group()
    batch_group.add_argument(
        "--date", type=date.fromisoformat, help="take only rows loaded by this day"
    )
    batch_group.add_argument(
        "--day-by-day", action="store_true", help="run one batch per pending load date"
    )

    refresh_parser = add_command("refresh", _run_refresh)
    refresh_parser.add_argument(
        "--changes", help="a new folder for the inserted and changed rows as Parquet"
    )
    for command_parser in (
        stage_parser,
        refresh_parser,
        add_command("inspect", _run_inspect),
        add_command("backfill", _run_backfill),
    ):
        command_parser.add_argument(
            "--raw",
            help="read the raw tables from this folder instead of the platform folder",
        )

    publish_parser = add_command("publish", _run_publish)
    publish_parser.add_argument("database")
    publish_group = publish_parser.add_mutually_exclusive_group()
    publish_group.add_argument(
        "--live",
        action="store_true",
        help="views that follow every batch, instead of a written copy",
    )
    for parser_or_group in (publish_group, refresh_parser):
        parser_or_group.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            help="when orders are judged (default: today, 0:00)",
        )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="when lateness and ages are judged (default: now)",
    )
    query_parser.add_argument("--output", help="a new folder for the result as Parquet")

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "source", help="the folder in which the job's files appear"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    unused_parser = add_command("unused", _run_unused)
    unused_parser.add_argument("zone", help=f"such as {STAGING_ZONE} or {STAR_ZONE}")
    unused_parser.add_argument(
        "--keep",
        type=int,
        default=RETAINED_VERSIONS,
        help="how many commits must stay readable",
    )
    return parser
