"""The staging job: consume new raw rows, audit them and merge them into all eight tables in one transaction."""

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql.types import StructType

from orderloom.plans.audit import AUDIT_LOG, AUDIT_LOG_SCHEMA, append_audit_rows
from orderloom.plans.entities import ENTITIES, Entity
from orderloom.plans.intake import StagedBatch, StagedBatchCounts
from orderloom.plans.merge import BatchStamp, merge_reduced
from orderloom.sources.bookmark import Bookmark
from orderloom.sources.raw import RawTables
from orderloom.sources.zone import MergeCounts, Snapshot, Zone
from orderloom.tables import run_in_parallel

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableReport:
    """Batch metrics for a single staging table."""

    intake: StagedBatchCounts
    merged: MergeCounts
    rows_after: int


@dataclass(frozen=True)
class BatchReport:
    """Batch metrics by staging table. For a rolled-back batch, they describe the attempted changes."""

    batch_date: date
    tables: Mapping[str, TableReport]
    is_committed: bool = True

    @property
    def rows_read(self) -> int:
        return sum(table.intake.rows_read for table in self.tables.values())

    @property
    def overlong_rows(self) -> int:
        return sum(table.intake.overlong_rows for table in self.tables.values())

    def __str__(self) -> str:
        details = (
            f"{name}: {table.intake.rows_read} read, {table.merged.inserted} inserted, {table.merged.updated} updated"
            for name, table in self.tables.items()
        )
        return "; ".join([f"batch of {self.batch_date}", *details])


class TextTooLongError(ValueError):
    """A batch was rolled back because a string exceeds its column width. ``report`` describes the attempted changes."""

    def __init__(self, report: BatchReport):
        violations = (
            f"{name}.{column} ({row_count} rows)"
            for name, table in report.tables.items()
            for column, row_count in table.intake.overlong_columns.items()
        )
        super().__init__(
            f"batch of {report.batch_date} rolled back: text too long for {', '.join(violations)}"
        )
        self.report = report


def run_batch(
    raw: RawTables,
    zone: Zone,
    batch_date: date | None = None,
    enforce_widths: bool = True,
) -> BatchReport:
    """Stage all unconsumed raw rows loaded on or before ``batch_date`` (default: today) as one batch.

    This is the scheduler entry point. The merges, the twelve audit rows and the bookmarks are committed atomically.
    Any error rolls back the transaction and propagates, and the next run retries the same rows.
    A run with no new data still writes its audit rows.
    """
    stamp = BatchStamp(batch_date) if batch_date else BatchStamp()
    create_staging_tables(zone)
    with zone.transaction() as transaction:
        if stamp.batch_date < last_batch_date(transaction):
            raise ValueError(
                f"a batch of {stamp.batch_date} cannot follow that of {last_batch_date(transaction)}"
            )
        bookmark = Bookmark(raw, transaction)
        loads = bookmark.pending_loads(stamp.batch_date)
        batch = bookmark.pending_rows(stamp.batch_date)

        def stage_entity(entity: Entity) -> TableReport:
            if not loads[entity.raw_table]:
                return TableReport(
                    StagedBatchCounts(),
                    MergeCounts(),
                    transaction.stored[entity.table].rows,
                )
            staged_batch = StagedBatch(entity, batch)
            merge_counts = merge_reduced(transaction, entity, staged_batch.rows, stamp)
            return TableReport(
                staged_batch.counts(),
                merge_counts,
                transaction.stored[entity.table].rows,
            )

        results = run_in_parallel(zone.spark, stage_entity, ENTITIES)
        report = BatchReport(
            stamp.batch_date,
            {e.table: result for e, result in zip(ENTITIES, results, strict=True)},
        )
        if enforce_widths and report.overlong_rows:
            raise TextTooLongError(replace(report, is_committed=False))
        inbound_metrics = {
            metric: count
            for result in results
            for metric, count in result.intake.metrics.items()
        }
        append_audit_rows(transaction, inbound_metrics, stamp)
        bookmark.advance(stamp.batch_date)
        transaction.progress["last_batch_date"] = stamp.batch_date.isoformat()
    log.info("committed %s", report)
    return report


def run_daily_batches(
    raw: RawTables, zone: Zone, enforce_widths: bool = True
) -> list[BatchReport]:
    """Catch up on a backlog with one batch per load date, as if the job had run on each of those days.

    A batch that violates a column width is rolled back, logged and reported as not committed. Its rows are retried
    with the next day's batch, so the backlog clears once a correction arrives.
    """
    return list(iter_daily_batches(raw, zone, enforce_widths))


def iter_daily_batches(
    raw: RawTables, zone: Zone, enforce_widths: bool = True
) -> Iterator[BatchReport]:
    """Generator version of :func:`run_daily_batches`, for callers that inspect the zone between batches."""
    create_staging_tables(zone)
    for batch_date in pending_dates(raw, zone.snapshot()):
        try:
            report = run_batch(raw, zone, batch_date, enforce_widths)
        except TextTooLongError as error:
            log.warning("%s", error)
            report = error.report
        yield report


def create_staging_tables(zone: Zone) -> None:
    """Initialize a new zone with empty staging tables and an audit log, so it can be read before the first batch."""
    if not zone.latest_version():
        with zone.transaction() as transaction:
            transaction.progress["last_batch_date"] = date.min.isoformat()
            transaction.create_if_missing(
                AUDIT_LOG, StructType.fromDDL(AUDIT_LOG_SCHEMA)
            )
            for entity in ENTITIES:
                transaction.create_if_missing(entity.table, entity.schema())


def pending_dates(raw: RawTables, staging: Snapshot) -> list[date]:
    """Return the unprocessed load dates. Late-arriving loads dated before the last batch are assigned to its date."""
    loads = Bookmark(raw, staging).pending_loads()
    return sorted(
        {
            max(end.day, last_batch_date(staging))
            for end_positions in loads.values()
            for end in end_positions
        }
    )


def last_batch_date(staging: Snapshot) -> date:
    """Return the date of the latest committed batch, or ``date.min`` if there is none."""
    return date.fromisoformat(staging.progress["last_batch_date"])
