"""Recovery simulations: fail a job mid-run, restart it, and report the state visible to readers in each phase.

Atomic commits rely on the file system's rename. Run these on new storage before using it for production data.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from orderloom.plans.batch import (
    create_staging_tables,
    pending_dates,
    run_batch,
    run_daily_batches,
)
from orderloom.plans.entities import ENTITIES
from orderloom.sources.bookmark import Bookmark
from orderloom.sources.headers import OK
from orderloom.sources.loader import Drop, check_drops, load_drops
from orderloom.sources.raw import RawTables
from orderloom.sources.zone import Snapshot, StoredTable, Zone
from orderloom.tables import create_local_dataframe, union_all

log = logging.getLogger(__name__)

TABLE_WRITES_BEFORE_OUTAGE = 4


class StorageOutage(OSError):
    """A storage failure injected by a recovery simulation."""


class FailingZone(Zone):
    """A zone that accepts writes to four tables, then fails on any further table or on commit."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._tables_in_order: list[str] = []

    def write_files(
        self, table: str, df: DataFrame, folder: str, layout: StoredTable
    ) -> None:
        if table not in self._tables_in_order:
            self._tables_in_order.append(table)
        if self._tables_in_order.index(table) >= TABLE_WRITES_BEFORE_OUTAGE:
            raise StorageOutage(f"cannot write {folder}")
        super().write_files(table, df, folder, layout)

    def write_commit(self, version: int, content: bytes) -> bool:
        raise StorageOutage(f"cannot commit version {version} of {self.root}")


class CrashAfterCommitZone(Zone):
    """A zone that fails after writing a commit but before acknowledging it, the worst case for a streaming job."""

    def write_commit(self, version: int, content: bytes) -> bool:
        super().write_commit(version, content)
        raise StorageOutage(
            f"no answer after committing version {version} of {self.root}"
        )


def simulate_loader_recovery(
    spark: SparkSession, drops: Sequence[Drop], root: str
) -> DataFrame:
    """Fail the last valid drop (phase FAILED), retry all drops (RESUMED), and count raw table rows per phase."""
    checks = check_drops(spark, drops)
    valid_indices = [
        i
        for i, drop in enumerate(drops)
        if all(file.status == OK for file in checks[drop.folder])
    ]
    last_valid_index = max(valid_indices, default=0)

    load_drops(Zone(spark, root), drops[:last_valid_index])
    with _suppress_storage_outage():
        load_drops(FailingZone(spark, root), drops[last_valid_index:])
    snapshots = {"FAILED": Zone(spark, root).snapshot()}
    load_drops(Zone(spark, root), drops)
    snapshots["RESUMED"] = Zone(spark, root).snapshot()

    tagged_dfs = [
        df.selectExpr(f"'{phase}' AS phase", f"'{table}' AS table_name", "loaded_at")
        for phase, snapshot in snapshots.items()
        for table, df in snapshot.items()
    ]
    return (
        union_all(
            [
                _phase_table_grid(spark, snapshots).selectExpr(
                    "*", "NULL AS loaded_at"
                ),
                *tagged_dfs,
            ]
        )
        .groupBy("phase", "table_name")
        .agg(
            count("loaded_at").alias("row_count"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def simulate_staging_recovery(
    spark: SparkSession, raw: RawTables, root: str
) -> DataFrame:
    """Fail the last daily batch (phase STOPPED), resume it (RESUMED) and rerun with no new data (IDLE).

    Returns the number of visible rows and pending raw rows per phase and table.
    """
    zone = Zone(spark, root)
    create_staging_tables(zone)
    days = pending_dates(raw, zone.snapshot())
    for day in days[:-1]:
        run_batch(raw, zone, day, enforce_widths=False)
    if days:
        with _suppress_storage_outage():
            run_batch(raw, FailingZone(spark, root), days[-1], enforce_widths=False)
    snapshots = {"STOPPED": Zone(spark, root).snapshot()}
    run_daily_batches(raw, Zone(spark, root), enforce_widths=False)
    snapshots["RESUMED"] = Zone(spark, root).snapshot()
    run_batch(raw, Zone(spark, root), max(days, default=None), enforce_widths=False)
    snapshots["IDLE"] = Zone(spark, root).snapshot()

    def tag_rows(df: DataFrame, phase: str, table: str, is_pending: bool) -> DataFrame:
        return df.selectExpr(
            f"'{phase}' AS phase",
            f"'{table}' AS table_name",
            f"{is_pending} AS is_pending",
        )

    tagged_dfs = [
        _phase_table_grid(spark, snapshots).selectExpr("*", "NULL AS is_pending")
    ]
    for phase, snapshot in snapshots.items():
        pending = Bookmark(raw, snapshot).pending_rows()
        tagged_dfs += [
            tag_rows(df, phase, table, False) for table, df in snapshot.items()
        ]
        tagged_dfs += [
            tag_rows(pending[entity.raw_table], phase, entity.table, True)
            for entity in ENTITIES
        ]
    return (
        union_all(tagged_dfs)
        .groupBy("phase", "table_name")
        .agg(
            expr("count_if(NOT is_pending) AS row_count"),
            count_if("is_pending").alias("pending_rows"),
        )
    )


@contextmanager
def _suppress_storage_outage() -> Iterator[None]:
    try:
        yield
    except StorageOutage as outage:
        log.warning("the job broke off: %s", outage)


def _phase_table_grid(spark: SparkSession, snapshots: dict[str, Snapshot]) -> DataFrame:
    """Return one row per phase and table, so that empty tables are reported too."""
    rows = [
        (phase, table) for phase, snapshot in snapshots.items() for table in snapshot
    ]
    return create_local_dataframe(spark, rows, "phase string, table_name string")
