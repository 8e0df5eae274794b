"""Validate a drop of CSV files against the schema contract and append it atomically to the raw tables."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from orderloom.functions.times import utc_now
from orderloom.sources.csv_files import CheckedFile, check_files, read_csv
from orderloom.sources.filesystem import FileSystem
from orderloom.sources.headers import EMPTY, MISSING, OK
from orderloom.sources.raw import ReadPosition
from orderloom.sources.schemas import RAW_TABLES, RawTable
from orderloom.sources.zone import Zone
from orderloom.tables import run_in_parallel, create_local_dataframe, union_all

log = logging.getLogger(__name__)

LOADED = "LOADED"
REJECTED = "REJECTED"
ALREADY_LOADED = "ALREADY_LOADED"


@dataclass(frozen=True)
class Drop:
    """A delivery folder in which each expected entry is a CSV file or a folder of CSV part files with headers.

    The folder name identifies the drop. Rows are timestamped with the load time unless ``arrived_at`` overrides
    it for their file name, for example when replaying historical deliveries.
    """

    folder: str
    arrived_at: Mapping[str, datetime] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.folder.rstrip("/").rsplit("/", 1)[-1]


@dataclass(frozen=True)
class LoadReport:
    """The result of loading a drop: the row counts written per table under ``load_id``, or the rejected files."""

    drop: str
    status: str
    load_id: int | None = None
    rows: Mapping[str, int] = field(default_factory=dict)
    refused: Sequence[CheckedFile] = ()

    def __str__(self) -> str:
        table_summaries = (
            f"{table}: {count} rows" for table, count in self.rows.items()
        )
        return "; ".join(
            [
                f"drop {self.drop} {self.status}",
                *table_summaries,
                *map(str, self.refused),
            ]
        )


def load_drop(zone: Zone, drop: Drop) -> LoadReport:
    """Append a drop to all raw tables in one transaction, if it is not already loaded and every file is valid.

    A drop that violates the contract is reported and writes no rows. Any other failure is raised after rollback.
    """
    return load_drops(zone, [drop])[0]


def load_drops(zone: Zone, drops: Sequence[Drop]) -> list[LoadReport]:
    """Load drops in order. Drops that are already loaded are skipped, so retries are idempotent."""
    create_raw_tables(zone)
    loaded_drops = set(zone.snapshot().progress["loads"])
    checked_files = check_drops(
        zone.spark, [drop for drop in drops if drop.name not in loaded_drops]
    )
    reports = []
    for drop in drops:
        if drop.name in loaded_drops:
            report = LoadReport(drop.name, ALREADY_LOADED)
        elif rejected_files := [
            file for file in checked_files[drop.folder] if file.status != OK
        ]:
            report = LoadReport(drop.name, REJECTED, refused=rejected_files)
        else:
            report = _append_drop(zone, drop, checked_files[drop.folder])
            loaded_drops.add(drop.name)
        log.log(logging.WARNING if report.refused else logging.INFO, "%s", report)
        reports.append(report)
    return reports


def create_raw_tables(zone: Zone) -> None:
    """Initialize a new zone with empty raw tables so it can be read before the first drop is loaded."""
    if not zone.latest_version():
        with zone.transaction() as transaction:
            transaction.progress["loads"] = {}
            for table in RAW_TABLES.values():
                transaction.create_if_missing(
                    table.name, table.schema.add("load_id", LongType())
                )


def read_valid_files(
    spark: SparkSession, drops: Sequence[Drop], table_name: str
) -> DataFrame:
    """Read one table's valid files without loading them, even if other files in their drops fail validation."""
    table, now = RAW_TABLES[table_name], utc_now()
    checked_files = check_drops(spark, drops, [table])
    valid_dfs = [
        read_csv(
            spark, checked_files[drop.folder], drop.arrived_at.get(table.file_name, now)
        )
        for drop in drops
        if all(file.status == OK for file in checked_files[drop.folder])
    ]
    return union_all([create_local_dataframe(spark, [], table.schema), *valid_dfs])


def check_drops(
    spark: SparkSession,
    drops: Sequence[Drop],
    tables: Collection[RawTable] = RAW_TABLES.values(),
) -> dict[str, list[CheckedFile]]:
    """Validate each expected file's presence, size and header, ignoring other files. Return results by drop folder."""
    results = {drop.folder: [] for drop in drops}
    drop_folders, found_files = [], []
    for folder, missing_files in results.items():
        fs = FileSystem(spark, folder)
        entries_by_name = {entry.name: entry for entry in fs.children(folder)}
        for table in tables:
            if (entry := entries_by_name.get(table.file_name)) is None:
                missing_files.append(
                    CheckedFile(table, f"{folder}/{table.file_name}", 0, MISSING)
                )
            elif parts := (fs.children(entry.path) if entry.is_folder else [entry]):
                found_files += [(table, part) for part in parts]
                drop_folders += [folder] * len(parts)
            else:
                missing_files.append(CheckedFile(table, entry.path, 0, EMPTY))
    for folder, file in zip(drop_folders, check_files(spark, found_files), strict=True):
        results[folder].append(file)
    return results


def _append_drop(zone: Zone, drop: Drop, files: Sequence[CheckedFile]) -> LoadReport:
    now = utc_now()
    with zone.transaction() as transaction:
        loads = transaction.progress["loads"]
        load_id = len(loads) + 1
        loads[drop.name] = {}

        def append_to_table(table: RawTable) -> int:
            loaded_at = drop.arrived_at.get(table.file_name, now)
            df = read_csv(
                zone.spark, [file for file in files if file.table == table], loaded_at
            )
            row_count = transaction.append(
                table.name, df.selectExpr("*", f"{load_id}L AS load_id")
            )
            loads[drop.name][table.name] = {
                "folder": transaction.stored[table.name].folders[-1],
                "rows": row_count,
                "end": ReadPosition(load_id, loaded_at).to_json(),
            }
            return row_count

        row_counts = run_in_parallel(zone.spark, append_to_table, RAW_TABLES.values())
    return LoadReport(
        drop.name, LOADED, load_id, dict(zip(RAW_TABLES, row_counts, strict=True))
    )
