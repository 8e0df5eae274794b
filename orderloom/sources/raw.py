"""Append-only raw tables, with incremental reads from a consumer's last position."""

from abc import abstractmethod
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from orderloom.functions.times import day_of
from orderloom.sources.schemas import RAW_TABLES, TRANSLATIONS
from orderloom.sources.scratch import scratch_folder
from orderloom.sources.zone import Snapshot, Zone
from orderloom.tables import LazyTables, Tables, union_all

RAW_ZONE = "raw"

# Copying a table costs about as much as scanning it this many times.
MAX_RESCANS = 8

_WRITTEN_AT = "unix_millis(_metadata.file_modification_time)"


@dataclass(frozen=True)
class ReadPosition:
    """A consumer's high-water mark. Rows at or below both ``load_id`` and ``loaded_at`` have been consumed.

    The load ID prevents a late-arriving drop from being skipped when its timestamps predate rows already consumed.
    """

    load_id: int = 0
    loaded_at: datetime = datetime.min

    @classmethod
    def from_json(cls, serialized: list | None) -> "ReadPosition":
        return (
            cls(serialized[0], datetime.fromisoformat(serialized[1]))
            if serialized
            else cls()
        )

    def to_json(self) -> list:
        return [self.load_id, self.loaded_at.isoformat()]

    @property
    def day(self) -> date:
        return self.loaded_at.date()

    def extended_to(self, other: "ReadPosition") -> "ReadPosition":
        return ReadPosition(
            max(self.load_id, other.load_id), max(self.loaded_at, other.loaded_at)
        )

    def has_seen(self, other: "ReadPosition") -> bool:
        return self.extended_to(other) == self


class RawTables(LazyTables):
    """Raw tables keyed by name. Each has its source columns plus ``loaded_at`` and ``source_file``.

    A table's files are listed once, on first access. Reopen the tables to pick up later loads.
    """

    @abstractmethod
    def load_ends(self, tables: Collection[str]) -> dict[str, list[ReadPosition]]:
        """Return the end position of each load, by table. A load never spans multiple days."""

    @abstractmethod
    def loaded_between(self, table: str, start_date: date, end_date: date) -> DataFrame:
        """Return the rows loaded between ``start_date`` and ``end_date``, inclusive."""

    @abstractmethod
    def unread(self, table: str, position: ReadPosition, end_date: date) -> DataFrame:
        """Return the rows after ``position`` that were loaded on or before ``end_date``."""

    @abstractmethod
    def seen(self, table: str, position: ReadPosition) -> DataFrame:
        """Return the rows up to and including ``position``."""

    def load_dates(self, tables: Collection[str] = RAW_TABLES) -> list[date]:
        """Return the sorted dates on which any of the tables received rows."""
        return sorted(
            {end.day for ends in self.load_ends(tables).values() for end in ends}
        )

    def batch(self, start_date: date, end_date: date) -> Tables:
        """Return each table's rows loaded in the date range. Translations are returned in full as of ``end_date``."""
        start_dates = dict.fromkeys(self, start_date) | {TRANSLATIONS: date.min}
        return LazyTables(
            self, lambda table: self.loaded_between(table, start_dates[table], end_date)
        )


class LoadedRawTables(RawTables):
    """Raw tables written by the loader. Each load has its own folder, so only requested loads need a file listing."""

    def __init__(self, snapshot: Snapshot):
        super().__init__(RAW_TABLES, snapshot.__getitem__)
        self._snapshot = snapshot
        self._folders: dict[str, dict[ReadPosition, str]] = {
            table: {} for table in RAW_TABLES
        }
        for load in snapshot.progress["loads"].values():
            for table, metadata in load.items():
                if metadata["rows"]:
                    self._folders[table][ReadPosition.from_json(metadata["end"])] = (
                        metadata["folder"]
                    )

    def load_ends(self, tables: Collection[str]) -> dict[str, list[ReadPosition]]:
        return {table: list(self._folders[table]) for table in tables}

    def loaded_between(self, table: str, start_date: date, end_date: date) -> DataFrame:
        return self._read_loads(
            table, lambda load_end: start_date <= load_end.day <= end_date
        )

    def unread(self, table: str, position: ReadPosition, end_date: date) -> DataFrame:
        return self._read_loads(
            table,
            lambda load_end: not position.has_seen(load_end)
            and load_end.day <= end_date,
        )

    def seen(self, table: str, position: ReadPosition) -> DataFrame:
        return self._read_loads(table, position.has_seen)

    def _read_loads(
        self, table: str, predicate: Callable[[ReadPosition], bool]
    ) -> DataFrame:
        folders = [
            folder
            for load_end, folder in self._folders[table].items()
            if predicate(load_end)
        ]
        return self._snapshot.read_folders(table, folders)


class ParquetRawTables(RawTables):
    """Externally managed raw tables, stored as ``<folder>/<table>.parquet`` and appended in ``loaded_at`` order.

    Spark cannot push TIMESTAMP_NTZ filters down to Parquet, but it can prune files by modification time. A single
    scan of the timestamps therefore records the range of file modification times for each load date. Files that span
    many dates would still be scanned once per date, so after :data:`MAX_RESCANS` scans a date-partitioned copy is used.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            RAW_TABLES,
            lambda t: spark.read.schema(RAW_TABLES[t].schema).parquet(
                f"{folder}/{t}.parquet"
            ),
        )
        self._days: dict[str, list[Row]] = {}
        self._scans = Counter()
        self._copies = LazyTables(RAW_TABLES, self._copy_by_date)

    def load_ends(self, tables: Collection[str]) -> dict[str, list[ReadPosition]]:
        self._find_days(tables)
        # These tables have no load IDs, so the timestamp alone determines the position.
        return {
            table: [ReadPosition(1, stats.loaded_at) for stats in self._days[table]]
            for table in tables
        }

    def loaded_between(self, table: str, start_date: date, end_date: date) -> DataFrame:
        between_clause = f"BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
        df = self[table].filter(f"date(loaded_at) {between_clause}")
        if start_date == date.min:
            return df

        self._find_days([table])
        daily_stats = [
            stats
            for stats in self._days[table]
            if start_date <= stats.loaded_at.date() <= end_date
        ]
        if not daily_stats:
            return df.filter(lit(False))
        min_mtime = min(stats.oldest for stats in daily_stats)
        max_mtime = max(stats.newest for stats in daily_stats)
        self._scans[table, min_mtime, max_mtime] += 1
        if self._scans[table, min_mtime, max_mtime] > MAX_RESCANS:
            return (
                self._copies[table]
                .filter(f"load_date {between_clause}")
                .drop("load_date")
            )
        return df.filter(
            f"{_WRITTEN_AT} >= {min_mtime} AND {_WRITTEN_AT} <= {max_mtime}"
        )

    def unread(self, table: str, position: ReadPosition, end_date: date) -> DataFrame:
        if position == ReadPosition():
            return self.loaded_between(table, date.min, end_date)
        unread_dates = [
            end.day
            for end in self.load_ends([table])[table]
            if not position.has_seen(end)
        ]
        df = self.loaded_between(table, min(unread_dates, default=date.max), end_date)
        return df.filter(f"loaded_at > TIMESTAMP_NTZ '{position.loaded_at}'")

    def seen(self, table: str, position: ReadPosition) -> DataFrame:
        return self[table].filter(
            f"{position.load_id > 0} AND loaded_at <= TIMESTAMP_NTZ '{position.loaded_at}'"
        )

    def _find_days(self, tables: Collection[str]) -> None:
        if not (uncached := [table for table in tables if table not in self._days]):
            return
        daily_stats = (
            union_all(
                self[t].selectExpr(
                    f"'{t}' AS name", "loaded_at", f"{_WRITTEN_AT} AS file"
                )
                for t in uncached
            )
            .groupBy("name", day_of("loaded_at").alias("day"))
            .agg(
                F.max("loaded_at").alias("loaded_at"),
                F.min("file").alias("oldest"),
                F.max("file").alias("newest"),
            )
            .collect()
        )
        for table in uncached:
            self._days[table] = [stats for stats in daily_stats if stats.name == table]

    def _copy_by_date(self, table: str) -> DataFrame:
        df = self[table].withColumn("load_date", day_of("loaded_at"))
        folder = scratch_folder(df.sparkSession, table).path
        df.write.partitionBy("load_date").parquet(folder)
        return df.sparkSession.read.schema(df.schema).parquet(folder)


def open_raw(spark: SparkSession, data_dir: str) -> RawTables:
    """Open the raw tables in a platform data folder, or in a plain folder of ``<table>.parquet`` datasets."""
    snapshot = Zone(spark, f"{data_dir}/{RAW_ZONE}").snapshot()
    return (
        LoadedRawTables(snapshot)
        if snapshot.version
        else ParquetRawTables(spark, data_dir)
    )
