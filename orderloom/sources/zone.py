"""A zone is a directory of Parquet tables that are updated together in atomic transactions.

Data files are immutable. A transaction writes new folders and then publishes one small versioned commit file, which
lists the folders of every table and the job's progress. Readers use the latest commit, so uncommitted output from a
failed or killed job is never visible, and progress can never get ahead of the data. A zone supports a single writer.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from orderloom.operators.joins import filter_by_bucketed_keys
from orderloom.operators.upsert import UPDATED, UpdateRule, updated_rows, upsert
from orderloom.sources.buckets import bucket_count, read_bucketed, write_bucketed
from orderloom.sources.filesystem import FileSystem, OwnFolder, escape_glob
from orderloom.sources.names import repoint_views
from orderloom.tables import create_local_dataframe, union_all

# Below this row count, a merge rewrites the whole table, which takes fewer jobs. Larger tables are bucketed by key.
LARGE_TABLE_ROWS = 100_000
# A large table is compacted once its update files, folder count or bucket size would start to slow down reads.
MAX_UPDATED_SHARE = 0.2
MAX_FOLDERS = 100
MAX_BUCKET_GROWTH = 4
# Tiered compaction of frequently appended tables combines this many folders into one at each level.
COMBINED_FOLDERS = 8


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the zone first."""


@dataclass(frozen=True)
class StoredTable:
    """Table metadata in a commit: its ``columns`` and their types, its ``folders``, and the count of visible ``rows``.

    Rows in ``update_folders`` supersede all other rows with the same ``keys``. If ``buckets`` is nonzero, all files
    are bucketed by those keys.
    """

    columns: Mapping[str, str]
    folders: Sequence[str] = ()
    rows: int = 0
    keys: Sequence[str] = ()
    update_folders: Sequence[str] = ()
    updated_rows: int = 0
    buckets: int = 0
    extensions: int = 0

    @property
    def takes_changes(self) -> bool:
        """Whether a merge can write its changes incrementally instead of rewriting the table."""
        is_compact = (
            self.updated_rows <= MAX_UPDATED_SHARE * self.rows
            and len(self.folders) < MAX_FOLDERS
        )
        return (
            is_compact and bucket_count(self.rows) <= MAX_BUCKET_GROWTH * self.buckets
        )

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


@dataclass(frozen=True)
class MergeCounts:
    """Counts of inserted and updated keys. A matched key counts as updated even if no value changed."""

    inserted: int = 0
    updated: int = 0


class Zone:
    """The tables under ``root``, which can be on any file system that supports atomic file renames."""

    def __init__(
        self, spark: SparkSession, root: str, large_table_rows: int = LARGE_TABLE_ROWS
    ):
        if escape_glob(root) != root:
            raise ValueError(f"Spark would take the folder {root} for a pattern")
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        self.large_table_rows = large_table_rows

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return a snapshot of the latest commit or of an earlier ``version``. Later commits do not affect it."""
        return Snapshot(self, self.latest_version() if version is None else version)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Commit all writes in the block atomically, or roll back if it raises."""
        transaction = Transaction(self)
        try:
            yield transaction
        except Exception:
            transaction.roll_back()
            raise
        transaction.commit()

    def latest_version(self) -> int:
        """Return the latest commit version. Versions are contiguous, so binary search avoids a directory listing."""
        low, high = 0, 1
        while self.files.exists(self.commit_path(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self.files.exists(self.commit_path(mid)) else (low, mid)
            )
        return low

    def commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"

    def write_files(
        self, table: str, df: DataFrame, folder: str, layout: StoredTable
    ) -> None:
        """Write ``df`` as Parquet, bucketed if the layout requires it. All data file writes go through this method."""
        if layout.buckets:
            write_bucketed(df, folder, layout.keys, layout.buckets)
        else:
            df.write.parquet(folder)

    def write_commit(self, version: int, content: bytes) -> bool:
        """Publish the commit file that makes a transaction visible. Return False if the version already exists."""
        return self.files.publish(self.commit_path(version), content)


class Snapshot(Mapping[str, DataFrame]):
    """The tables of one commit, keyed by name, and the ``progress`` committed with them. Version 0 is empty."""

    def __init__(self, zone: Zone, version: int):
        commit = (
            json.loads(zone.files.read(zone.commit_path(version)))
            if version
            else {"tables": {}, "progress": {}}
        )
        self.zone = zone
        self.version = version
        self.progress: dict = commit["progress"]
        self.stored = {
            name: _parse_stored_table(name, table)
            for name, table in commit["tables"].items()
        }

    def __getitem__(self, table: str) -> DataFrame:
        return union_all(
            self._parts(table, self.read_folders(table, self.stored[table].folders))
        )

    def __iter__(self) -> Iterator[str]:
        return iter(self.stored)

    def __len__(self) -> int:
        return len(self.stored)

    def read_folders(self, table: str, folders: Sequence[str]) -> DataFrame:
        """Read the given folders of a table."""
        spark = self.zone.spark
        metadata = self.stored[table]
        if not folders:
            return create_local_dataframe(spark, [], metadata.schema)
        if metadata.buckets:
            return read_bucketed(
                spark,
                self.pattern(table, folders),
                metadata.schema,
                metadata.keys,
                metadata.buckets,
            )
        return self._read_plain(table, folders)

    def pattern(self, table: str, folders: Sequence[str]) -> str:
        """Return a single glob pattern matching the given folders of a table."""
        return f"{self.zone.root}/{table}/{{{','.join(folders)}}}"

    def _read_plain(self, table: str, folders: Sequence[str]) -> DataFrame:
        paths = (f"{self.zone.root}/{table}/{folder}" for folder in folders)
        return self.zone.spark.read.schema(self.stored[table].schema).parquet(*paths)

    def _parts(self, table: str, base_df: DataFrame) -> list[DataFrame]:
        """Return the updates and the base rows they do not supersede separately, as a union would lose bucketing."""
        metadata = self.stored[table]
        if not metadata.updated_rows:
            return [base_df]
        updates_df = self.read_folders(table, metadata.update_folders)
        rows_per_bucket = metadata.updated_rows / metadata.buckets
        return [
            updates_df,
            filter_by_bucketed_keys(
                base_df, updates_df, metadata.keys, rows_per_bucket, "left_anti"
            ),
        ]


class Transaction(Snapshot):
    """Changes on top of the latest commit. It reads its own writes; different tables may be written concurrently."""

    def __init__(self, zone: Zone):
        super().__init__(zone, zone.latest_version())
        self.version += 1
        self._written: dict[str, OwnFolder] = {}

    def create_if_missing(self, table: str, schema: StructType) -> None:
        self.stored.setdefault(
            table,
            StoredTable(
                {field.name: field.dataType.simpleString() for field in schema}
            ),
        )

    def append(self, table: str, df: DataFrame) -> int:
        """Append ``df`` as a new folder at the end of the table's folder list and return the number of rows written."""
        metadata = self._table_for(table, df)
        folder, counts = self._write(table, df)
        self.stored[table] = replace(
            metadata,
            folders=[*metadata.folders, folder],
            rows=metadata.rows + counts["rows"],
        )
        return counts["rows"]

    def overwrite(self, table: str, df: DataFrame) -> int:
        """Overwrite the table, including its schema, and return its row count."""
        self.stored.pop(table, None)
        return self.append(table, df)

    def extend(self, table: str, df: DataFrame) -> None:
        """Append a small batch with tiered compaction, keeping folder count and write amplification logarithmic."""
        self.append(table, df)
        count = self.stored[table].extensions + 1
        self.stored[table] = replace(self.stored[table], extensions=count)
        while count % COMBINED_FOLDERS == 0:
            metadata = self.stored[table]
            count = count // COMBINED_FOLDERS
            folder, _ = self._write(
                table, self.read_folders(table, metadata.folders[-COMBINED_FOLDERS:])
            )
            self.stored[table] = replace(
                metadata, folders=[*metadata.folders[:-COMBINED_FOLDERS], folder]
            )

    def merge(
        self,
        table: str,
        source_df: DataFrame,
        keys: Sequence[str],
        on_match: UpdateRule,
    ) -> MergeCounts:
        """Upsert ``source_df``, which must have one row per key and is evaluated exactly once.

        For a large table, only the source and updated rows are shuffled and written, unless compaction is due. They
        are joined to the existing rows bucket by bucket, without a broadcast.
        """
        metadata = self._table_for(table, source_df)
        if metadata.buckets:
            # Write unbucketed first, so the caller's counts are observed in a final stage, before the bucket shuffle.
            staging_folder, _ = self._write(
                table, source_df, StoredTable(metadata.columns)
            )
            source_df = self._read_plain(table, [staging_folder])
        if not metadata.rows:
            counts = MergeCounts(inserted=self.append(table, source_df))
        elif metadata.takes_changes:
            counts = self._write_changes(table, source_df, keys, on_match)
        else:
            counts = self._rewrite(table, source_df, keys, on_match)
        if metadata.buckets:
            self._written.pop(staging_folder).remove()
        self.lay_out(table, keys)
        return counts

    def lay_out(self, table: str, keys: Sequence[str]) -> None:
        """Bucket a table by its keys once it becomes large, so that merges and reads can avoid a shuffle."""
        metadata = self.stored[table]
        if metadata.rows >= self.zone.large_table_rows and not metadata.buckets:
            layout = StoredTable(
                metadata.columns,
                rows=metadata.rows,
                keys=keys,
                buckets=bucket_count(metadata.rows),
            )
            self.stored[table] = replace(
                layout, folders=[self._write(table, self[table], layout)[0]]
            )

    def commit(self) -> None:
        tables = {name: asdict(table) for name, table in self.stored.items()}
        content = json.dumps({"tables": tables, "progress": self.progress})
        if not self.zone.write_commit(self.version, content.encode()):
            self.roll_back()
            raise ConcurrentWriteError(
                f"version {self.version} of {self.zone.root} was committed by another writer"
            )
        repoint_views(self)

    def roll_back(self) -> None:
        for folder in self._written.values():
            folder.remove()

    def _table_for(self, table: str, df: DataFrame) -> StoredTable:
        """Create the target table if it is missing, validate ``df`` against its schema, and return its metadata."""
        self.create_if_missing(table, df.schema)
        metadata = self.stored[table]
        if dict(df.dtypes) != metadata.columns:
            raise ValueError(
                f"{table} has the columns {metadata.columns}, but got {dict(df.dtypes)}"
            )
        return metadata

    def _rewrite(
        self,
        table: str,
        source_df: DataFrame,
        keys: Sequence[str],
        on_match: UpdateRule,
    ) -> MergeCounts:
        metadata = self.stored[table]
        merged_df = upsert(self[table], source_df, keys, on_match)
        layout = StoredTable(
            metadata.columns,
            keys=keys,
            buckets=metadata.buckets and bucket_count(metadata.rows),
        )
        folder, counts = self._write(
            table, merged_df, layout, updated=col("merge_action") == UPDATED
        )
        self.stored[table] = replace(layout, folders=[folder], rows=counts["rows"])
        return MergeCounts(counts["rows"] - metadata.rows, counts["updated"])

    def _write_changes(
        self,
        table: str,
        source_df: DataFrame,
        keys: Sequence[str],
        on_match: UpdateRule,
    ) -> MergeCounts:
        """Append all source rows, then write merged rows for the matched keys to an update folder (merge-on-read)."""
        metadata = self.stored[table]
        folder, source_counts = self._write(table, source_df)
        source_df, rows_per_bucket = (
            self.read_folders(table, [folder]),
            source_counts["rows"] / metadata.buckets,
        )

        def filter_by_source_keys(folders: Sequence[str], how: str) -> DataFrame:
            return filter_by_bucketed_keys(
                self.read_folders(table, folders), source_df, keys, rows_per_bucket, how
            )

        candidates = self._parts(
            table, filter_by_source_keys(metadata.folders, "left_semi")
        )
        matched_df = union_all(
            updated_rows(part, source_df.hint("merge"), keys, on_match)
            for part in candidates
        )
        prior_updates_df = filter_by_source_keys(metadata.update_folders, "left_anti")
        updates_df = matched_df.withColumn("is_match", lit(True)).unionByName(
            prior_updates_df, allowMissingColumns=True
        )
        update_folder, counts = self._write(table, updates_df, matched=col("is_match"))

        result = MergeCounts(
            source_counts["rows"] - counts["matched"], counts["matched"]
        )
        self.stored[table] = replace(
            metadata,
            folders=[*metadata.folders, folder],
            rows=metadata.rows + result.inserted,
            update_folders=[update_folder],
            updated_rows=counts["rows"],
        )
        return result

    def _write(
        self,
        table: str,
        df: DataFrame,
        layout: StoredTable | None = None,
        **conditions: Column,
    ) -> tuple[str, dict[str, int]]:
        """Write the table's columns to a new folder; return its name and the total and per-condition row counts.

        Counts are observed in the final stage of the write, where Spark counts a retried task only once.
        """
        layout = layout or self.stored[table]
        if layout.buckets:
            df = df.repartition(layout.buckets, *layout.keys)
        folder = self.zone.files.new_folder(
            f"{self.zone.root}/{table}", f"v{self.version}"
        )
        self._written[folder.name] = folder
        observation = Observation()
        counts = [
            F.count("*").alias("rows"),
            *(count_if(cond).alias(name) for name, cond in conditions.items()),
        ]
        observed_df = df.observe(observation, *counts).selectExpr(*layout.columns)
        self.zone.write_files(table, observed_df, folder.path, layout)
        return folder.name, observation.get


def _parse_stored_table(name: str, entry: dict) -> StoredTable:
    # Legacy commits have this flag on every table. If it is set, a plain read would return superseded rows.
    if entry.pop("is_layered", False):
        raise ValueError(
            f"{name} was written in layers, which are no longer read; run its stream into a new zone"
        )
    return StoredTable(**entry)
