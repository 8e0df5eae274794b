"""Write a stream to a zone in micro-batches with exactly-once semantics.

Spark replays any micro-batch whose completion it has not checkpointed. To make writes idempotent, the batch ID is
committed together with the data, and an already committed batch is not written again. The tables can be read at any
time, and late data is never dropped.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from orderloom.sources.schemas import RAW_TABLES
from orderloom.sources.zone import Snapshot, Transaction, Zone
from orderloom.tables import Tables

MAX_FILES_PER_TRIGGER = 10_000
BATCH_NUMBER = "batch_number"


def file_reader(
    spark: SparkSession, max_files: int = MAX_FILES_PER_TRIGGER
) -> DataStreamReader:
    """Return a recursive file stream reader. Overrides ``maxFileAge``, whose default silently skips week-old files."""
    return spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=max_files, maxFileAge="36500d"
    )


def raw_stream(
    spark: SparkSession, table: str, folder: str, max_files: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream Parquet files from anywhere under ``folder``, using the raw table's declared schema."""
    return (
        file_reader(spark, max_files).schema(RAW_TABLES[table].schema).parquet(folder)
    )


def changes_table(name: str) -> str:
    """Return the name of the append-only changelog table that holds every row version of ``name``."""
    return f"{name}_changes"


def with_batch_number(changes_df: DataFrame, batch_id: int) -> DataFrame:
    """Add the batch ID to a micro-batch's changed rows (one per key) for storage in a :func:`changes_table`."""
    return changes_df.withColumn(BATCH_NUMBER, lit(batch_id).cast("long"))


def current_rows(tables: Tables, name: str, keys: Sequence[str]) -> DataFrame:
    """Return the latest changelog row for each key, by batch ID."""
    changes_df = tables[changes_table(name)]
    row_struct = struct(*changes_df.drop(BATCH_NUMBER).columns)
    return (
        changes_df.groupBy(*keys)
        .agg(max_by(row_struct, BATCH_NUMBER).alias("_row"))
        .select("_row.*")
    )


def log_changes(name: str, aggregated_df: DataFrame) -> "StreamJob":
    """Build a job that writes a streaming aggregation's changelog. Read the result with :func:`current_rows`.

    The aggregation is held in Spark's state store, which emits only the keys updated in a micro-batch. These are
    appended without any lookup, so the cost of a micro-batch is independent of the total number of keys.
    """

    def process_batch(changes_df: DataFrame, transaction: Transaction) -> None:
        transaction.extend(
            changes_table(name),
            with_batch_number(changes_df, transaction.progress[name] + 1),
        )

    return StreamJob(
        name,
        aggregated_df,
        {changes_table(name): with_batch_number(aggregated_df, 0).schema},
        process_batch,
    )


def merge_stream_into(
    table: str,
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    on_match: Mapping[str, str],
) -> "StreamJob":
    """Build a job that aggregates each micro-batch to one row per key and upserts into a low-cardinality ``table``."""

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        transaction.merge(table, aggregate(batch_df), keys, on_match)

    return StreamJob(
        table, stream_df, {table: aggregate(stream_df).schema}, process_batch
    )


@dataclass(frozen=True)
class StreamJob:
    """A stream, the schemas of its output ``tables``, and the function that applies each micro-batch to them.

    The ``name`` identifies the job's progress within a zone.
    """

    name: str
    rows: DataFrame
    tables: Mapping[str, StructType]
    apply: Callable[[DataFrame, Transaction], None]

    def drain(self, zone: Zone) -> Snapshot:
        """Resume from the checkpoint, process all available data, stop, and return a snapshot of the zone."""
        self._writer(zone).trigger(availableNow=True).start().awaitTermination()
        return zone.snapshot()

    def start(self, zone: Zone, every: str = "1 minute") -> StreamingQuery:
        """Resume from the checkpoint and keep running on a processing-time trigger."""
        return self._writer(zone).trigger(processingTime=every).start()

    def _writer(self, zone: Zone) -> DataStreamWriter:
        if self.name not in zone.snapshot().progress:
            with zone.transaction() as transaction:
                transaction.progress[self.name] = -1
                for table, schema in self.tables.items():
                    transaction.create_if_missing(table, schema)

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > zone.snapshot().progress[self.name]:
                with zone.transaction() as transaction:
                    self.apply(batch_df, transaction)
                    transaction.progress[self.name] = batch_id
            else:
                # Evaluate the replayed batch anyway: Spark's state store only advances when the rows are computed.
                batch_df.write.format("noop").mode("overwrite").save()

        checkpoint = f"{zone.root}/_streams/{self.name}"
        return (
            self.rows.writeStream.outputMode("update")
            .foreachBatch(commit_batch)
            .option("checkpointLocation", checkpoint)
        )
