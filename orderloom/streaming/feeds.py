"""Streaming jobs for raw file ingestion, change feeds and data quality gates."""

from collections import defaultdict
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.types import StructType

from orderloom.functions.times import day_of, utc_now
from orderloom.operators.upsert import sum_rule
from orderloom.plans.entities import Entity
from orderloom.plans.gates import validate_rows
from orderloom.quality.attrition import quarantine_table, rejected_rows
from orderloom.sources.csv_files import check_files, read_csv
from orderloom.sources.filesystem import Entry, FileSystem
from orderloom.sources.headers import OK
from orderloom.sources.schemas import RAW_TABLES
from orderloom.sources.zone import Transaction
from orderloom.streaming.increments import MAX_FILES_PER_TRIGGER, StreamJob, file_reader
from orderloom.tables import Tables, run_in_parallel, create_local_dataframe, union_all

ACCEPTED = "ACCEPTED"
EMPTY_FILE_SCAN_INTERVAL = 1000
REFUSED_FILES = "refused_files"
REFUSED_FILES_SCHEMA = (
    "path string, status string, missing_columns string, unexpected_columns string"
)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def file_ingest(
    spark: SparkSession,
    table_name: str,
    landing_dir: str,
    arrival_times: Mapping[str, datetime] | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> StreamJob:
    """Append each ``<landing_dir>/<delivery>/<file name>`` that passes schema validation to a raw table.

    Files that fail validation are recorded in :data:`REFUSED_FILES`. The stream carries only file metadata, at most
    ``max_files`` files per trigger, since a CSV stream would bind columns by position. Rows get the timestamp of
    their micro-batch, unless ``arrival_times`` has an entry for their delivery name.

    A zero-byte file triggers a micro-batch but produces no row. The landing directory is scanned for such files only
    when a micro-batch is empty, and otherwise once every :data:`EMPTY_FILE_SCAN_INTERVAL` micro-batches.
    """
    table = RAW_TABLES[table_name]
    job_name = f"{table.name}_ingest"
    pattern = f"{landing_dir}/*/{table.file_name}"

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        entries = [
            Entry(row.path, row.length, is_folder=False) for row in batch_df.collect()
        ]
        if (
            not entries
            or (transaction.progress[job_name] + 1) % EMPTY_FILE_SCAN_INTERVAL == 0
        ):
            entries += [
                e
                for e in FileSystem(spark, landing_dir).matching(pattern)
                if not (e.size or e.is_folder)
            ]

        now = utc_now()
        accepted = defaultdict(list)
        rejected = []
        for file in check_files(spark, [(table, entry) for entry in entries]):
            if file.status == OK:
                delivery = file.path.rsplit(f"/{table.file_name}", 1)[0].rsplit("/", 1)[
                    -1
                ]
                accepted[(arrival_times or {}).get(delivery, now)].append(file)
            else:
                rejected.append(
                    (
                        file.path,
                        file.status,
                        file.missing_columns,
                        file.unexpected_columns,
                    )
                )
        if accepted:
            transaction.extend(
                table.name,
                union_all(read_csv(spark, files, ts) for ts, files in accepted.items()),
            )
        if rejected:
            transaction.merge(
                REFUSED_FILES,
                create_local_dataframe(spark, rejected, REFUSED_FILES_SCHEMA),
                ["path"],
                {},
            )

    files_df = (
        file_reader(spark, max_files)
        .format("binaryFile")
        .schema(_FILE_SCHEMA)
        .load(pattern)
    )
    schemas = {
        table.name: table.schema,
        REFUSED_FILES: StructType.fromDDL(REFUSED_FILES_SCHEMA),
    }
    return StreamJob(
        job_name, files_df.select("path", "length"), schemas, process_batch
    )


def change_feed(stream_df: DataFrame, feed_table: str) -> StreamJob:
    """Append every row of a stream to ``feed_table``, unchanged and exactly once."""

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        transaction.extend(feed_table, batch_df)

    return StreamJob(
        feed_table, stream_df, {feed_table: stream_df.schema}, process_batch
    )


def quality_gate(entity: Entity, stream_df: DataFrame) -> StreamJob:
    """Route raw rows to :func:`accepted_table` or the quarantine table, and record row counts in :func:`counts_table`.

    All three tables are updated in one commit, so the counts are always consistent with the two outputs.
    """

    def build_outputs(validated_df: DataFrame) -> Tables:
        group_cols = day_of("loaded_at").alias("batch_date"), coalesce(
            "reason", lit(ACCEPTED)
        ).alias("outcome")
        return {
            accepted_table(entity): validated_df.filter("reason IS NULL").select(
                "raw.*"
            ),
            quarantine_table(entity): rejected_rows(validated_df),
            counts_table(entity): validated_df.groupBy(*group_cols).agg(
                count("*").alias("row_count")
            ),
        }

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        validated_df = (
            validate_rows(entity, batch_df)
            .select("raw", "loaded_at", "reason")
            .persist()
        )
        outputs = build_outputs(validated_df)

        def write_output(table: str) -> None:
            if table == counts_table(entity):
                transaction.merge(
                    table,
                    outputs[table],
                    ["batch_date", "outcome"],
                    sum_rule(["row_count"]),
                )
            else:
                transaction.extend(table, outputs[table])

        try:
            run_in_parallel(batch_df.sparkSession, write_output, outputs)
        finally:
            validated_df.unpersist()

    schemas = {
        table: df.schema
        for table, df in build_outputs(validate_rows(entity, stream_df)).items()
    }
    return StreamJob(f"{entity.raw_table}_gate", stream_df, schemas, process_batch)


def accepted_table(entity: Entity) -> str:
    """Return the table name for raw rows that passed the streaming quality gate."""
    return f"{entity.raw_table}_accepted"


def counts_table(entity: Entity) -> str:
    """Return the table name for the streaming quality gate's row counts by load date and outcome."""
    return f"{entity.raw_table}_gate_counts"
