"""Read and write the CSV dialect used by drops: UTF-8, comma-delimited, doubled quotes, all values as strings."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, when

from orderloom.functions.times import timestamp_literal
from orderloom.sources.csv_records import DIALECT, inspect_files, read_records
from orderloom.sources.filesystem import Entry
from orderloom.sources.headers import EMPTY, OK, validate_headers
from orderloom.sources.schemas import RAW_TABLES, RawTable
from orderloom.tables import Tables, run_in_parallel, union_all

# Spark reads a file with multiline fields in a single task. Above this size, it must be delivered in parts.
MAX_UNSPLIT_BYTES = 16 * 2**30
NEEDS_PARTS = "NEEDS_PARTS"

# The null markers that pandas recognises by default; the source system may use any of them.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


@dataclass(frozen=True)
class CheckedFile:
    """A file and its header validation result; see :func:`orderloom.sources.headers.validate_headers`."""

    table: RawTable
    path: str
    size: int
    status: str
    missing_columns: str = ""
    unexpected_columns: str = ""
    found_columns: tuple[str, ...] = ()
    ends_lines_with_crlf: bool = False
    is_splittable: bool = False

    def __str__(self) -> str:
        mismatches = {
            "lacks": self.missing_columns,
            "has unexpected": self.unexpected_columns,
        }
        details = (
            f"{label} {columns}" for label, columns in mismatches.items() if columns
        )
        return ", ".join([f"{self.path} is {self.status}", *details])


def check_files(
    spark: SparkSession, files: Sequence[tuple[RawTable, Entry]]
) -> list[CheckedFile]:
    """Validate each file's header against its table's contract, in a single job on the executors."""
    paths_by_name = defaultdict(list)
    for table, entry in files:
        paths_by_name[table.file_name].append(entry.path)
    if not paths_by_name:
        return []
    files_df = union_all(
        inspect_files(spark, paths).withColumn("file_name", lit(name))
        for name, paths in paths_by_name.items()
    )
    header_columns = {
        "header_line": regexp_replace("first_line", r"\r\z", ""),
        "crlf": col("first_line").endswith("\r"),
    }
    validated_df = validate_headers(files_df.withColumns(header_columns)).drop(
        "first_line", "header_line"
    )
    results_by_path = {row.path: row for row in validated_df.collect()}

    def build_checked_file(table: RawTable, entry: Entry) -> CheckedFile:
        if (row := results_by_path.get(entry.path)) is None:
            return CheckedFile(table, entry.path, entry.size, EMPTY)
        is_too_large = (
            row.status == OK
            and not row.is_splittable
            and entry.size > MAX_UNSPLIT_BYTES
        )
        result = (
            NEEDS_PARTS if is_too_large else row.status,
            row.missing_columns,
            row.unexpected_columns,
        )
        layout = tuple(row.found_columns), row.crlf, row.is_splittable
        return CheckedFile(table, entry.path, entry.size, *result, *layout)

    return [build_checked_file(table, entry) for table, entry in files]


def read_csv(
    spark: SparkSession, files: Sequence[CheckedFile], loaded_at: datetime
) -> DataFrame:
    """Read one table's valid files, matching columns by header name, converting null tokens and adding lineage."""
    table = files[0].table
    paths_by_layout = defaultdict(list)
    for file in files:
        paths_by_layout[
            file.found_columns, file.ends_lines_with_crlf, file.is_splittable
        ].append(file.path)
    records_df = union_all(
        read_records(spark, paths, *layout) for layout, paths in paths_by_layout.items()
    )
    return records_df.select(
        *map(_nullify_tokens, table.columns),
        timestamp_literal(loaded_at).alias("loaded_at"),
        lit(table.file_name).alias("source_file"),
    )


def write_extract(spark: SparkSession, raw: Tables, folder: str) -> None:
    """Export the source columns of all raw tables as a drop, with one directory of CSV part files per table."""

    def write(table: RawTable) -> None:
        writer = (
            raw[table.name].select(*table.columns).write.options(**DIALECT, header=True)
        )
        writer.csv(
            f"{folder}/{table.file_name}",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    run_in_parallel(spark, write, RAW_TABLES.values())


@cache
def _nullify_tokens(column: str) -> Column:
    return when(~col(column).isin(*NULL_TOKENS), col(column)).alias(column)
