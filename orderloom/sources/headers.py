"""Validate CSV headers against the schema contract."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_union,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from orderloom.sources.schemas import RAW_TABLES

OK = "OK"
MISSING = "MISSING"
EMPTY = "EMPTY"
DRIFT = "DRIFT"

# _FIELD matches a field and its trailing comma. _QUOTED captures a field's quoted content and any text after it.
_FIELD = r'((?:"(?:[^"]|"")*+")?[^,]*+),'
_QUOTED = r'(?s)^"((?:[^"]|"")*+)"?(.*)\z'


def validate_headers(files_df: DataFrame) -> DataFrame:
    """Add validation results to rows containing an expected ``file_name`` and its ``header_line``.

    ``found_columns`` lists the column names in file order. ``status`` is OK if they match the contract with no
    duplicates, ignoring order and case. For DRIFT, ``missing_columns`` and ``unexpected_columns`` list the differences.
    """
    for columns in _validation_steps():
        files_df = files_df.withColumns(columns)
    return files_df.drop("_expected", "_missing", "_unexpected")


def contract_report(files_df: DataFrame) -> DataFrame:
    """Return the validation result for each drop and expected file, given a listing (drop_id, file_name, header_line).

    A file name listed more than once is a multipart file, which passes only if all of its parts do.
    """
    expected_files = [table.file_name for table in RAW_TABLES.values()]
    expected_df = (
        files_df.select("drop_id")
        .distinct()
        .withColumn("file_name", explode(lit(expected_files)))
    )
    worst_result = F.max(
        struct(col("status") != OK, "status", "missing_columns", "unexpected_columns")
    )
    results_df = (
        validate_headers(files_df.filter(col("file_name").isin(expected_files)))
        .groupBy("drop_id", "file_name")
        .agg(worst_result.alias("worst"))
    )
    return (
        expected_df.join(results_df, ["drop_id", "file_name"], "left")
        .select(
            "drop_id",
            "file_name",
            "worst.status",
            "worst.missing_columns",
            "worst.unexpected_columns",
        )
        .fillna({"status": MISSING, "missing_columns": "", "unexpected_columns": ""})
    )


def _parse_column_names(header_line: Column) -> Column:
    """Parse a header into lowercase column names, stripping the byte order mark, quotes and surrounding whitespace."""

    def normalize_name(field: Column) -> Column:
        unquoted = regexp_replace(regexp_replace(field, _QUOTED, "$1$2"), '""', '"')
        value = when(field.startswith('"'), unquoted).otherwise(field)
        return lower(regexp_replace(value, r"(?U)^\s+|\s+\z", ""))

    record = concat(regexp_replace(header_line, r"^\x{FEFF}", ""), lit(","))
    return transform(regexp_extract_all(record, lit(_FIELD)), normalize_name)


@cache
def _validation_steps() -> list[dict[str, Column]]:
    contract = create_map(
        *(
            lit(v)
            for table in RAW_TABLES.values()
            for v in (table.file_name, table.header)
        )
    )
    found_cols = col("found_columns")
    duplicate_cols = F.filter(
        found_cols, lambda name, index: array_position(found_cols, name) <= index
    )
    status = (
        when(coalesce("header_line", lit("")) == "", EMPTY)
        .when(size("_missing") + size("_unexpected") == 0, OK)
        .otherwise(DRIFT)
    )

    def format_drift(array_col: str) -> Column:
        return when(status == DRIFT, array_join(sort_array(array_col), ",")).otherwise(
            ""
        )

    return [
        {
            "found_columns": _parse_column_names(col("header_line")),
            "_expected": split(contract[col("file_name")], ","),
        },
        {
            "_missing": array_except("_expected", found_cols),
            "_unexpected": array_union(
                array_except(found_cols, "_expected"), duplicate_cols
            ),
        },
        {
            "status": status,
            "missing_columns": format_drift("_missing"),
            "unexpected_columns": format_drift("_unexpected"),
        },
    ]
