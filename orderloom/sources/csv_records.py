"""Read CSV files with Spark's built-in parser, supporting line breaks in quoted fields.

A quote starts a quoted field only at the beginning of the field and is literal anywhere else. Spark can split a file
across tasks only if each line is a complete record, so an initial scan of all files determines which are splittable.
Both read modes use the same parser and produce the same records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    expr,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    when,
)

from orderloom.sources.filesystem import escape_glob

# Quotes are escaped only by doubling. Both escape options must be set, or Spark also treats NUL as an escape character.
DIALECT = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

_BLANK = r"^ *\r?\z"
# Matches a record of control characters, such as a single tab, which Spark would skip when splitting the file.
_CONTROL_CHARS_ONLY = r"^(?! *\r?\z)[\x00-\x20]+\z"
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_WHOLE_RECORD = rf"^{_FIELD}(?:,{_FIELD})*+\r?\z"
_ENDS_IN_QUOTED_CR = r'\r"\r?\n?\z'


def inspect_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one row per non-empty file with its ``path``, ``first_line`` and ``is_splittable`` flag."""
    line = col("value")
    first_line = F.min(struct("block", "number", line))["value"].alias("first_line")
    # Unlike bool_and, collect_set lets Spark find the first line without sorting all lines.
    flags = collect_set(
        ~line.rlike(_CONTROL_CHARS_ONLY)
        & (~line.contains('"') | line.rlike(_WHOLE_RECORD))
    )
    decoded_path = (
        "regexp_replace(url_decode(replace(path, '+', '%2B')), '^([^:]+):///', '$1:/')"
    )
    return (
        spark.read.text([escape_glob(path) for path in paths], lineSep="\n")
        .selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS block",
            "value",
        )
        .withColumn("number", monotonically_increasing_id())
        .groupBy("path")
        .agg(first_line, array_min(flags).alias("is_splittable"))
        .withColumn("path", expr(decoded_path))
    )


def read_records(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str],
    crlf: bool,
    splittable: bool,
) -> DataFrame:
    """Read files that share a layout in a single scan, skipping their headers.

    Blank records are skipped, missing trailing fields are null and extra fields are ignored.
    """
    # Spark puts the raw text of a record with too few fields in the corrupt record column. Only that text distinguishes
    # a blank line from a value of spaces, or a quoted carriage return from a line ending. An extra column forces Spark
    # to populate it for every CRLF record.
    helper_cols = ["_spare", "_text"] if crlf else ["_text"]
    reader = spark.read.schema(
        ", ".join(f"{name} string" for name in [*columns, *helper_cols])
    )
    reader = reader.options(
        **DIALECT,
        header=True,
        multiLine=not splittable,
        columnNameOfCorruptRecord="_text",
    )
    has_content = expr(f"_text IS NULL OR {columns[1]} IS NOT NULL") | ~col(
        "_text"
    ).rlike(_BLANK)
    df = reader.csv([escape_glob(path) for path in paths]).filter(has_content)
    return _strip_trailing_cr(df, columns) if crlf else df.drop(*helper_cols)


def _strip_trailing_cr(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip the CR of a CRLF line ending from each record's last field. The parser already handles quoted fields."""
    stripped = []
    for index, name in enumerate(columns):
        has_line_end = coalesce(*columns[index + 1 :], "_spare").isNull() & ~col(
            "_text"
        ).rlike(_ENDS_IN_QUOTED_CR)
        stripped.append(
            when(has_line_end, regexp_replace(name, r"\r\z", ""))
            .otherwise(col(name))
            .alias(name)
        )
    return df.select(*stripped)
