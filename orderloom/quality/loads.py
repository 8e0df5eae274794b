"""Freshness metrics and control totals for checking that raw loads are complete and unaltered."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    posexplode,
)

from orderloom.functions.money import sum_money
from orderloom.functions.times import hours_between, timestamp_literal
from orderloom.plans.entities import PAYMENTS
from orderloom.plans.gates import NULL_KEY, faults, parse_raw_rows
from orderloom.sources.loader import LoadReport
from orderloom.sources.schemas import RAW_TABLES, RawTable
from orderloom.tables import Tables, create_local_dataframe, union_all

# Default reference time for load ages. It is fixed to keep the report reproducible.
DEFAULT_CHECK_TIME = datetime(2018, 10, 2)


def freshness(raw: Tables, checked_at: datetime = DEFAULT_CHECK_TIME) -> DataFrame:
    """Report each raw table's row and load counts, and the time, size and age of its latest load."""
    load_times_df = union_all(
        raw[table].selectExpr(f"'{table}' AS table_name", "loaded_at")
        for table in RAW_TABLES
    )
    all_tables_df = create_local_dataframe(
        load_times_df.sparkSession,
        [(table, None) for table in RAW_TABLES],
        load_times_df.schema,
    )
    return (
        load_times_df.union(all_tables_df)
        .groupBy("table_name", "loaded_at")
        .agg(count("loaded_at").alias("load_rows"))
        .groupBy("table_name")
        .agg(
            F.sum("load_rows").alias("row_count"),
            count("loaded_at").alias("load_count"),
            F.max("loaded_at").alias("last_loaded_at"),
            coalesce(max_by("load_rows", "loaded_at"), lit(0)).alias("last_load_rows"),
        )
        .withColumn(
            "age_hours",
            hours_between(col("last_loaded_at"), timestamp_literal(checked_at)),
        )
    )


def totals_per_drop(raw: Tables, reports: Sequence[LoadReport]) -> DataFrame:
    """Count the rows, null fields and characters loaded into each raw table from each reported drop."""

    def measure_rows(table: RawTable) -> DataFrame:
        return raw[table.name].selectExpr(
            f"'{table.name}' AS table_name",
            "load_id",
            " + ".join(f"int({column} IS NULL)" for column in table.columns)
            + " AS nulls",
            " + ".join(f"coalesce(length({column}), 0L)" for column in table.columns)
            + " AS chars",
        )

    totals_df = (
        union_all(map(measure_rows, RAW_TABLES.values()))
        .groupBy("load_id", "table_name")
        .agg(
            count("*").alias("rows_loaded"),
            F.sum("nulls").alias("null_fields"),
            F.sum("chars").alias("text_chars"),
        )
    )
    labels = [
        (report.drop, table, report.status, report.load_id)
        for report in reports
        for table in RAW_TABLES
    ]
    return (
        create_local_dataframe(
            totals_df.sparkSession,
            labels,
            "drop string, table_name string, status string, load_id bigint",
        )
        .join(totals_df, ["load_id", "table_name"], "left")
        .select(
            "drop", "table_name", "status", "rows_loaded", "null_fields", "text_chars"
        )
        .fillna(0)
    )


def column_profile(raw: Tables) -> DataFrame:
    """Count rows, nulls, characters and exact distinct values per source column. Compare profiles to verify a copy."""
    columns = [
        (table.name, column)
        for table in RAW_TABLES.values()
        for column in table.columns
    ]

    def unpivot_columns(table: RawTable) -> DataFrame:
        values_df = raw[table.name].select(posexplode(array(*table.columns)))
        return values_df.selectExpr(
            f"pos + {columns.index((table.name, table.columns[0]))} AS number",
            "col AS value",
        )

    profile_df = (
        union_all(map(unpivot_columns, RAW_TABLES.values()))
        .groupBy("number", "value")
        .agg(count("*").alias("cells"))
        .groupBy("number")
        .agg(
            F.sum("cells").alias("row_count"),
            expr("sum(if(value IS NULL, cells, 0)) AS null_count"),
            expr("sum(cells * length(value)) AS text_chars"),
            count("value").alias("distinct_values"),
        )
    )
    labels = [(index, *column) for index, column in enumerate(columns)]
    return (
        create_local_dataframe(
            profile_df.sparkSession,
            labels,
            "number int, table_name string, column_name string",
        )
        .join(profile_df, "number", "left")
        .drop("number")
        .fillna(0)
    )


def payment_totals(payment_raw: DataFrame) -> DataFrame:
    """Compute each payment load's row count, null-key count and total amount for reconciliation with the source."""
    return (
        parse_raw_rows(PAYMENTS, payment_raw)
        .groupBy("loaded_at", "raw.source_file")
        .agg(
            count("*").alias("row_count"),
            count_if(faults(PAYMENTS)[NULL_KEY]).alias("null_key_rows"),
            sum_money("payment_value").alias("payment_total"),
        )
    )
