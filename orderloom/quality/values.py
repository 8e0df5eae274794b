"""Value-level profiling for staging: parsing results, cast failures and length overflows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
)

from orderloom.functions.keys import date_key
from orderloom.functions.parsing import as_double, as_int, as_money, as_timestamp
from orderloom.functions.text import (
    clean_name,
    weighted_mode,
    fold_name,
    repair_encoding,
)
from orderloom.operators.joins import lookup_join
from orderloom.plans.entities import (
    ENGLISH_CATEGORY,
    ENTITIES,
    ID,
    ORDERS,
    TIME,
    Entity,
    Field,
)
from orderloom.plans.gates import parse_raw_rows
from orderloom.sources.schemas import TRANSLATIONS
from orderloom.tables import Tables, create_local_dataframe, union_all

NUMBER_COLUMNS = {
    "order_item_raw": ["price", "freight_value"],
    "order_payment_raw": ["payment_value"],
    "product_raw": ["product_weight_g"],
    "geolocation_raw": ["geolocation_lat"],
}
TIME_COLUMNS = {
    ORDERS.raw_table: [field.source for field in ORDERS.fields if field.kind is TIME]
}
CITY_COLUMNS = {
    "customer_raw": ["customer_city"],
    "seller_raw": ["seller_city"],
    "geolocation_raw": ["geolocation_city"],
}


def raw_value_counts(raw: Tables, columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Count the ``occurrences`` of each distinct non-null ``raw_text`` across the given tables and columns."""
    values_df = union_all(
        raw[table].select(explode(array(*names))) for table, names in columns.items()
    )
    return (
        values_df.toDF("raw_text")
        .dropna()
        .groupBy("raw_text")
        .agg(count("*").alias("occurrences"))
    )


def profile_number_parsing(raw: Tables) -> DataFrame:
    """Parse each distinct raw amount, weight and latitude as an integer, a monetary amount and a double."""
    text = col("raw_text")
    parsed_columns = {
        "as_int": as_int(text),
        "as_money": as_money(text),
        "as_double": as_double(text),
    }
    return raw_value_counts(raw, NUMBER_COLUMNS).withColumns(parsed_columns)


def profile_timestamp_parsing(raw: Tables) -> DataFrame:
    """Parse each distinct raw order time into a timestamp and a date key."""
    return (
        raw_value_counts(raw, TIME_COLUMNS)
        .withColumn("parsed_at", as_timestamp(col("raw_text")))
        .withColumn("date_key", date_key(col("parsed_at")))
    )


def profile_city_cleaning(raw: Tables) -> DataFrame:
    """List each geolocation city with its cleaned staging value and, for comparison, its fully accent-folded form."""
    cities_df = raw_value_counts(raw, {"geolocation_raw": ["geolocation_city"]}).toDF(
        "raw_city", "row_count"
    )
    return cities_df.withColumns(
        {
            "clean_city": clean_name(cities_df.raw_city),
            "folded_city": fold_name(cities_df.raw_city),
        }
    )


def city_spelling_map(raw: Tables) -> DataFrame:
    """Map each customer, seller and geolocation city to the most frequent spelling with the same normalized form."""
    cities_df = (
        raw_value_counts(raw, CITY_COLUMNS)
        .toDF("raw_city", "row_count")
        .withColumn("repaired_city", repair_encoding(col("raw_city")))
        .withColumn("city_group", coalesce(fold_name(col("repaired_city")), lit("")))
    )
    canonical_df = (
        cities_df.groupBy("city_group", "repaired_city")
        .agg(F.sum("row_count").alias("appearances"))
        .groupBy("city_group")
        .agg(weighted_mode("repaired_city", "appearances").alias("usual_city"))
    )
    return lookup_join(cities_df, canonical_df, "city_group").select(
        *cities_df.columns, "usual_city"
    )


def cast_failures(raw: Tables) -> DataFrame:
    """Report raw nulls, cast failures and the most frequent invalid value per numeric or timestamp column."""
    typed_fields = {
        entity: [field for field in entity.raw_fields if not field.kind.width]
        for entity in ENTITIES
    }

    def unpivot_cast_results(entity: Entity) -> DataFrame:
        stack_args = ", ".join(
            f"'{field.source}', raw.{field.source} IS NULL, if({field.name} IS NULL, raw.{field.source}, NULL)"
            for field in typed_fields[entity]
        )
        return parse_raw_rows(entity, raw[entity.raw_table]).selectExpr(
            f"'{entity.raw_table}' AS table_name",
            f"stack({len(typed_fields[entity])}, {stack_args}) AS (column_name, is_null, bad_text)",
            "1L AS cells",
        )

    results_df = union_all(
        unpivot_cast_results(entity) for entity in ENTITIES if typed_fields[entity]
    )
    zero_counts = [
        (entity.raw_table, field.source, False, None, 0)
        for entity in ENTITIES
        for field in typed_fields[entity]
    ]
    return (
        results_df.union(
            create_local_dataframe(
                results_df.sparkSession, zero_counts, results_df.schema
            )
        )
        .groupBy("table_name", "column_name", "is_null", "bad_text")
        .agg(F.sum("cells").alias("cells"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("cells").alias("row_count"),
            expr("sum(if(is_null, cells, 0)) AS null_count"),
            expr("sum(if(bad_text IS NULL, 0, cells)) AS failure_count"),
            weighted_mode("bad_text", "cells").alias("top_bad_text"),
        )
    )


def length_overflow(raw: Tables) -> DataFrame:
    """For each raw text column, count the cleaned values that exceed its declared width and report the max length."""
    text_fields = {
        entity.raw_table: [field for field in entity.raw_fields if field.kind.width]
        for entity in ENTITIES
    }

    def check_lengths(table: str, fields: Sequence[Field]) -> DataFrame:
        # Tables without IDs have low cardinality, so aggregating first is cheaper than cleaning every row.
        has_ids = any(field.kind is ID for field in fields)
        df = raw[table].select(*(field.source for field in fields))
        df = (
            df.withColumn("count", lit(1))
            if has_ids
            else df.groupBy(*df.columns).count()
        )
        lengths_df = df.select(
            "count", *(length(f.kind.read(col(f.source))).alias(f.name) for f in fields)
        )
        summaries = ", ".join(
            f"struct('{f.source}' AS column_name, {f.kind.width} AS declared_width, "
            f"coalesce(sum(count) FILTER (WHERE {f.name} > {f.kind.width}), 0) AS overflow_rows, "
            f"max({f.name}) AS max_length)"
            for f in fields
        )
        return lengths_df.selectExpr(f"array({summaries}) AS lines").selectExpr(
            f"'{table}' AS table_name", "inline(lines)"
        )

    return union_all(
        check_lengths(*item)
        for item in (text_fields | {TRANSLATIONS: [ENGLISH_CATEGORY]}).items()
    )
