"""Referential integrity checks for the staging tables and the star schema."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from orderloom.functions.keys import UNKNOWN_DATE_KEY, UNKNOWN_KEY
from orderloom.functions.times import day_of, timestamp_literal, utc_now
from orderloom.plans.entities import ENTITIES
from orderloom.plans.gates import accepted_rows
from orderloom.plans.star import DATE_KEYS
from orderloom.sources.names import register_views
from orderloom.sources.zone import Zone
from orderloom.tables import Tables, union_all

REFERENTIAL_LOG = "dq_referential_log"
REFERENTIAL_LOG_SCHEMA = (
    "source_table string, target_table string, violating_key string, "
    "source_rows bigint, orphan_count bigint, logged_at timestamp_ntz"
)


@dataclass(frozen=True)
class ForeignKey:
    """A ``column`` of ``table`` that references ``parent_column`` of ``parent``."""

    table: str
    column: str
    parent: str
    parent_column: str


STAGING_KEYS = (
    ForeignKey("order_item_stg", "order_id", "order_stg", "order_id"),
    ForeignKey("order_item_stg", "product_id", "product_stg", "product_id"),
    ForeignKey("order_item_stg", "seller_id", "seller_stg", "seller_id"),
    ForeignKey("order_stg", "customer_id", "customer_stg", "customer_id"),
    ForeignKey("payment_stg", "order_id", "order_stg", "order_id"),
    ForeignKey("review_stg", "order_id", "order_stg", "order_id"),
    ForeignKey("customer_stg", "zip_code_prefix", "geolocation_stg", "zip_code_prefix"),
    ForeignKey("seller_stg", "zip_code_prefix", "geolocation_stg", "zip_code_prefix"),
)
STAR_KEYS = (
    ForeignKey("fact_order_items", "customer_key", "dim_customer", "customer_key"),
    ForeignKey("fact_order_items", "seller_key", "dim_seller", "seller_key"),
    ForeignKey("fact_order_items", "product_key", "dim_product", "product_key"),
    *(
        ForeignKey("fact_order_items", column, "dim_date", "date_key")
        for column in DATE_KEYS
    ),
    ForeignKey("fact_reviews", "review_date_key", "dim_date", "date_key"),
)


def orphan_counts(staged: Tables) -> DataFrame:
    """Count the rows with a null key or a missing parent for each staging foreign key."""
    return _check_foreign_keys(staged, STAGING_KEYS).selectExpr(
        "table_name AS source_table",
        "parent AS target_table",
        "key_column AS violating_key",
        "all_rows AS source_rows",
        "unmatched_rows AS orphan_count",
    )


def log_orphan_counts(zone: Zone, staged: Tables) -> DataFrame:
    """Append timestamped :func:`orphan_counts` to the referential log and return the full log."""
    with zone.transaction() as transaction:
        transaction.extend(
            REFERENTIAL_LOG,
            orphan_counts(staged).withColumn("logged_at", timestamp_literal(utc_now())),
        )
    return zone.snapshot()[REFERENTIAL_LOG]


def publish_referential_log(zone: Zone, database: str | None = None) -> list[str]:
    """Register the log, even if empty, as a view in this session or in ``database``. The view reflects later appends."""
    schema = StructType.fromDDL(REFERENTIAL_LOG_SCHEMA)
    if REFERENTIAL_LOG not in zone.snapshot().stored:
        with zone.transaction() as transaction:
            transaction.create_if_missing(REFERENTIAL_LOG, schema)
    return register_views(zone.snapshot(), {REFERENTIAL_LOG: schema.names}, database)


def unresolved_key_counts(star: Tables) -> DataFrame:
    """For each fact foreign key, count the rows with the unknown key and the rows an inner join would drop."""
    return _check_foreign_keys(star, STAR_KEYS).selectExpr(
        "table_name AS fact_name",
        "key_column",
        "all_rows AS fact_rows",
        "placeholder_rows",
        "unmatched_rows",
    )


def parent_arrival_delays(raw: Tables) -> DataFrame:
    """Measure the delay of late-arriving parents for each staging foreign key.

    Each distinct value counts once, from the first load date on which a valid row referenced it. This distinguishes
    orphans that later batches will resolve from permanent ones.
    """
    entities = {entity.table: entity for entity in ENTITIES}

    def get_first_load_dates(table: str, column: str, alias: str) -> DataFrame:
        valid_df = accepted_rows(
            entities[table], raw[entities[table].raw_table]
        ).filter(isnotnull(column))
        return valid_df.groupBy(col(column).alias("value")).agg(
            F.min(day_of("loaded_at")).alias(alias)
        )

    def compute_delays(key: ForeignKey) -> DataFrame:
        delay_days = datediff("loaded_on", "used_on")
        return (
            get_first_load_dates(key.table, key.column, "used_on")
            .join(
                get_first_load_dates(key.parent, key.parent_column, "loaded_on"),
                "value",
                "left",
            )
            .agg(
                lit(key.table).alias("source_table"),
                lit(key.column).alias("key_column"),
                count("*").alias("value_count"),
                count_if(delay_days > 0).alias("late_parents"),
                count_if(delay_days.isNull()).alias("missing_parents"),
                avg(when(delay_days > 0, delay_days)).alias("mean_wait_days"),
                F.max(when(delay_days > 0, delay_days)).alias("max_wait_days"),
            )
        )

    return union_all(map(compute_delays, STAGING_KEYS))


def _check_foreign_keys(tables: Tables, keys: Sequence[ForeignKey]) -> DataFrame:
    """Count total rows, rows with the unknown key and rows without a parent for each foreign key.

    Child and parent values go through a single aggregation instead of a join. Partial aggregation reduces a hot key
    to one row per task before the shuffle, which avoids skew.
    """
    ref_counts = [
        count_if(col("key") == index).alias(f"uses_{index}")
        for index in range(len(keys))
    ]
    values_df = (
        _tagged_values(tables, keys)
        .groupBy("parent", "value")
        .agg(bool_or("is_parent").alias("found"), *ref_counts)
    )
    is_unknown_key = col("value").isin(UNKNOWN_KEY, str(UNKNOWN_DATE_KEY))

    def build_summary(index: int, key: ForeignKey) -> Column:
        def count_rows_where(condition: Column) -> Column:
            return coalesce(F.sum(when(condition, col(f"uses_{index}"))), lit(0))

        return struct(
            lit(key.table).alias("table_name"),
            lit(key.column).alias("key_column"),
            lit(key.parent).alias("parent"),
            count_rows_where(lit(True)).alias("all_rows"),
            count_rows_where(is_unknown_key).alias("placeholder_rows"),
            count_rows_where(~col("found")).alias("unmatched_rows"),
        )

    summaries = array(*(build_summary(index, key) for index, key in enumerate(keys)))
    return values_df.agg(summaries.alias("lines")).select(inline("lines"))


def _tagged_values(tables: Tables, keys: Sequence[ForeignKey]) -> DataFrame:
    """Unpivot key columns into ``value`` rows tagged with ``key`` and ``parent`` indexes, scanning each table once."""
    parents = sorted({(key.parent, key.parent_column) for key in keys})
    stack_rows = defaultdict(list)
    for index, (table, column) in enumerate(parents):
        stack_rows[table].append(f"{index}, true, -1, string({column})")
    for index, key in enumerate(keys):
        parent_index = parents.index((key.parent, key.parent_column))
        stack_rows[key.table].append(
            f"{parent_index}, false, {index}, string({key.column})"
        )
    return union_all(
        tables[table].selectExpr(
            f"stack({len(rows)}, {', '.join(rows)}) AS (parent, is_parent, key, value)"
        )
        for table, rows in stack_rows.items()
    )
