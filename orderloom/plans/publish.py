"""Register the staging tables and the star schema as SQL views."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, lit

from orderloom.functions.keys import is_unknown_key
from orderloom.functions.money import TOTAL_TYPE, sum_money
from orderloom.plans.audit import AUDIT_LOG
from orderloom.plans.batch import create_staging_tables
from orderloom.plans.entities import ENTITIES
from orderloom.plans.orders import DEFAULT_AS_OF
from orderloom.plans.star import star_schema
from orderloom.quality.integrity import REFERENTIAL_LOG
from orderloom.sources.names import register_views
from orderloom.sources.zone import Zone
from orderloom.tables import Tables, run_in_parallel, union_all

_AMOUNT_COLUMNS = {
    "fact_order_items": "price",
    "fact_payments": "payment_value",
    "order_item_stg": "price",
    "payment_stg": "payment_value",
    AUDIT_LOG: "records_affected_count",
    REFERENTIAL_LOG: "orphan_count",
}
_DELIVERY_TOTALS = {
    "late_rows": ("count_if(is_late = 1)", "bigint"),
    "open_rows": ("count_if(is_late IS NULL)", "bigint"),
    "total_distance_km": ("coalesce(sum(avg_distance_km), 0)", "double"),
}


def publish_staging(staging_zone: Zone, database: str | None = None) -> list[str]:
    """Register views over the eight staging tables and the audit log, and return their names.

    The views are session-scoped unless ``database`` is given. No data is copied or recomputed, and the views
    reflect each later batch as soon as it is committed.
    """
    create_staging_tables(staging_zone)
    snapshot = staging_zone.snapshot()
    columns = {
        entity.table: [*(field.name for field in entity.fields), "processed_at"]
        for entity in ENTITIES
    }
    return register_views(
        snapshot,
        columns | {AUDIT_LOG: list(snapshot.stored[AUDIT_LOG].columns)},
        database,
    )


def publish_views(
    spark: SparkSession, staged: Tables, as_of: datetime = DEFAULT_AS_OF
) -> list[str]:
    """Create or replace temporary views for all eight star schema relations, and return their names."""
    relations = star_schema(spark, staged, as_of)
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    return list(relations)


def publish_to_catalog(
    zone: Zone, staged: Tables, database: str, as_of: datetime = DEFAULT_AS_OF
) -> list[str]:
    """Publish all eight relations to a catalog database for other sessions and BI tools, and return their names.

    The relations are materialized in the zone so that readers do not recompute the joins. The views switch to the
    new files together, only after all writes complete. Queries still reading the old files are unaffected.
    """
    spark = zone.spark
    relations = star_schema(zone.spark, staged, as_of)
    with zone.transaction() as transaction:
        run_in_parallel(
            spark, lambda name: transaction.overwrite(name, relations[name]), relations
        )
    return register_views(
        transaction, {name: relations[name].columns for name in relations}, database
    )


def control_totals(
    spark: SparkSession, relation_names: list[str], with_deliveries: bool = False
) -> DataFrame:
    """Return the row count, placeholder-key row count and total amount of each named star schema relation.

    ``with_deliveries`` adds late and open line counts and the total distance, which only the order-item fact has.
    """

    def compute_totals(name: str) -> DataFrame:
        df = spark.table(name)
        short_name = name.rsplit(".", 1)[-1]
        unknown_key_checks = [
            is_unknown_key(column) for column in df.columns if column.endswith("_key")
        ]
        delivery_aggs = [
            expr(agg_sql if "is_late" in df.columns else "NULL")
            .cast(data_type)
            .alias(column)
            for column, (agg_sql, data_type) in _DELIVERY_TOTALS.items()
            if with_deliveries
        ]
        return df.agg(
            lit(short_name).alias("relation_name"),
            count("*").alias("row_count"),
            count_if(reduce(or_, unknown_key_checks, lit(False))).alias(
                "placeholder_rows"
            ),
            _amount_total(short_name).alias("amount"),
            *delivery_aggs,
        )

    return union_all(map(compute_totals, relation_names))


def staging_totals(spark: SparkSession, relation_names: list[str]) -> DataFrame:
    """Return the row count, null count (tables only) and total amount or findings of each staging table or log."""
    null_count_sql = {
        e.table: " + ".join(f"count_if({field.name} IS NULL)" for field in e.fields)
        for e in ENTITIES
    }

    def compute_totals(name: str) -> DataFrame:
        short_name = name.rsplit(".", 1)[-1]
        return spark.table(name).agg(
            lit(short_name).alias("relation_name"),
            count("*").alias("row_count"),
            expr(null_count_sql.get(short_name, "bigint(NULL)")).alias("null_fields"),
            _amount_total(short_name).alias("total"),
        )

    return union_all(map(compute_totals, relation_names))


def _amount_total(relation: str) -> Column:
    return (
        sum_money(_AMOUNT_COLUMNS[relation])
        if relation in _AMOUNT_COLUMNS
        else lit(None).cast(TOTAL_TYPE)
    )
