"""The twelve data quality metrics that every staging batch appends to the audit log."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct

from orderloom.plans.entities import (
    CUSTOMERS,
    ENTITIES,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Entity,
)
from orderloom.plans.gates import (
    CHRONOLOGY_VIOLATION,
    NULL_KEY,
    OUT_OF_BOUNDS,
    faults,
    parse_raw_rows,
)
from orderloom.plans.merge import BatchStamp
from orderloom.plans.staging import staged_columns
from orderloom.sources.zone import Transaction
from orderloom.tables import Tables, create_local_dataframe, union_all

AUDIT_LOG = "dq_health_audit_log"
AUDIT_LOG_SCHEMA = (
    "audit_id bigint, batch_date date, metric_category string, source_entity string, "
    "anomaly_description string, records_affected_count bigint, logged_at_utc timestamp_ntz"
)

PRIMARY_KEY = "PRIMARY_KEY_CONSTRAINT"
RANGE_BOUNDS = "RANGE_BOUNDS_CONSTRAINT"
FORMAT_VALUE = "FORMAT_VALUE_CONSTRAINT"
REFERENTIAL_INTEGRITY = "REFERENTIAL_INTEGRITY"


@dataclass(frozen=True)
class Metric:
    """An audit log metric. Inbound metrics count the raw rows of ``entity``, before deduplication."""

    category: str
    source_entity: str
    description: str
    entity: Entity | None = None


# Dashboards filter on the category and entity labels, so do not change them.
ORPHAN_ITEMS = Metric(
    REFERENTIAL_INTEGRITY,
    "ORDER_ITEM",
    "Staged lines whose product is not in the catalog; kept",
)
METRICS = (
    Metric(
        PRIMARY_KEY,
        "GEOLOCATION_RAW",
        "Points without a zip prefix; dropped",
        GEOLOCATION,
    ),
    Metric(PRIMARY_KEY, "STR_ORDER_RAW", "Orders without an id; dropped", ORDERS),
    Metric(
        PRIMARY_KEY,
        "STR_ORDER_ITEM_RAW",
        "Lines without an order id or line number; dropped",
        ORDER_ITEMS,
    ),
    Metric(
        PRIMARY_KEY, "STR_CUSTOMER_RAW", "Customers without an id; dropped", CUSTOMERS
    ),
    Metric(PRIMARY_KEY, "STR_SELLER_RAW", "Sellers without an id; dropped", SELLERS),
    Metric(PRIMARY_KEY, "STR_PRODUCT_RAW", "Products without an id; dropped", PRODUCTS),
    Metric(
        PRIMARY_KEY,
        "STR_ORDER_PAYMENT_RAW",
        "Payments without an order id or sequence number; dropped",
        PAYMENTS,
    ),
    Metric(
        PRIMARY_KEY,
        "STR_ORDER_REVIEW_RAW",
        "Reviews without a review id or order id; dropped",
        REVIEWS,
    ),
    Metric(
        RANGE_BOUNDS,
        "GEOLOCATION_RAW",
        "Points beyond the country's limits; dropped",
        GEOLOCATION,
    ),
    Metric(
        CHRONOLOGY_VIOLATION,
        "STR_ORDER_RAW",
        "Orders delivered before they were bought; dropped",
        ORDERS,
    ),
    Metric(
        FORMAT_VALUE,
        "STR_ORDER_ITEM_RAW",
        "Lines with a negative price or freight; lifted to zero",
        ORDER_ITEMS,
    ),
    ORPHAN_ITEMS,
)

_REJECT_REASON_BY_CATEGORY = {
    PRIMARY_KEY: NULL_KEY,
    RANGE_BOUNDS: OUT_OF_BOUNDS,
    CHRONOLOGY_VIOLATION: CHRONOLOGY_VIOLATION,
}


@cache
def inbound_tests(entity: Entity) -> dict[Metric, Column]:
    """Map each of the entity's metrics to a predicate that flags affected rows in :func:`parse_raw_rows` output."""

    def is_affected(metric: Metric) -> Column:
        if metric.category == FORMAT_VALUE:
            return expr("price < 0 OR freight_value < 0")
        return faults(entity)[_REJECT_REASON_BY_CATEGORY[metric.category]]

    return {
        metric: is_affected(metric) for metric in METRICS if metric.entity is entity
    }


def inbound_metric_counts(entity: Entity) -> Column:
    """Aggregate :func:`parse_raw_rows` output into an array of labels and counts for the entity's metrics."""
    return array(
        *(
            _metric_struct(metric, count_if(predicate))
            for metric, predicate in inbound_tests(entity).items()
        )
    )


def count_orphan_items(staged: Tables) -> DataFrame:
    """Return a one-row count of staged order items with a null or unknown product. Only distinct ids are joined."""
    items_per_product = (
        staged_columns(staged, ORDER_ITEMS, "product_id").groupBy("product_id").count()
    )
    # The counts are already partitioned by product, so broadcasting the whole catalog in every batch would save little.
    catalog = staged[PRODUCTS.table].select("product_id").hint("merge")
    unmatched = items_per_product.join(catalog, "product_id", "left_anti")
    return unmatched.selectExpr("coalesce(sum(count), 0) AS records_affected_count")


def compute_audit_metrics(raw: Tables, staged: Tables) -> DataFrame:
    """Compute all twelve metrics, treating the raw tables as a single batch."""
    inbound_metrics = [
        parse_raw_rows(e, raw[e.raw_table]).agg(inbound_metric_counts(e).alias("lines"))
        for e in ENTITIES
    ]
    orphan_metric = count_orphan_items(staged).select(
        array(_metric_struct(ORPHAN_ITEMS, col("records_affected_count"))).alias(
            "lines"
        )
    )
    return union_all([*inbound_metrics, orphan_metric]).select(inline("lines"))


def append_audit_rows(
    transaction: Transaction,
    inbound_counts: Mapping[Metric, int],
    batch_stamp: BatchStamp,
) -> None:
    """Append one row per metric, including zero counts, with audit ids continuing from the existing log.

    Orphan items are counted here, against the transaction's post-merge tables.
    """
    [(orphan_count,)] = count_orphan_items(transaction).collect()
    counts = {**dict.fromkeys(METRICS, 0), **inbound_counts, ORPHAN_ITEMS: orphan_count}
    first_id = transaction.stored[AUDIT_LOG].rows + 1
    rows = [
        (
            audit_id,
            batch_stamp.batch_date,
            m.category,
            m.source_entity,
            m.description,
            counts[m],
            batch_stamp.processed_at,
        )
        for audit_id, m in enumerate(METRICS, first_id)
    ]
    transaction.extend(
        AUDIT_LOG,
        create_local_dataframe(transaction.zone.spark, rows, AUDIT_LOG_SCHEMA).coalesce(
            1
        ),
    )


def _metric_struct(metric: Metric, count: Column) -> Column:
    labels = lit(metric.category).alias("metric_category"), lit(
        metric.source_entity
    ).alias("source_entity")
    return struct(*labels, count.alias("records_affected_count"))
