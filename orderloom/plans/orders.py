"""Views of the staging tables at order grain, shared by the star schema, the marts and the models."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from orderloom.functions.money import cast_to_total
from orderloom.functions.times import timestamp_literal
from orderloom.operators.joins import lookup_join
from orderloom.plans.entities import ORDERS
from orderloom.plans.staging import staged_columns
from orderloom.tables import Tables

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"

# Statuses of orders that will never be delivered.
FAILED_STATUSES = ("CANCELED", "UNAVAILABLE")
# The valid review score range, and the mean score at or below which an order counts as poorly reviewed.
SCORE_RANGE = (1, 5)
LOW_SCORE = 2
# The default as-of timestamp for evaluating undelivered orders. It is fixed to keep reports reproducible; scheduled
# jobs pass the current date.
DEFAULT_AS_OF = datetime(2018, 10, 1)


def delivery_struct() -> Column:
    """Return a struct of the order columns that :func:`late_flag` needs."""
    return struct("order_status", DELIVERED, ESTIMATED_DELIVERY_AT)


def late_flag(order: Column, as_of: datetime) -> Column:
    """Flag a :func:`delivery_struct`: 1 if failed, late or overdue at ``as_of``, 0 if delivered on time, else null."""
    has_failed = order["order_status"].isin(*FAILED_STATUSES)
    is_past_estimate = (
        coalesce(order[DELIVERED], timestamp_literal(as_of))
        > order[ESTIMATED_DELIVERY_AT]
    )
    return when(has_failed | is_past_estimate, 1).when(order[DELIVERED].isNotNull(), 0)


def with_delivery_status(
    orders: DataFrame, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Add day counts and ``is_late`` to staged orders: 1 for late, 0 for on time and null while still open.

    Failed orders and those overdue at ``as_of`` are late, so an undelivered order is never counted as on time.
    Day counts are calendar date differences, whereas ``is_late`` compares full timestamps.
    """
    return orders.withColumns(
        {
            "delivery_days_actual": datediff(DELIVERED, PURCHASED_AT),
            "delivery_days_estimated": datediff(ESTIMATED_DELIVERY_AT, PURCHASED_AT),
            "delay_days": datediff(DELIVERED, ESTIMATED_DELIVERY_AT),
            "is_late": late_flag(delivery_struct(), as_of),
        }
    )


def with_buyer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``buyer_id``, which is stable across orders, and ``customer_state``. Both are null for unknown customers."""
    lookup_df = customers.selectExpr(
        "customer_id", "customer_unique_id AS buyer_id", "state AS customer_state"
    )
    return lookup_join(orders, lookup_df, "customer_id")


def review_scores(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews with a valid score into ``review_count`` and ``mean_score`` per order."""
    return (
        reviews.filter(col("review_score").between(*SCORE_RANGE))
        .groupBy("order_id")
        .agg(count("*").alias("review_count"), avg("review_score").alias("mean_score"))
    )


def with_item_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add each order's ``item_count`` and ``order_value``, the sum of its prices and freight."""
    return _with_totals(
        orders,
        items,
        "coalesce(price, 0) + coalesce(freight_value, 0)",
        "item_count",
        "order_value",
    )


def with_payment_totals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add each order's ``payment_count`` and ``paid_value``."""
    return _with_totals(
        orders, payments, "payment_value", "payment_count", "paid_value"
    )


def purchases(staged: Tables, as_of: datetime | None = None) -> DataFrame:
    """Return orders that have a purchase timestamp, with buyer, order value and, if ``as_of`` is set, ``is_late``."""
    if as_of:
        orders = with_delivery_status(staged["order_stg"], as_of)
        orders = orders.select("order_id", "customer_id", PURCHASED_AT, "is_late")
    else:
        orders = staged_columns(staged, ORDERS, "customer_id", PURCHASED_AT)
    orders = with_item_totals(
        orders.filter(isnotnull(PURCHASED_AT)), staged["order_item_stg"]
    )
    return with_buyer(orders, staged["customer_stg"]).withColumnRenamed(
        PURCHASED_AT, "purchased_at"
    )


def order_summary(staged: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Return one row per order. Items, payments and reviews are pre-aggregated by order to avoid join fan-out."""
    orders = with_delivery_status(staged["order_stg"], as_of)
    orders = with_payment_totals(
        with_item_totals(orders, staged["order_item_stg"]), staged["payment_stg"]
    )
    orders = orders.join(review_scores(staged["review_stg"]), "order_id", "left")
    return with_buyer(orders, staged["customer_stg"]).selectExpr(
        "order_id",
        "buyer_id",
        "customer_state",
        f"{PURCHASED_AT} AS purchased_at",
        "is_late",
        "item_count",
        "order_value",
        "payment_count",
        "paid_value",
        "coalesce(review_count, 0) AS review_count",
        "mean_score",
    )


def _with_totals(
    orders: DataFrame,
    df: DataFrame,
    amount_expr: str,
    count_column: str,
    total_column: str,
) -> DataFrame:
    totals = df.groupBy("order_id").agg(
        count("*").alias(count_column), F.sum(expr(amount_expr)).alias(total_column)
    )
    return orders.join(totals, "order_id", "left").withColumns(
        {
            count_column: coalesce(count_column, lit(0)),
            total_column: cast_to_total(total_column),
        }
    )
