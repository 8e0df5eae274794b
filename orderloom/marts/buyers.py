"""Buyer retention reports. They use the persistent buyer id because every checkout gets a new customer id."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    row_number,
    struct,
    xxhash64,
    year,
)

from orderloom.functions.keys import coalesce_unknown
from orderloom.functions.money import cast_to_total, sum_money
from orderloom.functions.times import truncate_to_month
from orderloom.marts.dimensions import also_under_all, median_of_histogram, month_label
from orderloom.plans.orders import DEFAULT_AS_OF, purchases
from orderloom.tables import Tables

# 2^14 registers give a standard error of 0.8 percent with an 8 kB sketch.
HLL_PRECISION = 14


def get_buyer_orders(staged: Tables, as_of: datetime | None = None) -> DataFrame:
    """Return the :func:`purchases` with a non-null buyer id, regardless of order status."""
    return (
        purchases(staged, as_of)
        .filter("buyer_id IS NOT NULL")
        .withColumn("state", coalesce_unknown("customer_state"))
    )


def get_first_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Return the timestamp, id and ``columns`` of each buyer's first order, and calendar days to the second, if any.

    Spark applies the top-two limit in each task before the shuffle, so each task shuffles at most two orders per buyer.
    """
    order_rank = row_number().over(
        Window.partitionBy("buyer_id").orderBy("purchased_at", "order_id")
    )
    return (
        orders.withColumn("position", order_rank)
        .filter("position <= 2")
        .groupBy("buyer_id")
        .agg(
            F.min(struct("purchased_at", "order_id", *columns)).alias("first"),
            expr("max(purchased_at) FILTER (WHERE position = 2) AS second_at"),
        )
        .selectExpr(
            "buyer_id",
            "first.*",
            "datediff(second_at, first.purchased_at) AS days_to_second",
        )
    )


def buyer_lifetime_value(staged: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Return each buyer's first-order details, order count, lifetime value and repeat-order value."""
    return (
        get_buyer_orders(staged, as_of)
        .groupBy("buyer_id")
        .agg(
            F.min(
                struct("purchased_at", "order_id", "is_late", "state", "order_value")
            ).alias("first"),
            F.max("purchased_at").alias("last_purchased_at"),
            count("*").alias("order_count"),
            sum_money("order_value").alias("lifetime_value"),
        )
        .withColumn(
            "later_value", cast_to_total(expr("lifetime_value - first.order_value"))
        )
        .selectExpr(
            "buyer_id",
            "first.order_id AS first_order_id",
            "first.purchased_at AS first_purchased_at",
            "first.is_late AS first_is_late",
            "first.state AS first_state",
            "last_purchased_at",
            "order_count",
            "lifetime_value",
            "later_value",
        )
    )


def first_order_impact(staged: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Summarize repeat orders and lifetime value by yearly cohort and first-order outcome (late, on time or open)."""
    outcome = expr(
        "CASE first_is_late WHEN 1 THEN 'LATE' WHEN 0 THEN 'ON_TIME' ELSE 'OPEN' END"
    )
    return (
        buyer_lifetime_value(staged, as_of)
        .groupBy(
            year("first_purchased_at").alias("cohort_year"),
            outcome.alias("first_outcome"),
        )
        .agg(
            count("*").alias("buyer_count"),
            expr("count_if(order_count > 1) AS repeat_buyers"),
            expr("count_if(order_count > 1) / count(*) AS repeat_rate"),
            expr("sum(order_count - 1) AS later_orders"),
            sum_money("later_value").alias("later_value"),
            expr("double(sum(lifetime_value)) / count(*) AS mean_lifetime_value"),
        )
    )


def repeat_purchase_rate(staged: Tables) -> DataFrame:
    """Return the repeat purchase rate and median days to the second order, by first-order state and overall."""
    first_orders = get_first_orders(get_buyer_orders(staged), "state")
    histogram = first_orders.groupBy("state", "days_to_second").agg(
        count("*").alias("buyers")
    )
    repeat_buyers = expr("sum(if(days_to_second IS NULL, 0, buyers))")
    return (
        also_under_all(histogram, "state")
        .groupBy("state")
        .agg(
            F.sum("buyers").alias("buyer_count"),
            repeat_buyers.alias("repeat_buyers"),
            (repeat_buyers / F.sum("buyers")).alias("repeat_rate"),
            median_of_histogram("days_to_second", "buyers").alias(
                "median_days_to_second"
            ),
        )
    )


def cohort_retention(staged: Tables) -> DataFrame:
    """Return the retention of each monthly cohort of new buyers, for every month in which the cohort placed orders.

    Orders are pre-aggregated by buyer and month, so the partitions of both windows have at most one row per month.
    """
    return (
        get_buyer_orders(staged)
        .groupBy("buyer_id", truncate_to_month("purchased_at").alias("month"))
        .agg(count("*").alias("orders"), F.sum("order_value").alias("value"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("buyer_id")))
        .groupBy("cohort_month", "month")
        .agg(
            count("*").alias("active_buyers"),
            F.sum("orders").alias("order_count"),
            sum_money("value").alias("order_value"),
        )
        .withColumn(
            "cohort_size",
            first("active_buyers").over(
                Window.partitionBy("cohort_month").orderBy("month")
            ),
        )
        .selectExpr(
            "cohort_month",
            "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month) AS month_offset",
            "cohort_size",
            "active_buyers",
            "active_buyers / cohort_size AS retention",
            "order_count",
            "order_value",
        )
    )


def approx_distinct_buyers(staged: Tables) -> DataFrame:
    """Estimate distinct buyers by month and state with HyperLogLog. Totals merge sketches to avoid double counting."""
    sketches = (
        get_buyer_orders(staged)
        .groupBy(truncate_to_month("purchased_at").alias("month"), "state")
        # Hash the id first: the sketch ignores empty strings, but an empty id still counts as a buyer.
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg(xxhash64("buyer_id"), HLL_PRECISION).alias("buyers"),
        )
        .withColumn("period", month_label("month"))
    )
    return (
        also_under_all(sketches, "period", "state")
        .groupBy("period", "state")
        .agg(
            F.sum("orders").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )
