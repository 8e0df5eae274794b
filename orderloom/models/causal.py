"""Estimate the causal effect of a late first order on subsequent buyer behaviour.

Late and on-time first orders differ in region, category, cohort, distance and value. Logistic regression estimates
each buyer's propensity score for a late first order, and buyers are weighted by their probability of being in the
opposite group. These overlap weights (Li, Morgan and Zaslavsky, 2018) balance the confounders across groups and are
bounded by 1, so buyers with extreme propensities cannot dominate. Unobserved confounders can still bias the estimate.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from orderloom.functions.keys import coalesce_unknown
from orderloom.functions.times import timestamp_literal
from orderloom.models.features import build_order_profiles, with_distance
from orderloom.models.learning import with_propensity
from orderloom.operators.joins import lookup_join
from orderloom.plans.orders import (
    DEFAULT_AS_OF,
    FAILED_STATUSES,
    ESTIMATED_DELIVERY_AT,
    purchases,
)
from orderloom.sources.scratch import ScratchTable
from orderloom.tables import Tables

OUTCOMES = ("later_value", "later_orders", "came_back")
CONFOUNDERS = (
    "region",
    "category",
    "cohort",
    "distance",
    "lacks_distance",
    "first_value",
)

_Z_SCORE_95 = 1.959964


def first_order_causal_effect(
    staged: Tables, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the effect of a late first order on subsequent spend, order count and repeat purchase probability.

    Returns one row per outcome with the unadjusted difference, the adjusted effect per buyer, its 95% confidence
    interval, and that effect multiplied by the number of late buyers. Estimates are null if either group is empty.

    In both groups, outcomes are measured from the first order's estimated delivery date, since lateness cannot affect
    earlier purchases. That date must be before ``as_of``. Buyers whose first order failed had no delivery, so they
    are excluded from the estimate and only counted in ``failed_first_orders``.
    """
    with ScratchTable(
        _get_first_order_profiles(staged, as_of),
        "first_orders",
        failed=count_if("has_failed"),
    ) as first_orders:
        eligible_orders = first_orders.rows.filter(
            ~col("has_failed") & (col("due_at") < timestamp_literal(as_of))
        )
        buyer_outcomes = _with_outcomes(eligible_orders, purchases(staged))
        table = ScratchTable(
            buyer_outcomes, "buyers", comparable=expr("min(is_late) < max(is_late)")
        )
    buyers = table.rows.withColumn("weight", lit(1.0))
    if table.measured["comparable"]:
        scored_buyers = with_propensity(table.rows, "is_late", CONFOUNDERS)
        buyers = scored_buyers.withColumn(
            "weight", expr("if(is_late = 1, 1 - propensity, propensity)")
        )

    group_stats = struct("buyers", "raw_mean", "mean", "variance")
    return (
        _compute_group_means(buyers)
        .groupBy("outcome")
        .agg(
            F.max(when(col("is_late") == 1, group_stats)).alias("late"),
            F.max(when(col("is_late") == 0, group_stats)).alias("punctual"),
        )
        .withColumn("adjusted_effect", expr("late.mean - punctual.mean"))
        .withColumn("standard_error", expr("sqrt(late.variance + punctual.variance)"))
        .selectExpr(
            "outcome",
            "coalesce(late.buyers, 0) AS late_buyers",
            "coalesce(punctual.buyers, 0) AS on_time_buyers",
            "late.raw_mean - punctual.raw_mean AS raw_difference",
            "adjusted_effect",
            "standard_error",
            f"adjusted_effect - {_Z_SCORE_95} * standard_error AS effect_low",
            f"adjusted_effect + {_Z_SCORE_95} * standard_error AS effect_high",
            "adjusted_effect * late.buyers AS total_effect",
            f"{first_orders.measured['failed']}L AS failed_first_orders",
        )
    )


def _compute_group_means(buyers: DataFrame) -> DataFrame:
    """Compute the unweighted mean, weighted mean and variance of the weighted mean per outcome and treatment group."""
    squared_errors = expr(
        "squares - 2 * mean * products + mean * mean * squared_weights"
    )
    return (
        buyers.unpivot(["is_late", "weight"], list(OUTCOMES), "outcome", "y")
        .groupBy("outcome", "is_late")
        .agg(
            count("*").alias("buyers"),
            avg("y").alias("raw_mean"),
            expr("sum(weight * y) / sum(weight) AS mean"),
            expr("sum(weight) AS weights"),
            expr("sum(weight * weight) AS squared_weights"),
            expr("sum(weight * weight * y) AS products"),
            expr("sum(weight * weight * y * y) AS squares"),
        )
        .withColumn(
            "variance", greatest(squared_errors, lit(0.0)) / col("weights") ** 2
        )
    )


def _get_first_order_profiles(staged: Tables, as_of: datetime) -> DataFrame:
    """Return each buyer's first order with its delivery status, due date and pre-treatment covariates."""
    delivery_cols = [
        "is_late",
        coalesce_unknown("order_status").isin(*FAILED_STATUSES).alias("has_failed"),
        ESTIMATED_DELIVERY_AT,
    ]
    order_struct = struct(
        "purchased_at",
        "order_id",
        *delivery_cols,
        "customer_state",
        "category",
        "distance_km",
        "order_value",
    )
    return (
        with_distance(build_order_profiles(staged, as_of), staged)
        .filter("purchased_at IS NOT NULL AND buyer_id IS NOT NULL")
        .groupBy("buyer_id")
        .agg(F.min(order_struct).alias("first"))
        .selectExpr(
            "buyer_id",
            "first.order_id AS first_order_id",
            "first.is_late",
            "first.has_failed",
            f"first.{ESTIMATED_DELIVERY_AT} AS due_at",
            "first.customer_state AS region",
            "first.category",
            "string(trunc(date(first.purchased_at), 'month')) AS cohort",
            "sqrt(first.distance_km) AS distance",
            "first.distance_km IS NULL AS lacks_distance",
            "log1p(coalesce(first.order_value, 0)) AS first_value",
        )
    )


def _with_outcomes(first_orders: DataFrame, orders: DataFrame) -> DataFrame:
    repeat_order_totals = (
        lookup_join(
            orders,
            first_orders.select("buyer_id", "first_order_id", "due_at"),
            "buyer_id",
            "inner",
        )
        .filter("purchased_at >= due_at AND order_id <> first_order_id")
        .groupBy("buyer_id")
        .agg(
            expr("double(sum(order_value)) AS later_value"),
            expr("double(count(*)) AS later_orders"),
        )
    )
    return first_orders.join(
        repeat_order_totals.withColumn("came_back", lit(1.0)), "buyer_id", "left"
    ).fillna(0.0, list(OUTCOMES))
