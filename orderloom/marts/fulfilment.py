"""Fulfilment latency reports covering payment approval, seller handling and transit."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from orderloom.functions.keys import coalesce_unknown
from orderloom.functions.parsing import as_timestamp
from orderloom.functions.times import (
    MICROS_PER_HOUR,
    day_of,
    hours_between,
    micros_between,
    truncate_to_month,
)
from orderloom.marts.dimensions import also_under_all
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranks import exact_percentiles
from orderloom.operators.spans import WeightedInterval, daily_interval_totals
from orderloom.plans.entities import ORDER_ITEMS, ORDERS
from orderloom.plans.gates import accepted_rows
from orderloom.plans.orders import (
    APPROVED_AT,
    DEFAULT_AS_OF,
    DELIVERED,
    FAILED_STATUSES,
    SHIPPED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    with_buyer,
    with_delivery_status,
)
from orderloom.plans.staging import reduce_rows, staged_columns
from orderloom.plans.star import CALENDAR_DAYS, CALENDAR_START
from orderloom.sources.scratch import materialize
from orderloom.tables import Tables

STAGES = {
    "APPROVAL": (PURCHASED_AT, APPROVED_AT),
    "HANDLING": (APPROVED_AT, SHIPPED_AT),
    "TRANSIT": (SHIPPED_AT, DELIVERED),
}
ON_TIME_PERCENT = 90


def fulfilment_funnel(staged: Tables) -> DataFrame:
    """Return the mean, p50 and p90 duration in hours and the share of total time per purchase month and stage."""
    orders = _with_stage_durations(staged["order_stg"]).select(
        truncate_to_month(PURCHASED_AT).alias("purchase_month"), *STAGES
    )
    stage_durations = (
        materialize(orders, "stage-times")
        .unpivot("purchase_month", list(STAGES), "stage", "micros")
        .withColumn("hours", col("micros") / MICROS_PER_HOUR)
    )
    group_cols = ["purchase_month", "stage"]
    totals = stage_durations.groupBy(*group_cols).agg(
        count("*").alias("order_count"), F.sum("hours").alias("hours")
    )
    return (
        totals.withColumn(
            "month_hours", F.sum("hours").over(Window.partitionBy("purchase_month"))
        )
        .join(
            exact_percentiles(
                stage_durations, group_cols, "hours", p50_hours=0.5, p90_hours=0.9
            ),
            group_cols,
        )
        .selectExpr(
            *group_cols,
            "order_count",
            "hours / order_count AS mean_hours",
            "p50_hours",
            "p90_hours",
            "try_divide(hours, month_hours) AS time_share",
        )
    )


def late_order_bottlenecks(staged: Tables) -> DataFrame:
    """Return the stage that most exceeded its overall median for each late delivery. Ties go to the earlier stage."""
    orders = _with_stage_durations(staged["order_stg"])
    late_order_id = when(
        col(DELIVERED) > col(ESTIMATED_DELIVERY_AT), col("order_id")
    ).alias("order_id")
    orders = materialize(orders.select(late_order_id, *STAGES), "stage-times")
    medians = exact_percentiles(
        orders.unpivot([], list(STAGES), "stage", "micros"),
        ["stage"],
        "micros",
        norm=0.5,
    )
    median_by_stage = dict.fromkeys(STAGES, 0.0) | dict(medians.collect())

    candidates = [
        struct(
            (col(stage) - median_micros).alias("excess"),
            lit(-position).alias("earliness"),
            lit(stage).alias("bottleneck_stage"),
            (col(stage) / MICROS_PER_HOUR).alias("stage_hours"),
            lit(median_micros / MICROS_PER_HOUR).alias("norm_hours"),
        )
        for position, (stage, median_micros) in enumerate(median_by_stage.items())
    ]
    return (
        orders.filter("order_id IS NOT NULL")
        .withColumn("worst", greatest(*candidates))
        .select(
            "order_id",
            "worst.bottleneck_stage",
            "worst.stage_hours",
            "worst.norm_hours",
        )
    )


def open_order_backlog(staged: Tables) -> DataFrame:
    """Return daily counts of open orders by furthest stage reached, plus the number of overdue orders."""
    is_eligible = isnotnull(PURCHASED_AT) & ~coalesce(
        col("order_status").isin(*FAILED_STATUSES), lit(False)
    )
    purchase_date, approval_date, ship_date, delivery_date = map(
        day_of, (PURCHASED_AT, APPROVED_AT, SHIPPED_AT, DELIVERED)
    )

    def clamp_to_purchase_date(event_date: Column) -> Column:
        return when(event_date.isNotNull(), greatest(purchase_date, event_date))

    return daily_interval_totals(
        staged["order_stg"].filter(is_eligible),
        CALENDAR_START,
        CALENDAR_DAYS,
        awaiting_approval=WeightedInterval(
            purchase_date, least(approval_date, ship_date, delivery_date)
        ),
        awaiting_carrier=WeightedInterval(
            clamp_to_purchase_date(approval_date), least(ship_date, delivery_date)
        ),
        in_transit=WeightedInterval(clamp_to_purchase_date(ship_date), delivery_date),
        overdue=WeightedInterval(
            clamp_to_purchase_date(day_of(ESTIMATED_DELIVERY_AT) + 1), delivery_date
        ),
    )


def seller_handoff_compliance(staged: Tables, raw: Tables) -> DataFrame:
    """Return each seller's rate of missed shipping deadlines and the mean hours overdue at carrier handoff.

    Staging drops the deadline, so order items are restaged from the raw table, keeping the latest deadline per item.
    """
    item_versions = accepted_rows(ORDER_ITEMS, raw[ORDER_ITEMS.raw_table])
    item_versions = item_versions.withColumn(
        "deadline", as_timestamp(col("raw.shipping_limit_date"))
    )
    order_items = reduce_rows(
        ORDER_ITEMS,
        item_versions,
        raw,
        ["product_id", "seller_id"],
        deadline=F.max("deadline"),
    )
    overdue_hours = when(
        col(SHIPPED_AT) > col("deadline"),
        hours_between(col("deadline"), col(SHIPPED_AT)),
    )
    return (
        lookup_join(
            order_items, staged_columns(staged, ORDERS, SHIPPED_AT), "order_id", "inner"
        )
        .filter(
            f"seller_id IS NOT NULL AND deadline IS NOT NULL AND {SHIPPED_AT} IS NOT NULL"
        )
        .select("seller_id", overdue_hours.alias("overdue_hours"))
        .groupBy("seller_id")
        .agg(
            count("*").alias("item_count"),
            count("overdue_hours").alias("missed_items"),
            expr("count(overdue_hours) / count(*) AS miss_rate"),
            avg("overdue_hours").alias("mean_overdue_hours"),
        )
    )


def promise_calibration(
    staged: Tables,
    as_of: datetime = DEFAULT_AS_OF,
    on_time_percent: int = ON_TIME_PERCENT,
) -> DataFrame:
    """Compare promised delivery days with the minimum that meets ``on_time_percent``, per customer state and overall.

    Lateness follows ``is_late``: the deadline is the start of the promised day. Undelivered orders that are overdue at
    ``as_of`` count as late for any lead time, so ``safe_days`` is null if there are too many of them. Orders that are
    not yet due are excluded, as are failed orders, which have no shipment. ``slack_days`` is ``mean_promised_days``
    minus ``safe_days``, so it is negative when estimates are too optimistic. Orders are pre-aggregated by whole days
    needed, so each window partition has only one row per day.
    """
    is_eligible = ~coalesce_unknown("order_status").isin(*FAILED_STATUSES)
    orders = with_delivery_status(staged["order_stg"].filter(is_eligible), as_of)
    orders = orders.dropna(subset=["is_late", "delivery_days_estimated"]).withColumn(
        "days_needed",
        expr(f"delivery_days_actual + int({DELIVERED} > date({DELIVERED}))"),
    )
    histogram = (
        with_buyer(orders, staged["customer_stg"])
        .withColumn("state", coalesce_unknown("customer_state"))
        .transform(also_under_all, "state")
        .groupBy("state", "days_needed")
        .agg(
            count("*").alias("orders"),
            F.sum("delivery_days_estimated").alias("promised_days"),
            expr("count_if(is_late = 0) AS kept"),
        )
    )
    state_window = Window.partitionBy("state")
    cumulative_window = state_window.orderBy(asc_nulls_last("days_needed"))
    cumulative_orders, total_orders = (
        F.sum("orders").over(window) for window in (cumulative_window, state_window)
    )
    return (
        histogram.withColumn(
            "is_enough", 100 * cumulative_orders >= on_time_percent * total_orders
        )
        .groupBy("state")
        .agg(
            F.sum("orders").alias("order_count"),
            expr("sum(kept) / sum(orders) AS kept_share"),
            expr("sum(promised_days) / sum(orders) AS mean_promised_days"),
            expr("min(days_needed) FILTER (WHERE is_enough) AS safe_days"),
        )
        .withColumn("slack_days", col("mean_promised_days") - col("safe_days"))
    )


def approx_delivery_percentiles(staged: Tables, rank_error: float = 0.001) -> DataFrame:
    """Estimate percentiles of purchase-to-delivery hours per customer state and overall, using mergeable sketches."""
    delivered_orders = staged["order_stg"].filter(
        isnotnull(PURCHASED_AT) & isnotnull(DELIVERED)
    )
    orders = with_buyer(delivered_orders, staged["customer_stg"]).select(
        coalesce_unknown("customer_state").alias("state"),
        hours_between(col(PURCHASED_AT), col(DELIVERED)).alias("hours"),
    )
    percentiles = percentile_approx("hours", [0.5, 0.9, 0.99], round(1 / rank_error))
    return (
        also_under_all(orders, "state")
        .groupBy("state")
        .agg(count("*").alias("order_count"), percentiles.alias("hours"))
        .selectExpr(
            "state",
            "order_count",
            "hours[0] AS p50_hours",
            "hours[1] AS p90_hours",
            "hours[2] AS p99_hours",
        )
    )


def _with_stage_durations(orders: DataFrame) -> DataFrame:
    """Filter to orders that completed all stages in sequence and add each stage's duration in microseconds."""
    in_sequence = " AND ".join(f"{start} <= {end}" for start, end in STAGES.values())
    durations = {
        stage: micros_between(col(start), col(end))
        for stage, (start, end) in STAGES.items()
    }
    return orders.filter(in_sequence).withColumns(durations)
