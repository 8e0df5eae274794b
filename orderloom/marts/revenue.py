"""Sales and payments over time."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat,
    count,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    quarter,
    try_divide,
    when,
)

from orderloom.functions.keys import coalesce_unknown
from orderloom.functions.money import cast_to_total, sum_money
from orderloom.functions.times import day_of, hours_between, truncate_to_month
from orderloom.marts.dimensions import ALL, also_under_all, month_label
from orderloom.operators.joins import lookup_join
from orderloom.operators.spans import WeightedInterval, daily_interval_totals
from orderloom.plans.entities import ORDERS, PRODUCTS
from orderloom.plans.orders import (
    APPROVED_AT,
    DEFAULT_AS_OF,
    PURCHASED_AT,
    purchases,
    with_delivery_status,
    with_item_totals,
    with_payment_totals,
)
from orderloom.plans.staging import UNASSIGNED, staged_columns
from orderloom.plans.star import CALENDAR_DAYS, CALENDAR_END, CALENDAR_START, dim_date
from orderloom.sources.scratch import ScratchTable
from orderloom.tables import Tables

TRAILING_DAYS = 28


def revenue_reconciliation(staged: Tables) -> DataFrame:
    """Return orders whose payments do not match item prices plus freight to the cent, with the mismatch type."""
    orders = with_item_totals(
        staged["order_stg"].select("order_id"), staged["order_item_stg"]
    )
    mismatch_type = expr(
        "CASE WHEN item_count = 0 THEN 'NO_ITEMS' WHEN payment_count = 0 THEN 'NO_PAYMENTS' "
        "WHEN difference > 0 THEN 'OVERPAID' WHEN difference < 0 THEN 'UNDERPAID' END"
    )
    return (
        with_payment_totals(orders, staged["payment_stg"])
        .withColumn("difference", cast_to_total(expr("paid_value - order_value")))
        .select(
            "order_id",
            "order_value",
            "paid_value",
            "difference",
            mismatch_type.alias("verdict"),
        )
        .filter("verdict IS NOT NULL")
    )


def revenue_rollup(staged: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Roll up sales, freight and late rate by category and period (month, quarter, year), with totals for both.

    Each order belongs to one month, so exact order counts are additive over time, but not across categories. The
    all-category total is therefore computed per order, and longer periods are derived from the small monthly
    aggregate. Purchases outside the calendar range are included only in the 'all' period.
    """
    categories = staged_columns(staged, PRODUCTS, "category_name_english").toDF(
        "product_id", "category"
    )
    order_items = lookup_join(
        staged["order_item_stg"], categories, "product_id"
    ).fillna({"category": UNASSIGNED})
    order_totals = (
        also_under_all(order_items, "category")
        .groupBy("order_id", "category")
        .agg(
            count("*").alias("items"),
            F.sum("price").alias("price"),
            F.sum("freight_value").alias("freight"),
        )
    )
    month = when(
        day_of(PURCHASED_AT).between(CALENDAR_START, CALENDAR_END),
        truncate_to_month(PURCHASED_AT),
    )
    orders = with_delivery_status(staged["order_stg"], as_of).select(
        "order_id", month.alias("month"), "is_late"
    )
    monthly_totals = (
        order_totals.join(orders, "order_id")
        .groupBy("month", "category", "is_late")
        .agg(
            count("*").alias("orders"),
            *(F.sum(name).alias(name) for name in ("items", "price", "freight")),
        )
    )
    year = F.year("month").cast("string")
    periods = array(
        lit(ALL), year, concat(year, lit("-Q"), quarter("month")), month_label("month")
    )
    return (
        monthly_totals.withColumn("period", explode(array_compact(periods)))
        .groupBy("period", "category")
        .agg(
            F.sum("items").alias("item_count"),
            F.sum("orders").alias("order_count"),
            sum_money("price").alias("price_total"),
            sum_money("freight").alias("freight_total"),
            expr(
                "sum(items * is_late) / sum(items) FILTER (WHERE is_late IS NOT NULL) AS late_rate"
            ),
        )
    )


def daily_order_trend(staged: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Return daily order count and value, with rolling 28-day orders, exact distinct buyers and late rate.

    Each purchase date starts an interval that ends when it leaves the rolling window or at the buyer's next purchase
    date, whichever comes first. A buyer's intervals never overlap, so summing them gives the distinct buyer count.
    """
    purchase_date = col("day")
    expiry_date = col("day") + TRAILING_DAYS
    daily_buyer_totals = (
        purchases(staged, as_of)
        .withColumn("day", day_of("purchased_at"))
        .filter(
            purchase_date.between(
                CALENDAR_START - timedelta(TRAILING_DAYS), CALENDAR_END
            )
        )
        .groupBy("buyer_id", "day")
        .agg(
            count("*").alias("orders"),
            sum_money("order_value").alias("value"),
            F.sum("is_late").alias("late_orders"),
            count("is_late").alias("judged_orders"),
        )
    )
    next_purchase_date = lead("day").over(Window.partitionBy("buyer_id").orderBy("day"))
    intervals = (
        daily_buyer_totals.withColumn(
            "counts_until", least(expiry_date, next_purchase_date)
        )
        .groupBy("day", "counts_until")
        .agg(
            count("buyer_id").alias("buyers"),
            *(
                F.sum(name).alias(name)
                for name in ("orders", "value", "late_orders", "judged_orders")
            ),
        )
    )
    trend = daily_interval_totals(
        intervals,
        CALENDAR_START,
        CALENDAR_DAYS,
        order_count=WeightedInterval(purchase_date, purchase_date + 1, col("orders")),
        order_value=WeightedInterval(purchase_date, purchase_date + 1, col("value")),
        order_count_28d=WeightedInterval(purchase_date, expiry_date, col("orders")),
        buyer_count_28d=WeightedInterval(
            purchase_date, col("counts_until"), col("buyers")
        ),
        late=WeightedInterval(purchase_date, expiry_date, col("late_orders")),
        judged=WeightedInterval(purchase_date, expiry_date, col("judged_orders")),
    )
    output_cols = {
        "order_value": cast_to_total("order_value"),
        "late_rate_28d": try_divide("late", "judged"),
    }
    return trend.withColumns(output_cols).drop("late", "judged")


def weekday_sales(staged: Tables) -> DataFrame:
    """Return order count, value and mean orders per day by month and weekday, including days with no orders.

    The date dimension is extended as needed to cover every order that has a purchase date.
    """
    daily_totals = (
        with_item_totals(
            staged_columns(staged, ORDERS, PURCHASED_AT), staged["order_item_stg"]
        )
        .groupBy(day_of(PURCHASED_AT).alias("full_date"))
        .agg(count("*").alias("orders"), F.sum("order_value").alias("value"))
    )
    day_offset = datediff("full_date", lit(CALENDAR_START))
    min_offset = least(F.min(day_offset), lit(0))
    max_offset = greatest(F.max(day_offset), lit(CALENDAR_DAYS - 1))
    table = ScratchTable(
        daily_totals, "days", first=min_offset, count=max_offset - min_offset + 1
    )
    return (
        dim_date(
            daily_totals.sparkSession,
            CALENDAR_START + timedelta(table.measured["first"]),
            table.measured["count"],
        )
        .join(table.rows, "full_date", "left")
        .fillna({"orders": 0})
        .groupBy("year", "quarter", "month", "month_name", "day_of_week", "is_weekend")
        .agg(
            count("*").alias("day_count"),
            F.sum("orders").alias("order_count"),
            sum_money("value").alias("order_value"),
            avg("orders").alias("orders_per_day"),
        )
    )


def payment_mix(staged: Tables) -> DataFrame:
    """Return payment totals, instalments, order count and approval time per purchase month and payment method."""
    order_payments = (
        staged["payment_stg"]
        .groupBy("order_id", coalesce_unknown("payment_type").alias("payment_type"))
        .agg(
            count("*").alias("payments"),
            F.sum("payment_value").alias("paid"),
            F.sum("payment_installments").alias("installments"),
            count("payment_installments").alias("installment_plans"),
        )
    )
    approval_hours = when(
        col(APPROVED_AT) >= col(PURCHASED_AT),
        hours_between(col(PURCHASED_AT), col(APPROVED_AT)),
    )
    orders = staged_columns(staged, ORDERS, PURCHASED_AT, APPROVED_AT).filter(
        isnotnull(PURCHASED_AT)
    )
    orders = orders.select(
        "order_id",
        truncate_to_month(PURCHASED_AT).alias("purchase_month"),
        approval_hours.alias("approval_hours"),
    )
    return (
        lookup_join(order_payments, orders, "order_id", "inner")
        .groupBy("purchase_month", "payment_type")
        .agg(
            F.sum("payments").alias("payment_count"),
            sum_money("paid").alias("paid_value"),
            expr(
                "try_divide(sum(installments), sum(installment_plans)) AS mean_installments"
            ),
            count("*").alias("order_count"),
            avg("approval_hours").alias("mean_approval_hours"),
        )
    )
