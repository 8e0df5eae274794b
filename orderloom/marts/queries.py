"""Entry points for the business reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.marts import buyers, freight, fulfilment, revenue, satisfaction
from orderloom.plans.orders import DEFAULT_AS_OF
from orderloom.plans.staging import open_staged
from orderloom.sources.raw import open_raw


def fulfilment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly duration statistics for the approval, handling and transit stages."""
    return fulfilment.fulfilment_funnel(open_staged(spark, data_dir))


def late_order_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage that most exceeded its median duration for each late delivery."""
    return fulfilment.late_order_bottlenecks(open_staged(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of open orders by stage, plus the number of overdue orders."""
    return fulfilment.open_order_backlog(open_staged(spark, data_dir))


def seller_handoff_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's rate of carrier handoffs after the shipping deadline."""
    return fulfilment.seller_handoff_compliance(
        open_staged(spark, data_dir), open_raw(spark, data_dir)
    )


def promise_calibration(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each state's promised delivery days with the days needed for a 90% on-time rate."""
    return fulfilment.promise_calibration(open_staged(spark, data_dir), as_of)


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate delivery-time percentiles per customer state and overall."""
    return fulfilment.approx_delivery_percentiles(open_staged(spark, data_dir))


def shipment_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order item's route and distance. The distance is null if either location is unknown."""
    return freight.shipment_distance(open_staged(spark, data_dir))


def freight_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight cost by distance band."""
    return freight.freight_distance_bands(open_staged(spark, data_dir))


def freight_outlier_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers whose freight per kilometre is more than twice the baseline for the distance."""
    return freight.freight_outlier_sellers(open_staged(spark, data_dir))


def lane_performance(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return cost, speed and late rate per shipping lane (seller state to customer state)."""
    return freight.lane_performance(open_staged(spark, data_dir), as_of)


def seller_scorecard(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return sellers ranked by sales, with their late rate and mean review score."""
    return satisfaction.seller_scorecard(open_staged(spark, data_dir), as_of)


def delay_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review score statistics by days of delivery delay."""
    return satisfaction.delay_satisfaction(open_staged(spark, data_dir))


def delay_tipping_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate delay thresholds, flagging the one that best separates higher from lower review scores."""
    return satisfaction.delay_tipping_point(open_staged(spark, data_dir))


def buyer_lifetime_value(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each unique buyer's orders and spend across their per-checkout customer IDs."""
    return buyers.buyer_lifetime_value(open_staged(spark, data_dir), as_of)


def first_order_impact(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compare repeat purchases and lifetime value between buyers with late and on-time first orders."""
    return buyers.first_order_impact(open_staged(spark, data_dir), as_of)


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repeat purchase rate and time to reorder, by state and overall."""
    return buyers.repeat_purchase_rate(open_staged(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention for each monthly buyer cohort by months since the first order."""
    return buyers.cohort_retention(open_staged(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct buyer counts by month and state, with deduplicated totals."""
    return buyers.approx_distinct_buyers(open_staged(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payments do not match their item prices plus freight."""
    return revenue.revenue_reconciliation(open_staged(spark, data_dir))


def revenue_rollup(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Roll up sales, freight and late rate by month, quarter, year and category, with totals."""
    return revenue.revenue_rollup(open_staged(spark, data_dir), as_of)


def daily_order_trend(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return daily orders and revenue, with rolling 28-day orders, distinct buyers and late rate."""
    return revenue.daily_order_trend(open_staged(spark, data_dir), as_of)


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and value by month and day of week, using the date dimension."""
    return revenue.weekday_sales(open_staged(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment totals, instalments and approval time by month and payment method."""
    return revenue.payment_mix(open_staged(spark, data_dir))
