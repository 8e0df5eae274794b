"""Review scores by delivery performance. Each order counts once, regardless of its number of items or reviews."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, greatest, lag, least, lit, when

from orderloom.functions.money import cast_to_total
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranks import with_descending_rank
from orderloom.plans.orders import (
    DEFAULT_AS_OF,
    LOW_SCORE,
    review_scores,
    with_delivery_status,
)
from orderloom.sources.scratch import materialize
from orderloom.tables import Tables

MAX_BUCKET_DAYS = 15

# Differences below this tolerance are floating-point error caused by summation order.
_ROUNDING_TOLERANCE = 1e-12


def delay_satisfaction(staged: Tables) -> DataFrame:
    """Return the mean score, low-score share and score change from the previous bucket per day of delay.

    Delays are clipped to ``MAX_BUCKET_DAYS`` in both directions.
    """
    bucket = greatest(least("delay_days", lit(MAX_BUCKET_DAYS)), lit(-MAX_BUCKET_DAYS))
    return (
        _get_reviewed_deliveries(staged)
        .groupBy(bucket.alias("delay_bucket"))
        .agg(
            count("*").alias("order_count"),
            avg("mean_score").alias("mean_score"),
            avg((col("mean_score") <= LOW_SCORE).cast("int")).alias("low_score_share"),
        )
        .withColumn(
            "score_change",
            col("mean_score") - lag("mean_score").over(Window.orderBy("delay_bucket")),
        )
    )


def delay_tipping_point(staged: Tables) -> DataFrame:
    """Return candidate delay thresholds, flagging the one that best separates higher from lower review scores.

    The best split maximises between-group variance among those where scores drop above the threshold. Orders are
    pre-aggregated, so the windows process one row per day of delay.
    """
    cumulative_window = Window.orderBy("delay_days")
    above_threshold_window = Window.orderBy(desc("delay_days")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = (
        _get_reviewed_deliveries(staged)
        .groupBy("delay_days")
        .agg(count("*").alias("orders"), F.sum("mean_score").alias("scores"))
        .select(
            col("delay_days").alias("threshold_days"),
            F.sum("orders").over(cumulative_window).alias("orders_within"),
            F.sum("orders").over(above_threshold_window).alias("orders_beyond"),
            (
                F.sum("scores").over(cumulative_window)
                / F.sum("orders").over(cumulative_window)
            ).alias("score_within"),
            (
                F.sum("scores").over(above_threshold_window)
                / F.sum("orders").over(above_threshold_window)
            ).alias("score_beyond"),
        )
        .filter("orders_beyond IS NOT NULL")
    )
    score_drop = col("score_within") - col("score_beyond")
    separation = when(
        score_drop > _ROUNDING_TOLERANCE,
        score_drop * score_drop * col("orders_within") * col("orders_beyond"),
    )
    global_window = Window.partitionBy()
    min_best_threshold = F.min(when(col("is_best"), col("threshold_days"))).over(
        global_window
    )
    return (
        splits.withColumn(
            "is_best",
            separation
            >= F.max(separation).over(global_window) * (1 - _ROUNDING_TOLERANCE),
        )
        .withColumn(
            "is_tipping_point", min_best_threshold.eqNullSafe(col("threshold_days"))
        )
        .drop("is_best")
    )


def seller_scorecard(staged: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Return all staged sellers ranked by sales, with the late rate and mean review score of their orders."""
    orders = with_delivery_status(staged["order_stg"], as_of).select(
        "order_id", "is_late"
    )
    orders = orders.join(review_scores(staged["review_stg"]), "order_id", "left")
    seller_order_totals = (
        staged["order_item_stg"]
        .groupBy("seller_id", "order_id")
        .agg(count("*").alias("item_count"), F.sum("price").alias("sales_value"))
    )
    seller_metrics = (
        lookup_join(seller_order_totals, orders, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            F.sum("item_count").alias("item_count"),
            count("*").alias("order_count"),
            F.sum("sales_value").alias("sales_value"),
            avg("is_late").alias("late_rate"),
            avg("mean_score").alias("mean_score"),
        )
    )
    sellers = (
        staged["seller_stg"]
        .select("seller_id")
        .join(seller_metrics, "seller_id", "left")
        .fillna(0, ["item_count", "order_count"])
        .withColumn("sales_value", cast_to_total("sales_value"))
    )
    return with_descending_rank(
        materialize(sellers, "sellers"), "sales_value", "sales_rank"
    )


def _get_reviewed_deliveries(staged: Tables) -> DataFrame:
    delays = (
        with_delivery_status(staged["order_stg"])
        .select("order_id", "delay_days")
        .filter("delay_days IS NOT NULL")
    )
    return delays.join(review_scores(staged["review_stg"]), "order_id")
