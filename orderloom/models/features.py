"""Order-level model features, grouped by when they become available."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from orderloom.functions.geo import haversine_km
from orderloom.functions.times import hours_between
from orderloom.models.learning import Features
from orderloom.operators.joins import lookup_join
from orderloom.plans.lines import addresses, with_centroids
from orderloom.plans.orders import (
    DEFAULT_AS_OF,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    review_scores,
    with_delivery_status,
)
from orderloom.plans.staging import staged_centroids
from orderloom.tables import Tables


def _clipped_log1p_sql(column: str, upper_bound: float) -> str:
    """Return SQL for log1p of ``column`` clipped to [0, ``upper_bound``], so data entry errors cannot dominate a fit."""
    return f"log1p(CASE WHEN {column} < 0 THEN 0 WHEN {column} > {upper_bound} THEN {upper_bound} ELSE {column} END)"


CHECKOUT_FEATURES = Features(
    numbers=(
        _clipped_log1p_sql("promised_days", 60),
        _clipped_log1p_sql("distance_km", 5000),
        "sqrt(distance_km)",
        _clipped_log1p_sql("item_count", 20),
        _clipped_log1p_sql("order_value", 10_000),
        _clipped_log1p_sql("freight_value", 1000),
        _clipped_log1p_sql("weight_g", 100_000),
    ),
    categories=("seller_id", "customer_zip", "customer_state"),
)
DELIVERY_FEATURES = Features(
    numbers=(
        "is_late",
        "int(delivery_days_actual IS NULL)",
        _clipped_log1p_sql("delivery_days_actual", 60),
        _clipped_log1p_sql("delay_days", 30),
        _clipped_log1p_sql("-delay_days", 30),
    ),
    categories=("order_status",),
)
REVIEW_FEATURES = Features(numbers=("mean_score", "int(mean_score IS NULL)"))
BASKET_FEATURES = Features(
    numbers=(
        _clipped_log1p_sql("item_count", 20),
        _clipped_log1p_sql("order_value", 10_000),
    ),
    categories=("category",),
)


def build_order_profiles(staged: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Enrich every staged order with buyer, basket, delivery and review attributes, leaving missing ones null.

    The order's seller and category are taken from its highest-priced item.
    """
    highest_priced_item = F.max(struct("price", "seller_id", "category_name_english"))
    baskets = (
        lookup_join(staged["order_item_stg"], staged["product_stg"], "product_id")
        .groupBy("order_id")
        .agg(
            count("*").alias("item_count"),
            expr("sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS order_value"),
            F.sum("freight_value").alias("freight_value"),
            F.sum("product_weight_g").alias("weight_g"),
            highest_priced_item["seller_id"].alias("seller_id"),
            highest_priced_item["category_name_english"].alias("category"),
        )
    )
    customers = staged["customer_stg"].selectExpr(
        "customer_id",
        "customer_unique_id AS buyer_id",
        "zip_code_prefix AS customer_zip",
        "state AS customer_state",
    )
    orders = (
        with_delivery_status(staged["order_stg"], as_of)
        .join(baskets, "order_id", "left")
        .join(review_scores(staged["review_stg"]), "order_id", "left")
    )
    promised_days = hours_between(col(PURCHASED_AT), col(ESTIMATED_DELIVERY_AT)) / 24
    return lookup_join(orders, customers, "customer_id").withColumns(
        {"purchased_at": col(PURCHASED_AT), "promised_days": promised_days}
    )


def with_distance(profiles: DataFrame, staged: Tables) -> DataFrame:
    """Add the seller-to-customer ``distance_km`` to each order, or null if either location is unknown."""
    geocoded_profiles = with_centroids(
        lookup_join(profiles, addresses(staged, "seller"), "seller_id"),
        staged_centroids(staged),
    )
    return geocoded_profiles.withColumn(
        "distance_km", haversine_km(col("seller_place"), col("customer_place"))
    )
