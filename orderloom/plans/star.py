"""The star schema: five dimensions and three facts over the staging tables, each fact at its own grain."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_add,
    dayofweek,
    expr,
    lit,
    md5,
    month,
    monthname,
    quarter,
    struct,
    try_multiply,
    weekday,
    when,
    year,
)

from orderloom.functions.geo import haversine_km
from orderloom.functions.keys import UNKNOWN, date_key, surrogate_key
from orderloom.functions.times import date_literal
from orderloom.operators.joins import lookup_join
from orderloom.plans.entities import CUSTOMERS, SELLERS
from orderloom.plans.lines import PARTIES, order_lines, with_centroids
from orderloom.plans.orders import (
    APPROVED_AT,
    DEFAULT_AS_OF,
    DELIVERED,
    SHIPPED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    delivery_struct,
    with_delivery_status,
)
from orderloom.plans.staging import UNASSIGNED, staged_centroids, staged_columns
from orderloom.tables import LazyTables, Tables

CALENDAR_START = date(2016, 1, 1)
CALENDAR_DAYS = 1200
CALENDAR_END = CALENDAR_START + timedelta(CALENDAR_DAYS - 1)

# Maps each date key of the order-item fact to its source timestamp column.
DATE_KEYS = {
    "purchase_date_key": PURCHASED_AT,
    "approved_date_key": APPROVED_AT,
    "delivered_carrier_date_key": SHIPPED_AT,
    "estimated_delivery_date_key": ESTIMATED_DELIVERY_AT,
    "delivered_date_key": DELIVERED,
}
FACT_COLUMNS = (
    *(
        "order_item_key",
        "order_id",
        "order_item_id",
        "customer_key",
        "seller_key",
        "product_key",
        *DATE_KEYS,
    ),
    *(
        "price",
        "freight_value",
        "delivery_days_actual",
        "delivery_days_estimated",
        "is_late",
        "avg_distance_km",
    ),
)


def star_schema(
    spark: SparkSession, staged: Tables, as_of: datetime = DEFAULT_AS_OF
) -> Tables:
    """Return all eight relations, keyed by name and built lazily."""
    builders = {
        "dim_geography": lambda: dim_geography(staged),
        "dim_customer": lambda: dim_customer(staged),
        "dim_seller": lambda: dim_seller(staged),
        "dim_product": lambda: dim_product(staged),
        "dim_date": lambda: dim_date(spark),
        "fact_order_items": lambda: fact_order_items(staged, as_of),
        "fact_payments": lambda: fact_payments(staged),
        "fact_reviews": lambda: fact_reviews(staged),
    }
    return LazyTables(builders, lambda name: builders[name]())


def dim_geography(staged: Tables) -> DataFrame:
    """Return one row per zip prefix, plus an unknown member at (0, 0) for unmatched locations."""
    prefixes = staged["geolocation_stg"].select(
        "zip_code_prefix", "latitude", "longitude", "city", "state"
    )
    known_prefixes = prefixes.filter(col("zip_code_prefix") != UNKNOWN)
    dim_df = _with_unknown_member(known_prefixes, UNKNOWN, 0.0, 0.0, UNKNOWN, UNKNOWN)
    return dim_df.select(surrogate_key("zip_code_prefix").alias("geography_key"), "*")


def dim_customer(staged: Tables) -> DataFrame:
    """Return one row per checkout customer, with its unique customer ID and geography key."""
    customers = staged_columns(
        staged, CUSTOMERS, "customer_unique_id", "zip_code_prefix"
    )
    return _with_geography_key(customers, staged).select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        "customer_unique_id",
        "geography_key",
    )


def dim_seller(staged: Tables) -> DataFrame:
    """Return one row per seller, with its geography key."""
    return _with_geography_key(
        staged_columns(staged, SELLERS, "zip_code_prefix"), staged
    ).select(
        surrogate_key("seller_id").alias("seller_key"), "seller_id", "geography_key"
    )


def dim_product(staged: Tables) -> DataFrame:
    """Return one row per product with its package volume, plus an unknown member for products not in the catalog."""
    size_columns = ["product_length_cm", "product_height_cm", "product_width_cm"]
    products = staged["product_stg"].select(
        "product_id", "category_name_english", "product_weight_g", *size_columns
    )
    length, height, width = (col(column).cast("bigint") for column in size_columns)
    return _with_unknown_member(products, UNKNOWN, UNASSIGNED, 0, 0, 0, 0).select(
        surrogate_key("product_id").alias("product_key"),
        "*",
        try_multiply(length * height, width).alias("product_volume_cm3"),
    )


def dim_date(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    day_count: int = CALENDAR_DAYS,
) -> DataFrame:
    """Build the date dimension. ``day_of_week`` runs from 0 (Sunday) to 6 (Saturday)."""
    day = date_add(date_literal(start_date), col("id").cast("int"))
    return spark.range(day_count, numPartitions=1).select(
        date_key(day).alias("date_key"),
        day.alias("full_date"),
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        monthname(day).alias("month_name"),
        (dayofweek(day) - 1).alias("day_of_week"),
        (weekday(day) >= 5).alias("is_weekend"),
    )


def fact_order_items(staged: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Return one row per line of a staged order, with its keys, amounts, delivery metrics and shipping distance.

    A customer, seller or product missing from staging gets the placeholder key; dimension joins never add or drop rows.
    """
    return with_keys_and_distance(
        join_fact_sources(staged, as_of), staged_centroids(staged)
    ).selectExpr(*FACT_COLUMNS)


def fact_payments(staged: Tables) -> DataFrame:
    """Return one row per payment, including payments with no matching order."""
    return staged["payment_stg"].select(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    )


def fact_reviews(staged: Tables) -> DataFrame:
    """Return one row per review and order, with the date key of the day the review was requested."""
    review_date_key = date_key(col("review_creation_date")).alias("review_date_key")
    return staged["review_stg"].select(
        "review_id", "order_id", "review_score", review_date_key
    )


def join_fact_sources(staged: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Join the staging tables into order lines with fact values and the inputs for keys, distance and lateness."""
    orders = with_delivery_status(
        staged["order_stg"].filter("is_chronologically_valid"), as_of
    )
    return order_lines(staged, orders, with_catalog=True).select(
        *("order_id", "order_item_id", "price", "freight_value"),
        *(
            date_key(col(timestamp_column)).alias(key)
            for key, timestamp_column in DATE_KEYS.items()
        ),
        *("delivery_days_actual", "delivery_days_estimated", "is_late"),
        *(
            "customer_id",
            "has_customer",
            "customer_zip",
            "seller_id",
            "has_seller",
            "seller_zip",
        ),
        *("product_id", "has_product", delivery_struct().alias("delivery")),
    )


def with_keys_and_distance(lines: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add surrogate keys and shipping distance to the output of :func:`join_fact_sources`.

    Distance is measured between two members of the geography dimension, so an unknown location is treated as (0, 0).
    A line with no matching customer or seller gets a distance of 0. The freight marts leave such distances null.
    """
    unknown_location = struct(lit(0.0).alias("latitude"), lit(0.0).alias("longitude"))
    endpoints = [
        coalesce(f"{dim}_place", unknown_location) for dim in ("seller", "customer")
    ]
    needs_distance = expr(
        "has_customer AND has_seller AND NOT customer_zip <=> seller_zip"
    )
    columns = {
        "order_item_key": md5(concat("order_id", col("order_item_id").cast("string"))),
        **{
            f"{dim}_key": surrogate_key(when(col(f"has_{dim}"), col(f"{dim}_id")))
            for dim in PARTIES
        },
        "avg_distance_km": when(needs_distance, haversine_km(*endpoints)).otherwise(
            0.0
        ),
    }
    known_centroids = centroids.filter(col("zip_code_prefix") != UNKNOWN)
    return (
        with_centroids(lines, known_centroids)
        .withColumns(columns)
        .drop("customer_place", "seller_place")
    )


def _with_geography_key(df: DataFrame, staged: Tables) -> DataFrame:
    prefixes = staged_centroids(staged).selectExpr(
        "zip_code_prefix", "zip_code_prefix AS known_prefix"
    )
    return lookup_join(df, prefixes, "zip_code_prefix").withColumn(
        "geography_key", surrogate_key("known_prefix")
    )


def _with_unknown_member(dim_df: DataFrame, *values) -> DataFrame:
    return dim_df.union(
        dim_df.sparkSession.range(1, numPartitions=1).select(*map(lit, values))
    )
