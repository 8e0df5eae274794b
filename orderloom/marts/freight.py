"""Reports on freight cost relative to shipping distance."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr, when

from orderloom.functions.geo import haversine_km
from orderloom.functions.keys import coalesce_unknown
from orderloom.marts.dimensions import median_of_histogram
from orderloom.operators.ranks import exact_percentiles
from orderloom.plans.entities import ORDERS
from orderloom.plans.lines import order_lines, with_centroids
from orderloom.plans.orders import DEFAULT_AS_OF, with_delivery_status
from orderloom.plans.staging import staged_centroids, staged_columns
from orderloom.sources.scratch import materialize
from orderloom.tables import Tables

BAND_KM = 100
LANE = ("seller_state", "customer_state")


def build_shipments(staged: Tables, orders: DataFrame | None = None) -> DataFrame:
    """Return order lines with their lane and ``distance_km``, which is null if either endpoint has no centroid.

    Pass the staged ``orders`` to include order columns other than the ids.
    """
    if orders is None:
        orders = staged_columns(staged, ORDERS, "customer_id")
    is_same_zip = expr("seller_zip = customer_zip AND seller_place IS NOT NULL")
    distance = when(is_same_zip, 0.0).otherwise(
        haversine_km(col("seller_place"), col("customer_place"))
    )
    lane_cols = {state_col: coalesce_unknown(state_col) for state_col in LANE}
    lines = with_centroids(
        order_lines(staged, orders, with_states=True), staged_centroids(staged)
    )
    return lines.withColumns({**lane_cols, "distance_km": distance})


def shipment_distance(staged: Tables) -> DataFrame:
    """Return the lane, freight cost and distance of each order line."""
    return build_shipments(staged).select(
        "order_id", "order_item_id", "seller_id", *LANE, "freight_value", "distance_km"
    )


def freight_distance_bands(staged: Tables) -> DataFrame:
    """Return the mean freight cost and the overall and median freight per kilometre for each distance band."""
    lines = materialize(_bucket_lines_by_distance(staged).drop("seller_id"), "freight")
    totals = lines.groupBy("band_km").agg(
        count("*").alias("item_count"),
        avg("freight").alias("mean_freight"),
        _freight_per_km(),
    )
    return totals.join(
        exact_percentiles(lines, ["band_km"], "rate", median_freight_per_km=0.5),
        "band_km",
        "left",
    )


def freight_outlier_sellers(staged: Tables, factor: float = 2.0) -> DataFrame:
    """Return sellers whose freight per kilometre in a distance band exceeds ``factor`` times the band's median.

    The data has no carrier information, so the seller is used as a proxy.
    """
    lines = materialize(
        _bucket_lines_by_distance(staged).filter("distance_km > 0"), "freight"
    )
    # Safe to broadcast: there are at most 201 bands (half the Earth's circumference).
    medians = broadcast(exact_percentiles(lines, ["band_km"], "rate", band_median=0.5))
    return (
        lines.groupBy("seller_id", "band_km")
        .agg(count("*").alias("item_count"), _freight_per_km())
        .join(medians, "band_km")
        .filter(col("freight_per_km") > factor * col("band_median"))
        .select("seller_id", "band_km", "item_count", "freight_per_km", "band_median")
    )


def lane_performance(staged: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Summarize each state-to-state lane: line-level distance and freight, order-level delivery time and late rate."""
    sum_cols = ["item_count", "distance", "distances", "freight", "freights"]
    per_order = (
        build_shipments(staged, with_delivery_status(staged["order_stg"], as_of))
        .groupBy(*LANE, "order_id", "delivery_days_actual", "is_late")
        .agg(
            count("*").alias("item_count"),
            F.sum("distance_km").alias("distance"),
            count("distance_km").alias("distances"),
            F.sum("freight_value").alias("freight"),
            count("freight_value").alias("freights"),
        )
    )
    histogram = per_order.groupBy(*LANE, "delivery_days_actual").agg(
        count("*").alias("orders"),
        F.sum("is_late").alias("late_orders"),
        count("is_late").alias("judged_orders"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )
    return histogram.groupBy(*LANE).agg(
        F.sum("item_count").alias("item_count"),
        expr("try_divide(sum(distance), sum(distances)) AS mean_distance_km"),
        expr("try_divide(double(sum(freight)), sum(freights)) AS mean_freight"),
        F.sum("orders").alias("order_count"),
        median_of_histogram("delivery_days_actual", "orders").alias(
            "median_delivery_days"
        ),
        expr("try_divide(sum(late_orders), sum(judged_orders)) AS late_rate"),
    )


def _bucket_lines_by_distance(staged: Tables) -> DataFrame:
    return (
        build_shipments(staged)
        .filter(
            "seller_place IS NOT NULL AND customer_place IS NOT NULL AND freight_value IS NOT NULL"
        )
        .selectExpr(
            "seller_id",
            f"int(floor(distance_km / {BAND_KM}) * {BAND_KM}) AS band_km",
            "distance_km",
            "double(freight_value) AS freight",
            "try_divide(double(freight_value), distance_km) AS rate",
        )
    )


def _freight_per_km() -> Column:
    return expr("try_divide(sum(freight), sum(distance_km)) AS freight_per_km")
