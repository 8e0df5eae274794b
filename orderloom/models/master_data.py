"""Master data models that extend staging: identity resolution, address history and more robust geolocation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    left,
    lit,
    struct,
)

from orderloom.functions.times import day_of
from orderloom.operators.components import connected_components
from orderloom.operators.geometric_median import geometric_medians
from orderloom.operators.joins import lookup_join
from orderloom.operators.versions import select_latest_versions
from orderloom.plans.entities import CUSTOMERS, GEOLOCATION, SELLERS
from orderloom.plans.gates import accepted_rows
from orderloom.plans.staging import staged_centroids
from orderloom.sources.scratch import materialize
from orderloom.tables import Tables, union_all

# Length of a zip prefix. Prefixes that share more leading digits are geographically closer.
ZIP_DIGITS = 5


def buyer_identity_groups(customer_raw: DataFrame) -> DataFrame:
    """Assign each permanent buyer id to a group of ids linked directly or transitively by shared checkouts.

    An account merge resends a checkout under a different buyer, so superseded versions are included. Each buyer is
    linked only to the checkout's smallest buyer id (its anchor), which keeps the number of edges linear.
    """
    checkout_buyers = (
        accepted_rows(CUSTOMERS, customer_raw)
        .filter("customer_id <> '' AND customer_unique_id <> ''")
        .selectExpr("customer_id", "customer_unique_id AS node")
        .distinct()
    )
    anchors = checkout_buyers.groupBy("customer_id").agg(F.min("node").alias("anchor"))
    # Count only the anchor row so that each checkout is counted once.
    checkout_count = expr("count_if(node = anchor) AS checkouts")
    edges = materialize(
        lookup_join(checkout_buyers, anchors, "customer_id")
        .groupBy("node", "anchor")
        .agg(checkout_count),
        "links",
    )
    components = connected_components(edges.selectExpr("node AS a", "anchor AS b"))
    buyers = (
        edges.groupBy("node")
        .agg(F.sum("checkouts").alias("checkouts"))
        .join(materialize(components, "components"), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    groups = buyers.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("checkouts").alias("checkout_count"),
    )
    return lookup_join(buyers, groups, "component").selectExpr(
        "node AS customer_unique_id", "group_id", "group_size", "checkout_count"
    )


def zip_robust_centres(geolocation_raw: DataFrame) -> DataFrame:
    """Return the geometric median of each zip prefix's accepted points and their mean distance from it, in degrees."""
    points = accepted_rows(GEOLOCATION, geolocation_raw)
    points = materialize(
        points.selectExpr("zip_code_prefix AS key", "longitude AS x", "latitude AS y"),
        "points",
    )
    return geometric_medians(points).selectExpr(
        "key AS zip_code_prefix",
        "point_count",
        "y AS latitude",
        "x AS longitude",
        "mean_distance AS mean_offset_deg",
    )


def zip_fallback_places(staged: Tables) -> DataFrame:
    """Impute coordinates for each customer or seller zip prefix that has no centroid.

    The estimate is the mean of the centroids that share the most leading digits with the prefix, or null if none
    shares the first digit. The fact table defaults these addresses to (0, 0), which is thousands of kilometres off.
    """
    centroids = materialize(staged_centroids(staged), "places")
    addresses = union_all(
        staged[table].select("zip_code_prefix")
        for table in (CUSTOMERS.table, SELLERS.table)
    )
    unmatched_prefixes = (
        addresses.dropna()
        .groupBy("zip_code_prefix")
        .agg(count("*").alias("address_count"))
        .join(centroids, "zip_code_prefix", "left_anti")
    )
    area_estimates = (
        _explode_zip_areas(
            centroids.filter(col("zip_code_prefix").rlike(rf"^\d{{{ZIP_DIGITS}}}\z"))
        )
        .groupBy("area")
        .agg(
            count("*").alias("neighbours"),
            *(avg(axis).alias(axis) for axis in ("latitude", "longitude")),
        )
        .selectExpr(
            "area",
            "struct(length(area) AS shared_digits, neighbours, latitude, longitude) AS estimate",
        )
    )
    return (
        lookup_join(_explode_zip_areas(unmatched_prefixes), area_estimates, "area")
        .groupBy("zip_code_prefix", "address_count")
        .agg(F.max("estimate").alias("nearest"))
        .select("zip_code_prefix", "address_count", "nearest.*")
    )


def seller_address_history(seller_raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of staged seller addresses, from ``valid_from`` to ``valid_to`` (exclusive).

    The daily merge overwrites addresses, so distances for old orders use the seller's current location. The current
    address has a null ``valid_to``. The window functions process at most one row per seller and load date.
    """
    address = struct(*SELLERS.attribute_names)
    seller_window = Window.partitionBy("seller_id").orderBy("valid_from")
    versions = accepted_rows(SELLERS, seller_raw).withColumn(
        "valid_from", day_of("loaded_at")
    )
    return (
        select_latest_versions(
            versions,
            ["seller_id", "valid_from"],
            SELLERS.newest_by,
            SELLERS.attribute_names,
        )
        .withColumn(
            "is_unchanged", lag(address).over(seller_window).eqNullSafe(address)
        )
        .filter("NOT is_unchanged")
        .withColumn("valid_to", lead("valid_from").over(seller_window))
        .select("seller_id", "valid_from", "valid_to", *SELLERS.attribute_names)
    )


def _explode_zip_areas(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``area`` of its zip prefix: the first digit, the first two, and so on."""
    areas = [
        left("zip_code_prefix", lit(digits)) for digits in range(1, ZIP_DIGITS + 1)
    ]
    return df.withColumn("area", explode(array(*areas)))
