"""Data-quality reports for the geolocation table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, max_by, struct, trim

from orderloom.functions.geo import offset_km
from orderloom.functions.text import weighted_mode
from orderloom.operators.joins import lookup_join
from orderloom.plans.entities import GEOLOCATION
from orderloom.plans.gates import accepted_rows
from orderloom.plans.staging import coordinate_sums
from orderloom.sources.scratch import materialize

# A point further than this from its centroid is an outlier.
OUTLIER_DISTANCE_KM = 50
# Minimum share of geolocation rows for a zip prefix to count as a hot key.
HOT_PREFIX_MIN_SHARE = 0.01


def coordinate_drift(geolocation_raw: DataFrame) -> DataFrame:
    """Measure the spread of each zip prefix's valid points around their centroid, and count their distinct states.

    The centroids are materialized first so that Spark knows their size and can broadcast them if they are small
    enough, which avoids shuffling the geolocation table.
    """
    points_df = accepted_rows(GEOLOCATION, geolocation_raw)
    means = [
        expr(f"sum({axis}_sum) / sum(point_count) AS {axis}")
        for axis in ("latitude", "longitude")
    ]
    centroids_df = (
        coordinate_sums(points_df, "state")
        .groupBy("zip_code_prefix")
        .agg(struct(*means).alias("centre"), count("state").alias("state_count"))
    )
    return (
        lookup_join(
            points_df, materialize(centroids_df, "centroids"), "zip_code_prefix"
        )
        .withColumn("km", offset_km(col("centre"), struct("latitude", "longitude")))
        .groupBy("zip_code_prefix")
        .agg(
            count("*").alias("point_count"),
            avg("km").alias("mean_offset_km"),
            F.max("km").alias("max_offset_km"),
            count_if(col("km") > OUTLIER_DISTANCE_KM).alias("stray_points"),
            F.max("state_count").alias("state_count"),
        )
    )


def state_conflicts(geolocation_raw: DataFrame) -> DataFrame:
    """Find zip prefixes whose staged state has fewer points than their most frequent state.

    Staging keeps the state that sorts last, so a single mistyped point can move a whole prefix to another state.
    """
    return (
        coordinate_sums(accepted_rows(GEOLOCATION, geolocation_raw), "state")
        .filter("state IS NOT NULL")
        .groupBy("zip_code_prefix")
        .agg(
            F.max("state").alias("staged_state"),
            max_by("point_count", "state").alias("staged_state_points"),
            weighted_mode("state", "point_count").alias("usual_state"),
            F.max("point_count").alias("usual_state_points"),
        )
        .filter("staged_state_points < usual_state_points")
    )


def hot_zip_prefixes(
    geolocation_raw: DataFrame, min_share: float = HOT_PREFIX_MIN_SHARE
) -> DataFrame:
    """Return the zip prefixes that account for at least ``min_share`` of the rows, with their row counts.

    Dashboards need only an estimate, but the counts are exact: partial aggregation emits one row per prefix per task,
    which costs no more than a frequent-items sketch and avoids merging all results in a single task.
    """
    counts_df = (
        geolocation_raw.filter("geolocation_zip_code_prefix IS NOT NULL")
        .groupBy(trim("geolocation_zip_code_prefix").alias("zip_code_prefix"))
        .agg(count("*").alias("approx_rows"))
    )
    total_rows = counts_df.select(F.sum("approx_rows")).scalar()
    return counts_df.filter(col("approx_rows") / total_rows >= min_share)
