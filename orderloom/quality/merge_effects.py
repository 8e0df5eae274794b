"""Reports on the side effects of the daily merge rules.

The merge updates only two order columns, lets any later batch overwrite them, and replaces centroids instead of
averaging across batches. These reports derive the effects from the raw history without running the merge.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    nullif,
    struct,
)

from orderloom.functions.geo import offset_km
from orderloom.functions.keys import coalesce_unknown
from orderloom.functions.times import day_of
from orderloom.operators.versions import select_latest_versions
from orderloom.plans.entities import GEOLOCATION, ORDERS
from orderloom.plans.gates import accepted_rows
from orderloom.plans.orders import DELIVERED

# The statuses of a successful order, in lifecycle order.
STATUS_SEQUENCE = (
    "CREATED",
    "APPROVED",
    "PROCESSING",
    "INVOICED",
    "SHIPPED",
    "DELIVERED",
)

_ORDER_VALUES = [field.name for field in ORDERS.raw_fields if field not in ORDERS.key]


def stale_order_columns(order_raw: DataFrame) -> DataFrame:
    """Find merged order values that differ from the latest batch because the merge never updates them.

    Insert-only columns keep the value from the order's first batch, so comparing the first and last batch is enough.
    """
    insert_only_columns = [
        name for name in _ORDER_VALUES if name not in ORDERS.updated_names
    ]
    version = struct("batch_date", *insert_only_columns)
    stack_args = ", ".join(
        f"'{name}', CASE WHEN stored.{name} <=> latest.{name} THEN NULL WHEN stored.{name} IS NULL THEN 'NEVER_FILLED' "
        f"WHEN latest.{name} IS NULL THEN 'WITHDRAWN' ELSE 'OUTDATED' END"
        for name in insert_only_columns
    )
    return (
        _daily_orders(order_raw)
        .groupBy("order_id")
        .agg(F.min(version).alias("stored"), F.max(version).alias("latest"))
        .selectExpr(
            "order_id",
            f"stack({len(insert_only_columns)}, {stack_args}) AS (column_name, stale_kind)",
            "latest.batch_date AS processed_date",
        )
        .filter("stale_kind IS NOT NULL")
    )


def order_status_changes(order_raw: DataFrame) -> DataFrame:
    """Count the updates per status transition, and how many of them overwrote a delivery time with null.

    ``is_backward`` flags transitions that go against :data:`STATUS_SEQUENCE`, as when the source sends updates out
    of order. The window processes at most one row per order and load date.
    """
    order_window = Window.partitionBy("order_id").orderBy("batch_date")

    def get_status_rank(column: str) -> Column:
        return nullif(array_position(lit(list(STATUS_SEQUENCE)), col(column)), lit(0))

    return (
        _daily_orders(order_raw)
        .withColumn("stored", lag(struct("order_status", DELIVERED)).over(order_window))
        .filter("stored IS NOT NULL")
        .groupBy(
            coalesce_unknown("stored.order_status").alias("from_status"),
            coalesce_unknown("order_status").alias("to_status"),
        )
        .agg(
            count("*").alias("update_count"),
            count_if(isnotnull(f"stored.{DELIVERED}") & isnull(DELIVERED)).alias(
                "deliveries_erased"
            ),
        )
        .withColumn(
            "is_backward",
            coalesce(
                get_status_rank("to_status") < get_status_rank("from_status"),
                lit(False),
            ),
        )
    )


def centroid_shifts(geolocation_raw: DataFrame) -> DataFrame:
    """Measure the distance from each zip prefix's merged centroid (latest batch only) to its overall centroid."""
    axes = ("latitude", "longitude")
    batch_centroid = struct(
        "batch_date", "points", *(expr(f"{axis} / points AS {axis}") for axis in axes)
    )
    overall_centroid = struct(
        *(expr(f"sum({axis}) / sum(points) AS {axis}") for axis in axes)
    )
    return (
        accepted_rows(GEOLOCATION, geolocation_raw)
        .groupBy("zip_code_prefix", day_of("loaded_at").alias("batch_date"))
        .agg(count("*").alias("points"), *(F.sum(axis).alias(axis) for axis in axes))
        .groupBy("zip_code_prefix")
        .agg(
            F.sum("points").alias("point_count"),
            F.max(batch_centroid).alias("merged"),
            overall_centroid.alias("overall"),
        )
        .select(
            "zip_code_prefix",
            "point_count",
            col("merged.batch_date").alias("processed_date"),
            col("merged.points").alias("merged_points"),
            offset_km(col("overall"), col("merged")).alias("shift_km"),
        )
    )


def _daily_orders(order_raw: DataFrame) -> DataFrame:
    """Return the latest valid version of each order per load date."""
    versions_df = accepted_rows(ORDERS, order_raw).withColumn(
        "batch_date", day_of("loaded_at")
    )
    return select_latest_versions(
        versions_df, ["order_id", "batch_date"], ORDERS.newest_by, _ORDER_VALUES
    )
