"""Stateful streaming jobs that aggregate rows into keyed tables.

Every aggregation is associative and commutative, so results do not depend on arrival order or micro-batch size.
Aggregations over unbounded key sets use Spark's state store. Zip prefixes and sellers have low enough cardinality
to be merged directly into their tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    isnull,
    max_by,
    struct,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from orderloom.functions.keys import coalesce_unknown
from orderloom.functions.money import TOTAL_TYPE, sum_money
from orderloom.functions.text import clean_id
from orderloom.operators.joins import prefilter_by_join_keys
from orderloom.operators.upsert import sum_rule, combine_rule
from orderloom.plans.entities import GEOLOCATION, ORDER_ITEMS, Entity
from orderloom.plans.gates import accepted_rows
from orderloom.plans.staging import (
    COORDINATE_SUMS,
    centroids,
    coordinate_sums_with_city_state,
)
from orderloom.plans.winners import latest_per_key
from orderloom.sources.scratch import ScratchTable
from orderloom.sources.zone import Transaction
from orderloom.streaming.increments import (
    BATCH_NUMBER,
    StreamJob,
    changes_table,
    current_rows,
    merge_stream_into,
    log_changes,
    with_batch_number,
)
from orderloom.tables import Tables

ZIP_CENTROIDS = "zip_centroids"
PRODUCT_FIRST_SEEN = "product_sightings"
SELLER_TOTALS = "seller_totals"

_SELLER_TOTAL_INPUTS = ("seller_id", "price", "freight_value")
_ORDER_ITEM_CHANGES = changes_table(ORDER_ITEMS.table)
# In a stream, current_timestamp() is fixed per micro-batch and keeps its value if the batch is replayed.
_WAS_SEEN_BEFORE = "first_seen < last_seen"


def track_latest_versions(entity: Entity, stream_df: DataFrame) -> StreamJob:
    """Track the latest version of each entity key. Read the result with :func:`current_versions`.

    Unlike in the daily merge, a late-arriving older version does not overwrite a newer one.
    """
    return log_changes(entity.table, latest_per_key(entity, stream_df))


def current_versions(entity: Entity, tables: Tables) -> DataFrame:
    """Return the latest version of each key, with its ``loaded_at`` and ``version_count``."""
    return current_rows(tables, entity.table, entity.key_names)


def track_running_centroids(points_df: DataFrame) -> StreamJob:
    """Maintain each zip prefix's centroid over all raw points so far, along with its running coordinate sums."""
    axes = ("latitude", "longitude")
    means = {
        axis: f"(old.{axis}_sum + new.{axis}_sum) / (old.point_count + new.point_count)"
        for axis in axes
    }
    on_match = (
        sum_rule(COORDINATE_SUMS) | means | combine_rule("greatest", ["city", "state"])
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        sums_df = coordinate_sums_with_city_state(accepted_rows(GEOLOCATION, batch_df))
        return centroids(sums_df, "city", "state", *COORDINATE_SUMS)

    return merge_stream_into(
        ZIP_CENTROIDS, points_df, aggregate_batch, GEOLOCATION.key_names, on_match
    )


def zip_centroids(tables: Tables) -> DataFrame:
    """Return the current centroids without the coordinate sum columns."""
    return tables[ZIP_CENTROIDS].drop("latitude_sum", "longitude_sum")


def track_product_first_seen(items_df: DataFrame, products_df: DataFrame) -> StreamJob:
    """Track when each product ID was first sold and first listed, as either of the two raw streams advances.

    The ``status`` column is ON_TIME (listed by the day of the first sale), LATE, or MISSING (not yet listed).
    """
    sold_df = items_df.selectExpr("product_id", "loaded_at AS sold_at")
    listed_df = products_df.selectExpr("product_id", "loaded_at AS listed_at")
    status = (
        when(isnull("first_product_at"), "MISSING")
        .when(expr("date(first_product_at) > date(first_item_at)"), "LATE")
        .otherwise("ON_TIME")
    )
    first_seen_df = (
        sold_df.unionByName(listed_df, allowMissingColumns=True)
        .filter("product_id IS NOT NULL")
        .groupBy(clean_id(col("product_id")).alias("product_id"))
        .agg(
            count("sold_at").alias("item_rows"),
            F.min("sold_at").alias("first_item_at"),
            F.min("listed_at").alias("first_product_at"),
        )
    )
    return log_changes(PRODUCT_FIRST_SEEN, first_seen_df.withColumn("status", status))


def get_product_orphan_status(tables: Tables) -> DataFrame:
    """Return the current status of each product that has been sold."""
    return current_rows(tables, PRODUCT_FIRST_SEEN, ["product_id"]).filter(
        "item_rows > 0"
    )


def build_seller_totals_job(items_df: DataFrame) -> StreamJob:
    """Build a job that maintains running sales totals per seller from raw order items.

    For each item updated in a micro-batch, the latest version is added and the previous one is retracted, possibly
    from another seller, so totals are never fully recomputed. Applied versions are stored in a changelog, which is
    read only for corrections and only as far back as when the corrected items were first seen.
    """
    latest_items_df = latest_per_key(
        ORDER_ITEMS, items_df, seen_at=unix_millis(current_timestamp())
    )
    totals_ddl = (
        f"item_count bigint, price_total {TOTAL_TYPE}, freight_total {TOTAL_TYPE}"
    )
    schema = StructType.fromDDL(f"seller_id string, {totals_ddl}")

    def process_batch(changes_df: DataFrame, transaction: Transaction) -> None:
        known_since = when(expr(_WAS_SEEN_BEFORE), col("first_seen"))
        with ScratchTable(
            changes_df, "lines", known=count(known_since), since=F.min(known_since)
        ) as staged:
            deltas_df = staged.rows.selectExpr("1 AS sign", *_SELLER_TOTAL_INPUTS)
            if staged.measured["known"]:
                deltas_df = deltas_df.union(
                    _get_previous_bookings(transaction, staged).selectExpr(
                        "-1 AS sign", *_SELLER_TOTAL_INPUTS
                    )
                )
            transaction.merge(
                SELLER_TOTALS,
                _aggregate_by_seller(deltas_df),
                ["seller_id"],
                sum_rule(schema.names[1:]),
            )
            transaction.extend(
                _ORDER_ITEM_CHANGES,
                with_batch_number(staged.rows, transaction.progress[SELLER_TOTALS] + 1),
            )

    schemas = {
        SELLER_TOTALS: schema,
        _ORDER_ITEM_CHANGES: with_batch_number(latest_items_df, 0).schema,
    }
    return StreamJob(SELLER_TOTALS, latest_items_df, schemas, process_batch)


def get_seller_revenue(tables: Tables) -> DataFrame:
    """Return the running totals of sellers that currently have at least one order item."""
    return tables[SELLER_TOTALS].filter("item_count > 0")


def _get_previous_bookings(transaction: Transaction, staged: ScratchTable) -> DataFrame:
    """Return the last applied version of each updated order item. Parquet statistics let the scan skip older files."""
    keys = ORDER_ITEMS.key_names
    corrections_df = staged.rows.filter(_WAS_SEEN_BEFORE)
    recent_df = transaction[_ORDER_ITEM_CHANGES].filter(
        col("last_seen") >= staged.measured["since"]
    )
    versions_df = prefilter_by_join_keys(
        recent_df, corrections_df, keys, staged.measured["known"]
    ).join(corrections_df, keys, "left_semi")
    return (
        versions_df.groupBy(*keys)
        .agg(max_by(struct(*_SELLER_TOTAL_INPUTS), BATCH_NUMBER).alias("last"))
        .select("last.*")
    )


def _aggregate_by_seller(deltas_df: DataFrame) -> DataFrame:
    return deltas_df.groupBy(coalesce_unknown("seller_id").alias("seller_id")).agg(
        F.sum("sign").alias("item_count"),
        sum_money(expr("sign * price")).alias("price_total"),
        sum_money(expr("sign * freight_value")).alias("freight_total"),
    )
