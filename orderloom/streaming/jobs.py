"""Registry of streaming jobs by name. Each takes a Spark session and a source folder.

The source folder has one subfolder per raw table that a job reads, where that table's Parquet files land.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.entities import CUSTOMERS, ORDERS
from orderloom.streaming import feeds, state
from orderloom.streaming.increments import StreamJob, raw_stream

PAYMENT_FEED = "payment_feed"


def order_item_files(spark: SparkSession, source: str) -> StreamJob:
    """Ingest each <source>/<delivery>/order_items.csv that has a valid header, and record rejected files."""
    return feeds.file_ingest(spark, "order_item_raw", source)


def payment_feed(spark: SparkSession, source: str) -> StreamJob:
    """Append every new raw payment to the payment feed, unchanged and exactly once."""
    return feeds.change_feed(
        _source_stream(spark, source, "order_payment_raw"), PAYMENT_FEED
    )


def order_gate(spark: SparkSession, source: str) -> StreamJob:
    """Split raw orders into accepted and quarantined rows, and count both."""
    return feeds.quality_gate(ORDERS, _source_stream(spark, source, ORDERS.raw_table))


def customers(spark: SparkSession, source: str) -> StreamJob:
    """Track the latest version of each customer, regardless of arrival order."""
    return state.track_latest_versions(
        CUSTOMERS, _source_stream(spark, source, CUSTOMERS.raw_table)
    )


def zip_centroids(spark: SparkSession, source: str) -> StreamJob:
    """Update each zip prefix's centroid incrementally, without rereading earlier points."""
    return state.track_running_centroids(
        _source_stream(spark, source, "geolocation_raw")
    )


def orphan_products(spark: SparkSession, source: str) -> StreamJob:
    """Track when each product was first sold and first listed, to distinguish late-arriving from missing products."""
    return state.track_product_first_seen(
        _source_stream(spark, source, "order_item_raw"),
        _source_stream(spark, source, "product_raw"),
    )


def seller_revenue(spark: SparkSession, source: str) -> StreamJob:
    """Maintain running sales totals per seller, retracting amounts superseded by corrections."""
    return state.build_seller_totals_job(
        _source_stream(spark, source, "order_item_raw")
    )


def _source_stream(spark: SparkSession, source: str, table: str) -> DataFrame:
    return raw_stream(spark, table, f"{source}/{table}")


STREAM_JOBS: dict[str, Callable[[SparkSession, str], StreamJob]] = {
    job.__name__: job
    for job in (
        order_item_files,
        payment_feed,
        order_gate,
        customers,
        zip_centroids,
        orphan_products,
        seller_revenue,
    )
}
