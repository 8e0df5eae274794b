"""Entry points for staging, merging and the star schema. Jobs write their output to new scratch folders."""

from dataclasses import astuple
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.times import utc_today
from orderloom.plans import entities, orders, staging, star
from orderloom.plans.audit import AUDIT_LOG
from orderloom.plans.backfill import backfill
from orderloom.plans.batch import iter_daily_batches, run_batch, run_daily_batches
from orderloom.plans.live import publish_live_star, set_as_of_date
from orderloom.plans.merge import (
    with_merge_action,
    merge_period,
    rebuild_table,
    write_staging_tables,
)
from orderloom.plans.orders import DEFAULT_AS_OF
from orderloom.plans.platform import QUALITY_ZONE, publish_stored_tables
from orderloom.plans.publish import control_totals, publish_views, staging_totals
from orderloom.plans.recovery import simulate_staging_recovery
from orderloom.plans.refresh import FACT_SOURCES, fact_with_changes, refresh_fact
from orderloom.plans.staging import open_staged
from orderloom.quality.integrity import log_orphan_counts
from orderloom.sources.raw import open_raw
from orderloom.sources.schemas import TRANSLATIONS
from orderloom.sources.scratch import freeing_shuffles, scratch_folder, scratch_zone
from orderloom.sources.zone import Zone
from orderloom.tables import create_local_dataframe


def category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one English name per normalized product category."""
    return staging.category_lookup(open_raw(spark, data_dir)[TRANSLATIONS])


def stage_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one centroid per zip prefix, from the points inside the country."""
    return _stage(spark, data_dir, entities.GEOLOCATION)


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed version of each order, excluding those whose delivery time precedes their purchase time."""
    return _stage(spark, data_dir, entities.ORDERS)


def stage_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each order line, with negative amounts clamped to zero."""
    return _stage(spark, data_dir, entities.ORDER_ITEMS)


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each checkout customer."""
    return _stage(spark, data_dir, entities.CUSTOMERS)


def stage_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each seller."""
    return _stage(spark, data_dir, entities.SELLERS)


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each product, with its category in English."""
    return _stage(spark, data_dir, entities.PRODUCTS)


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each payment."""
    return _stage(spark, data_dir, entities.PAYMENTS)


def stage_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest answer for each review and order."""
    return _stage(spark, data_dir, entities.REVIEWS)


def merge_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's centroids, overwriting the stored values rather than averaging with them."""
    return _merge_daily(spark, data_dir, entities.GEOLOCATION)


def merge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's orders, updating only the status and delivery time of existing ones."""
    return _merge_daily(spark, data_dir, entities.ORDERS)


def merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's customers, overwriting the address and unique customer ID of existing ones."""
    return _merge_daily(spark, data_dir, entities.CUSTOMERS)


def merge_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's sellers, overwriting the address of existing ones."""
    return _merge_daily(spark, data_dir, entities.SELLERS)


def merge_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's products, using the category translations as of that day."""
    return _merge_daily(spark, data_dir, entities.PRODUCTS)


def merge_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's reviews, overwriting the score and timestamps of existing ones."""
    return _merge_daily(spark, data_dir, entities.REVIEWS)


def merge_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last day's order lines into a table of all earlier ones, and report each row's merge action."""
    return _merge_last_day(spark, data_dir, entities.ORDER_ITEMS)


def merge_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last day's payments into a table of all earlier ones, and report each row's merge action."""
    return _merge_last_day(spark, data_dir, entities.PAYMENTS)


def silver_daily_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging job for every load date, and report the rows read, inserted, updated and stored per table."""
    reports = run_daily_batches(
        open_raw(spark, data_dir), scratch_zone(spark), enforce_widths=False
    )
    rows = [
        (
            report.batch_date,
            name,
            t.intake.rows_read,
            t.merged.inserted,
            t.merged.updated,
            t.rows_after,
        )
        for report in reports
        for name, t in report.tables.items()
    ]
    counts_ddl = (
        "rows_read bigint, rows_inserted bigint, rows_updated bigint, rows_after bigint"
    )
    return create_local_dataframe(
        spark, rows, f"batch_date date, table_name string, {counts_ddl}"
    )


def silver_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging job for every load date, and return its audit log."""
    zone = scratch_zone(spark)
    run_daily_batches(open_raw(spark, data_dir), zone, enforce_widths=False)
    return zone.snapshot()[AUDIT_LOG].drop("logged_at_utc")


def silver_batch_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging job for every load date with string length limits enforced, and report which runs committed."""
    zone, runs = scratch_zone(spark), []
    for report in iter_daily_batches(open_raw(spark, data_dir), zone):
        day = report.batch_date
        status = "COMMITTED" if report.is_committed else "ROLLED_BACK"
        stored = zone.snapshot().stored
        staged_rows = sum(stored[table].rows for table in report.tables)
        runs.append(
            (
                day,
                status,
                report.rows_read,
                report.overlong_rows,
                staged_rows,
                stored[AUDIT_LOG].rows,
            )
        )
    counts_ddl = "rows_offered bigint, overlong_rows bigint, staged_rows bigint, audit_rows bigint"
    return create_local_dataframe(
        spark, runs, f"run_date date, status string, {counts_ddl}"
    )


def silver_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the staging job during its last batch, resume it, and report the state visible to readers."""
    return simulate_staging_recovery(
        spark, open_raw(spark, data_dir), scratch_folder(spark, "drill").path
    )


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the staging tables from raw history just before the last daily batch, and report the repair counts."""
    raw = open_raw(spark, data_dir)
    zone = scratch_zone(spark)
    *earlier_days, last_day = raw.load_dates() or [utc_today()]
    for day in earlier_days:
        run_batch(raw, zone, day, enforce_widths=False)
    repairs = backfill(raw, zone)
    table_reports = run_batch(raw, zone, last_day, enforce_widths=False).tables
    rows = [
        (name, *astuple(repairs[name]), t.intake.rows_read, t.rows_after)
        for name, t in table_reports.items()
    ]
    counts_ddl = "rows_rebuilt bigint, rows_repaired bigint, nulls_filled bigint, rows_read bigint, rows_after bigint"
    return create_local_dataframe(spark, rows, f"table_name string, {counts_ddl}")


def silver_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging job, register its tables and both quality logs as views, and return their control totals."""
    root = scratch_folder(spark, "platform").path
    zone = Zone(spark, f"{root}/{staging.STAGING_ZONE}")
    quality_zone = Zone(spark, f"{root}/{QUALITY_ZONE}")
    run_daily_batches(open_raw(spark, data_dir), zone, enforce_widths=False)
    log_orphan_counts(quality_zone, zone.snapshot())
    return staging_totals(spark, publish_stored_tables(spark, root))


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension."""
    return star.dim_geography(open_staged(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension."""
    return star.dim_customer(open_staged(spark, data_dir))


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller dimension."""
    return star.dim_seller(open_staged(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension."""
    return star.dim_product(open_staged(spark, data_dir))


def fact_order_items(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build the main fact table: one row per order line with its keys, amounts, delivery metrics and distance."""
    return star.fact_order_items(open_staged(spark, data_dir), as_of)


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment fact table."""
    return star.fact_payments(open_staged(spark, data_dir))


def fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review fact table."""
    return star.fact_reviews(open_staged(spark, data_dir))


def order_delivery_status(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Classify each order as late, on time or open, with its actual and estimated delivery days and its delay."""
    return orders.with_delivery_status(
        open_staged(spark, data_dir)["order_stg"], as_of
    ).select(
        "order_id",
        "order_status",
        "delivery_days_actual",
        "delivery_days_estimated",
        "delay_days",
        "is_late",
    )


def order_summary(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate items, payments and reviews per order, and attach the unique customer ID."""
    return orders.order_summary(open_staged(spark, data_dir), as_of)


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging tables, publish the star schema over them as views, and return its control totals."""
    staged = write_staging_tables(scratch_zone(spark), open_raw(spark, data_dir))
    return control_totals(spark, publish_views(spark, staged))


def gold_follows_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema views once, and query their totals after each daily batch and 30 days after the last."""
    zone, rows, day = scratch_zone(spark), [], None
    view_names = publish_live_star(zone)

    def collect_totals(as_of: date) -> list[tuple]:
        set_as_of_date(spark, as_of)
        with freeing_shuffles(spark):
            return [
                (as_of, *row)
                for row in control_totals(
                    spark, view_names, with_deliveries=True
                ).collect()
            ]

    for report in iter_daily_batches(
        open_raw(spark, data_dir), zone, enforce_widths=False
    ):
        rows += collect_totals(day := report.batch_date)
    if day:
        rows += collect_totals(day + timedelta(30))
    set_as_of_date(spark, None)
    totals_ddl = "row_count bigint, placeholder_rows bigint, amount decimal(20,2), late_rows bigint, open_rows bigint"
    return create_local_dataframe(
        spark,
        rows,
        f"as_of_date date, relation_name string, {totals_ddl}, total_distance_km double",
    )


def refresh_fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the order-item fact up to the day before the last load, refresh it, and flag the changed rows."""
    raw = open_raw(spark, data_dir)
    zone = scratch_zone(spark)
    last_day = max(raw.load_dates(FACT_SOURCES), default=utc_today())
    refresh_fact(zone, raw, last_day - timedelta(1))
    refresh_fact(zone, raw, last_day)
    return fact_with_changes(zone.snapshot())


def _stage(spark: SparkSession, data_dir: str, entity: entities.Entity) -> DataFrame:
    staged = write_staging_tables(
        scratch_zone(spark), open_raw(spark, data_dir), [entity]
    )
    return staged[entity.table].drop(*entities.AUDIT_COLUMNS)


def _merge_daily(
    spark: SparkSession, data_dir: str, entity: entities.Entity
) -> DataFrame:
    return rebuild_table(scratch_zone(spark), entity, open_raw(spark, data_dir)).drop(
        "processed_at"
    )


def _merge_last_day(
    spark: SparkSession, data_dir: str, entity: entities.Entity
) -> DataFrame:
    raw = open_raw(spark, data_dir)
    zone = scratch_zone(spark)
    last_day = max(raw.load_dates([entity.raw_table]), default=utc_today())
    merge_period(zone, entity, raw, date.min, last_day - timedelta(1))
    merge_period(zone, entity, raw, last_day, last_day)
    return with_merge_action(zone.snapshot()[entity.table], last_day)
