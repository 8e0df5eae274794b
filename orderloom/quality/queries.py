"""Entry points for the data-quality reports. Jobs that write output use a new scratch directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.audit import compute_audit_metrics
from orderloom.plans.staging import open_staged
from orderloom.plans.star import star_schema
from orderloom.quality import (
    attrition,
    coordinates,
    integrity,
    loads,
    merge_effects,
    trends,
    values,
)
from orderloom.sources.headers import contract_report
from orderloom.sources.raw import open_raw
from orderloom.sources.scratch import scratch_zone


def file_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing files, empty files and header drift for every drop listed in ``landing_file.parquet``."""
    reader = spark.read.schema("drop_id bigint, file_name string, header_line string")
    return contract_report(reader.parquet(f"{data_dir}/landing_file.parquet"))


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw numeric string as an integer, a monetary amount and a double."""
    return values.profile_number_parsing(open_raw(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw order time into a timestamp and a date key."""
    return values.profile_timestamp_parsing(open_raw(spark, data_dir))


def clean_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each geolocation city with its cleaned staging value and its accent-folded form."""
    return values.profile_city_cleaning(open_raw(spark, data_dir))


def city_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair encoding errors in city names and map each variant to the most frequent spelling."""
    return values.city_spelling_map(open_raw(spark, data_dir))


def dq_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that staging silently casts to null, per typed column."""
    return values.cast_failures(open_raw(spark, data_dir))


def dq_length_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect raw strings that are too long for their staging column before they abort a batch."""
    return values.length_overflow(open_raw(spark, data_dir))


def dq_gate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve audit metrics over all data loaded so far."""
    return compute_audit_metrics(
        open_raw(spark, data_dir), open_staged(spark, data_dir)
    )


def dq_metric_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rate of each inbound audit metric and flag spikes."""
    return trends.metric_trend(open_raw(spark, data_dir))


def dq_quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every raw row that fails validation and list the rows with their reject reasons."""
    return attrition.quarantine_listing(
        attrition.write_quarantine(scratch_zone(spark), open_raw(spark, data_dir))
    )


def dq_attrition_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down raw row counts into rejected, superseded and staged rows."""
    return attrition.attrition_ledger(open_raw(spark, data_dir))


def load_drop_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rejection rates: overall, for chronology violations and for out-of-bounds coordinates."""
    return attrition.drop_rates(open_raw(spark, data_dir))


def load_freshness(
    spark: SparkSession, data_dir: str, *, as_of: datetime = loads.DEFAULT_CHECK_TIME
) -> DataFrame:
    """Report each raw table's freshness and the size of its latest load."""
    return loads.freshness(open_raw(spark, data_dir), as_of)


def dq_referential_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the number of orphaned staging rows for each of the eight foreign keys."""
    return integrity.log_orphan_counts(
        scratch_zone(spark), open_staged(spark, data_dir)
    ).drop("logged_at")


def dq_parent_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving parents, their delays and missing parents for each foreign key."""
    return integrity.parent_arrival_delays(open_raw(spark, data_dir))


def dq_star_key_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows that a BI tool would drop because their key has no matching dimension row."""
    return integrity.unresolved_key_counts(
        star_schema(spark, open_staged(spark, data_dir))
    )


def dq_stale_order_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order values left stale by the daily merge's partial update."""
    return merge_effects.stale_order_columns(open_raw(spark, data_dir)["order_raw"])


def dq_order_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily merge's order status transitions and flag those where a stale status overwrote a newer one."""
    return merge_effects.order_status_changes(open_raw(spark, data_dir)["order_raw"])


def dq_centroid_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far the daily merge has moved each centroid from the mean of all its points."""
    return merge_effects.centroid_shifts(open_raw(spark, data_dir)["geolocation_raw"])


def dq_coordinate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the spread of each zip prefix's points around its centroid."""
    return coordinates.coordinate_drift(open_raw(spark, data_dir)["geolocation_raw"])


def dq_zip_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zip prefixes whose staged state is not the most frequent state among their points."""
    return coordinates.state_conflicts(open_raw(spark, data_dir)["geolocation_raw"])


def approx_hot_zip_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zip prefixes that are hot keys in the geolocation table."""
    return coordinates.hot_zip_prefixes(open_raw(spark, data_dir)["geolocation_raw"])
