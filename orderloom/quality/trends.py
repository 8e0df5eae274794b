"""Audit metrics as rates over time. Counts alone cannot distinguish lower quality from higher volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, inline, lit, sqrt, try_divide

from orderloom.functions.times import day_of
from orderloom.plans.audit import inbound_metric_counts
from orderloom.plans.entities import ENTITIES, Entity
from orderloom.plans.gates import parse_raw_rows
from orderloom.tables import Tables, union_all

# A rate more than this many standard errors above the baseline is a spike.
SPIKE_Z_SCORE = 3.0


def metric_trend(raw: Tables, z_threshold: float = SPIKE_Z_SCORE) -> DataFrame:
    """Compare each inbound metric's rate per load date with its baseline rate over all earlier dates.

    ``z_score`` is the two-proportion z-test statistic. It is null on the first date, and as long as either no rows
    or all rows have been affected. The window processes one row per metric and date.
    """

    def compute_daily_counts(entity: Entity) -> DataFrame:
        by_date = parse_raw_rows(entity, raw[entity.raw_table]).groupBy(
            day_of("loaded_at").alias("batch_date")
        )
        return by_date.agg(
            inbound_metric_counts(entity).alias("lines"), count("*").alias("rows_read")
        )

    cumulative_window = Window.partitionBy("metric_category", "source_entity").orderBy(
        "batch_date"
    )
    baseline_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    affected_rows = F.sum("records_affected_count")
    total_rows = F.sum("rows_read")
    pooled_rate = affected_rows.over(cumulative_window) / total_rows.over(
        cumulative_window
    )
    standard_error = sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (1 / col("rows_read") + 1 / total_rows.over(baseline_window))
    )
    return (
        union_all(map(compute_daily_counts, ENTITIES))
        .select("batch_date", inline("lines"), "rows_read")
        .withColumn("rate", col("records_affected_count") / col("rows_read"))
        .withColumn(
            "earlier_rate",
            affected_rows.over(baseline_window) / total_rows.over(baseline_window),
        )
        .withColumn(
            "z_score", try_divide(col("rate") - col("earlier_rate"), standard_error)
        )
        .withColumn("is_spike", coalesce(col("z_score") > z_threshold, lit(False)))
    )
