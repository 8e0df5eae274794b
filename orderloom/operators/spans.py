"""Daily totals over date intervals, without exploding each interval into one row per day."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_add,
    greatest,
    least,
    lit,
    posexplode,
    when,
)


@dataclass(frozen=True)
class WeightedInterval:
    """An interval in which a row contributes ``weight``, from ``start`` (inclusive) to ``end`` (exclusive).

    A null start means the interval never begins; a null end means it is open-ended.
    """

    start: Column
    end: Column
    weight: Column | int = 1


def daily_interval_totals(
    df: DataFrame, first_day: date, day_count: int, **intervals: WeightedInterval
) -> DataFrame:
    """Return one row per ``full_date`` in the period, with the total active weight for each of ``intervals``.

    Each interval emits a positive delta at its start and a negative delta at its end. Deltas are summed per day
    across the cluster, so the running total processes only ``day_count`` rows.
    """
    period_start = lit(first_day)
    period_end = lit(first_day + timedelta(day_count))
    boundaries, delta_sums = [], []
    for name, interval in intervals.items():
        start = greatest(least(interval.start, period_end), period_start)
        sign = when(col("edge") == len(boundaries), 1).when(
            col("edge") == len(boundaries) + 1, -1
        )
        boundaries += [start, greatest(least(interval.end, period_end), start)]
        delta_sums.append(F.sum(sign * interval.weight).alias(name))

    events = df.select("*", posexplode(array(*boundaries)).alias("edge", "full_date"))
    daily_deltas = events.groupBy("full_date").agg(*delta_sums)
    offsets = df.sparkSession.range(day_count, numPartitions=1)
    date_spine = offsets.select(
        date_add(period_start, col("id").cast("int")).alias("full_date")
    )
    cumulative_window = Window.orderBy("full_date")
    return date_spine.join(broadcast(daily_deltas), "full_date", "left").select(
        "full_date",
        *(
            coalesce(F.sum(name).over(cumulative_window), lit(0)).alias(name)
            for name in intervals
        )
    )
