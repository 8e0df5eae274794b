"""Shared helpers and conventions for the marts' grouping columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, left, lit, percentile

# Label for total rows. Real states and categories are uppercase, so they cannot collide with it.
ALL = "all"


def also_under_all(rows: DataFrame, *columns: str) -> DataFrame:
    """Duplicate rows with the :data:`ALL` label in each of ``columns``, so a group-by also yields cube-style totals."""
    for column in columns:
        rows = rows.withColumn(column, explode(array(column, lit(ALL))))
    return rows


def month_label(date_col: str) -> Column:
    """Format a date column as 'yyyy-MM'."""
    return left(col(date_col).cast("string"), lit(len("yyyy-MM")))


def median_of_histogram(days_col: str, count_col: str) -> Column:
    """Compute the exact median from a histogram of whole days. The aggregation buffers one entry per distinct value."""
    return percentile(days_col, 0.5, col(count_col))
