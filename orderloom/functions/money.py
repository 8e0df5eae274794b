"""Exact decimal aggregation of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

TOTAL_TYPE = "decimal(20,2)"


def cast_to_total(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used for all reported totals, treating null as 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return cast_to_total(F.sum(amount))
