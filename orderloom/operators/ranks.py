"""Exact percentiles and ranks without sorting a group in one task.

Values are binned into narrow, order-preserving blocks. Counting rows per block reduces the data before the
shuffle and gives the number of rows below each block; only the distinct values within a block are ever sorted
together. The number of blocks depends on the range of the values, not on the number of rows.

Both operators scan their input twice, so pass a table that is cheap to read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    exists,
    expr,
    floor,
    log1p,
    signum,
    when,
)

from orderloom.operators.joins import lookup_join

# Blocks per factor of e. The values in a block differ by less than 0.2 percent, and all amounts of up to twenty
# digits, of either sign, fall into fewer than 60,000 blocks.
_BLOCK_DENSITY = 512


def exact_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, **fractions: float
) -> DataFrame:
    """Compute linearly interpolated percentiles of ``value_col`` per group, one column for each of ``fractions``.

    Null values are ignored. Groups may be of any size, but the grouping keys must be non-null and low-cardinality
    (months, bands): two blocks per group and fraction are broadcast.
    """
    values = _assign_blocks(df, group_cols, value_col)
    positions = {
        name: fraction * (col("group_rows") - 1) for name, fraction in fractions.items()
    }

    block_start = col("rows_before")
    block_end = col("rows_before") + col("block_rows") - 1
    is_candidate = exists(
        array(*positions.values()),
        lambda pos: (block_start <= ceil(pos)) & (floor(pos) <= block_end),
    )
    candidates = _count_rows_below(
        values, _block_counts(values, group_cols).filter(is_candidate), group_cols
    )

    def interpolate(position: Column) -> Column:
        lower = F.max(when(col("rows_below") <= floor(position), col("value")))
        upper = F.max(when(col("rows_below") <= ceil(position), col("value")))
        return lower + (position - floor(position)) * (upper - lower)

    percentiles = [
        interpolate(position).alias(name) for name, position in positions.items()
    ]
    return (
        candidates.groupBy(*group_cols, "group_rows")
        .agg(*percentiles)
        .drop("group_rows")
    )


def with_descending_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows with a greater ``value_col``. Null values get a null rank."""
    values = _assign_blocks(df, [], value_col)
    ranks = _count_rows_below(values, _block_counts(values, []), []).select(
        col("value").alias(value_col),
        expr("group_rows - rows_below - ties + 1").alias(rank_col),
    )
    return lookup_join(df, ranks, value_col).select(*df.columns, rank_col)


def _assign_blocks(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    numeric_value = col(value_col).cast("double")
    block = floor(
        signum(numeric_value) * log1p(F.abs(numeric_value) * 1e6) * _BLOCK_DENSITY
    )
    return df.filter(numeric_value.isNotNull()).select(
        *group_cols, block.alias("block"), col(value_col).alias("value")
    )


def _block_counts(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the rows in each block, in the preceding blocks of its group, and in the whole group."""
    group_window = Window.partitionBy(*group_cols)
    return (
        values.groupBy(*group_cols, "block")
        .agg(count("*").alias("block_rows"))
        .withColumn(
            "rows_before",
            F.sum("block_rows").over(group_window.orderBy("block")) - col("block_rows"),
        )
        .withColumn("group_rows", F.sum("block_rows").over(group_window))
    )


def _count_rows_below(
    values: DataFrame, blocks: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """For each distinct value in ``blocks``, count its ties and the rows in its group with a smaller value."""
    block_window = Window.partitionBy(*group_cols, "block").orderBy("value")
    return (
        values.join(broadcast(blocks), [*group_cols, "block"])
        .groupBy(*group_cols, "block", "rows_before", "group_rows", "value")
        .agg(count("*").alias("ties"))
        .withColumn(
            "rows_below",
            col("rows_before") + F.sum("ties").over(block_window) - col("ties"),
        )
    )
