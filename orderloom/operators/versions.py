"""Deduplication that keeps the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def version_ordering_sql(
    newest_by: Sequence[str], value_cols: Sequence[str], prefix: str = ""
) -> str:
    """Return SQL for a struct that sorts the latest version highest. ``prefix`` qualifies the column names.

    The ``newest_by`` columns are compared first, with nulls highest. The ``value_cols`` break ties, with nulls lowest,
    so the result is independent of row order. Every column can be read back from the struct by name.
    """
    ordering_fields = [
        f"{prefix}{name} IS NULL AS lacks_{name}, {prefix}{name} AS {name}"
        for name in newest_by
    ]
    tie_breakers = [
        f"{prefix}{name} AS {name}" for name in value_cols if name not in newest_by
    ]
    return f"struct({', '.join(ordering_fields + tie_breakers)})"


def select_latest_versions(
    rows: DataFrame,
    keys: Sequence[str],
    newest_by: Sequence[str],
    value_cols: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return each key's latest ``value_cols`` by :func:`version_ordering_sql`, plus ``aggregates`` over all its rows.

    Uses an aggregate rather than a window: map-side partial aggregation lets a key have any number of versions,
    and selecting only the keys costs no more than a distinct.
    """
    latest_version = expr(
        f"max({version_ordering_sql(newest_by, value_cols)}) AS winner"
    )
    return (
        rows.groupBy(*keys)
        .agg(
            latest_version,
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .selectExpr(*keys, *(f"winner.{name}" for name in value_cols), *aggregates)
    )
