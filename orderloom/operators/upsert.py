"""Join-based upsert: match target and source rows by key, then apply per-column update rules.

Keys must be unique and non-null on both sides, so these joins cannot be skewed.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

INSERTED = "INSERTED"
UPDATED = "UPDATED"
UNTOUCHED = "UNTOUCHED"

# Maps each column updated on a match to a SQL expression over the target row ``old`` and the source row ``new``.
# Other columns keep their target value.
UpdateRule = Mapping[str, str]


def overwrite(columns: Iterable[str]) -> dict[str, str]:
    """Return an update rule that overwrites ``columns`` with the source values, including nulls."""
    return {name: f"new.{name}" for name in columns}


def sum_rule(columns: Iterable[str]) -> dict[str, str]:
    """Return an update rule that adds the source values to the target values."""
    return {name: f"old.{name} + new.{name}" for name in columns}


def combine_rule(function: str, columns: Iterable[str]) -> dict[str, str]:
    """Return an update rule that applies a SQL function, such as ``least``, to the target and source values."""
    return {name: f"{function}(old.{name}, new.{name})" for name in columns}


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], on_match: UpdateRule
) -> DataFrame:
    """Return the full merged table, with a ``merge_action`` column recording each row's outcome."""
    target_only = f"new.{keys[0]} IS NULL"
    source_only = f"old.{keys[0]} IS NULL"
    columns = [
        f"CASE WHEN {target_only} THEN old.{name} WHEN {source_only} THEN new.{name} ELSE {update_expr} END AS {name}"
        for name, update_expr in _updated_values(target, on_match).items()
    ]
    action = f"CASE WHEN {target_only} THEN '{UNTOUCHED}' WHEN {source_only} THEN '{INSERTED}' ELSE '{UPDATED}' END"
    return join_old_and_new(target, source, keys, "full_outer").selectExpr(
        *columns, f"{action} AS merge_action"
    )


def updated_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], on_match: UpdateRule
) -> DataFrame:
    """Return only the matched rows of :func:`upsert`. Target columns that the rule overwrites are not read."""
    update_exprs = _updated_values(target, on_match)
    return join_old_and_new(target, source, keys, "inner").selectExpr(
        *(f"{update_exprs[name]} AS {name}" for name in update_exprs)
    )


def join_old_and_new(
    target: DataFrame, source: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join the target (aliased ``old``) to the source (aliased ``new``), keeping the key columns of both."""
    join_condition = expr(" AND ".join(f"old.{key} = new.{key}" for key in keys))
    return target.alias("old").join(source.alias("new"), join_condition, how)


def _updated_values(target: DataFrame, on_match: UpdateRule) -> dict[str, str]:
    return {
        name: (
            f"CAST({on_match[name]} AS {data_type})"
            if name in on_match
            else f"old.{name}"
        )
        for name, data_type in target.dtypes
    }
