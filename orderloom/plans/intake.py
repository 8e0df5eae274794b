"""Audit and deduplicate a batch in a single pass, so its raw rows are read and parsed only once."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from orderloom.plans.audit import Metric, inbound_tests
from orderloom.plans.entities import Entity
from orderloom.plans.gates import passes_gates, parse_raw_rows
from orderloom.plans.staging import reduce_rows
from orderloom.tables import Tables


@dataclass(frozen=True)
class StagedBatchCounts:
    """Counts for one table in a batch: raw rows read, audit metrics and staged rows that exceed a column width."""

    rows_read: int = 0
    metrics: Mapping[Metric, int] = field(default_factory=dict)
    overlong_rows: int = 0
    overlong_columns: Mapping[str, int] = field(default_factory=dict)


class StagedBatch:
    """An entity's staged ``rows`` for a non-empty batch. :meth:`counts` is available once they have been written.

    Counting at the scan would double-count rows when tasks are retried after an executor is lost. Instead, counts are
    aggregated by key through the shuffle, with rejected rows grouped under a null key, and summed in the write stage,
    where Spark applies each task's metrics only once.
    """

    def __init__(self, entity: Entity, batch: Tables):
        self._entity = entity
        self._observation = Observation()
        flagged_df = parse_raw_rows(entity, batch[entity.raw_table]).withColumns(
            _row_count_indicators(entity) | _keys_if_valid(entity)
        )
        self.rows = (
            reduce_rows(
                entity,
                flagged_df,
                batch,
                **{name: F.sum(name) for name in _row_count_indicators(entity)},
            )
            .observe(self._observation, *_count_aggregates(entity))
            .filter(_is_staged(entity))
            .drop(*_row_count_indicators(entity))
        )

    def counts(self) -> StagedBatchCounts:
        totals = self._observation.get
        overlong_counts = {
            column.name: totals[f"overlong_{column.name}"]
            for column in self._entity.text_fields
        }
        return StagedBatchCounts(
            rows_read=totals["rows_read"],
            metrics={
                metric: totals[metric.category] or 0
                for metric in inbound_tests(self._entity)
            },
            overlong_rows=totals["overlong_rows"],
            overlong_columns={
                name: row_count
                for name, row_count in overlong_counts.items()
                if row_count
            },
        )


@cache
def _row_count_indicators(entity: Entity) -> dict[str, Column]:
    """Return the indicator columns that are summed to get the raw row count and the audit metrics."""
    return {"rows_read": lit(1)} | {
        m.category: check.cast("int") for m, check in inbound_tests(entity).items()
    }


@cache
def _keys_if_valid(entity: Entity) -> dict[str, Column]:
    return {name: when(passes_gates(entity), col(name)) for name in entity.key_names}


@cache
def _count_aggregates(entity: Entity) -> list[Column]:
    """Return aggregates over the deduplicated rows: indicator sums and counts of staged rows with width violations."""
    width_checks = {
        column.name: f"length({column.name}) > {column.kind.width}"
        for column in entity.text_fields
    }
    width_checks["rows"] = " OR ".join(width_checks.values())
    sum_exprs = [f"sum({name}) AS {name}" for name in _row_count_indicators(entity)]
    overlong_exprs = [
        f"count_if({_is_staged(entity)} AND ({check})) AS overlong_{name}"
        for name, check in width_checks.items()
    ]
    return [F.expr(expr) for expr in sum_exprs + overlong_exprs]


def _is_staged(entity: Entity) -> str:
    return f"{entity.key_names[0]} IS NOT NULL"
