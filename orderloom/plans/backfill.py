"""Backfill a running platform's staging tables from the raw rows it has already consumed.

The daily merge leaves some order columns stale, overwrites centroids instead of averaging across batches, and translates
a category only when its product arrives. Reprocessing the full history as a single batch fixes all three.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from orderloom.operators.upsert import join_old_and_new
from orderloom.plans.batch import create_staging_tables, last_batch_date
from orderloom.plans.entities import ENTITIES, Entity
from orderloom.plans.merge import BatchStamp
from orderloom.plans.staging import reduce_batch
from orderloom.sources.bookmark import Bookmark
from orderloom.sources.raw import RawTables
from orderloom.sources.zone import Zone
from orderloom.tables import run_in_parallel

log = logging.getLogger(__name__)

# Coordinate differences within this tolerance are floating-point error caused by summation order.
COORDINATE_TOLERANCE_DEGREES = 1e-8


@dataclass(frozen=True)
class BackfillCounts:
    """Backfill metrics for one table: total rows, changed rows and null values filled."""

    rows_rebuilt: int
    rows_repaired: int
    nulls_filled: int


def backfill(raw: RawTables, zone: Zone) -> dict[str, BackfillCounts]:
    """Overwrite all eight tables in one transaction and return counts per table. A rerun finds nothing to repair.

    Keys, their ``inserted_date``, the audit log and the bookmarks are preserved, so the daily job resumes normally.
    """
    create_staging_tables(zone)
    with zone.transaction() as transaction:
        history = Bookmark(raw, transaction).consumed_rows()
        stamp = BatchStamp(last_batch_date(transaction))

        def rebuild_entity(entity: Entity) -> BackfillCounts:
            observation = Observation()
            rebuilt_df = stamp.apply(reduce_batch(entity, history))
            reconciled_df = _reconcile_with_stored(
                entity, transaction[entity.table], rebuilt_df, observation
            )
            row_count = transaction.overwrite(entity.table, reconciled_df)
            transaction.lay_out(entity.table, entity.key_names)
            return BackfillCounts(row_count, **observation.get)

        counts = dict(
            zip(
                (e.table for e in ENTITIES),
                run_in_parallel(zone.spark, rebuild_entity, ENTITIES),
                strict=True,
            )
        )
    log.info("backfilled %s", counts)
    return counts


def _reconcile_with_stored(
    entity: Entity,
    stored_df: DataFrame,
    rebuilt_df: DataFrame,
    observation: Observation,
) -> DataFrame:
    dtypes = dict(rebuilt_df.dtypes)
    unchanged_exprs = (
        (
            f"abs(old.{name} - new.{name}) <= {COORDINATE_TOLERANCE_DEGREES}"
            if dtypes[name] == "double"
            else f"old.{name} <=> new.{name}"
        )
        for name in entity.attribute_names
    )
    null_filled_exprs = (
        f"int(old.{name} IS NULL AND new.{name} IS NOT NULL)"
        for name in entity.attribute_names
    )
    joined_df = join_old_and_new(
        stored_df, rebuilt_df, entity.key_names, "right"
    ).observe(
        observation,
        expr(f"count_if(NOT ({' AND '.join(unchanged_exprs)})) AS rows_repaired"),
        expr(f"coalesce(sum({' + '.join(null_filled_exprs)}), 0) AS nulls_filled"),
    )
    overrides = {
        "inserted_date": "coalesce(old.inserted_date, new.inserted_date) AS inserted_date"
    }
    return joined_df.selectExpr(
        *(overrides.get(name, f"new.{name}") for name in dtypes)
    )
