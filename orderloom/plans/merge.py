"""Write deduplicated batches to the staging tables."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from orderloom.functions.times import (
    date_literal,
    timestamp_literal,
    utc_now,
    utc_today,
)
from orderloom.operators.upsert import INSERTED, UNTOUCHED, UPDATED, overwrite
from orderloom.plans.entities import ENTITIES, AUDIT_COLUMNS, Entity
from orderloom.plans.staging import reduce_batch
from orderloom.sources.raw import RawTables
from orderloom.sources.zone import MergeCounts, Transaction, Zone
from orderloom.tables import Tables, run_in_parallel


@dataclass(frozen=True)
class BatchStamp:
    """Audit column values for the rows a batch writes: its logical date and processing timestamp."""

    batch_date: date = field(default_factory=utc_today)
    processed_at: datetime = field(default_factory=utc_now)

    def apply(self, df: DataFrame) -> DataFrame:
        date_lit = date_literal(self.batch_date)
        return df.withColumns(
            {
                "inserted_date": date_lit,
                "processed_date": date_lit,
                "processed_at": timestamp_literal(self.processed_at),
            }
        )


def write_staging_tables(
    zone: Zone, raw: Tables, entities: Sequence[Entity] = ENTITIES
) -> Tables:
    """Run a full load: overwrite the staging tables with all raw data, deduplicated as one batch, and return them."""
    stamp = BatchStamp()
    with zone.transaction() as transaction:

        def write_entity(entity: Entity) -> None:
            transaction.overwrite(entity.table, stamp.apply(reduce_batch(entity, raw)))

        run_in_parallel(zone.spark, write_entity, entities)
    return zone.snapshot()


def merge_reduced(
    transaction: Transaction, entity: Entity, source_df: DataFrame, stamp: BatchStamp
) -> MergeCounts:
    """Upsert a deduplicated batch into the entity's table, creating the table if it does not exist.

    Rows with new keys are inserted. Matched rows have their updatable columns and audit columns overwritten, except
    for ``inserted_date``. The merge is idempotent for a given batch and stamp.
    """
    on_match = overwrite([*entity.updated_names, "processed_date", "processed_at"])
    return transaction.merge(
        entity.table, stamp.apply(source_df), entity.key_names, on_match
    )


def merge_period(
    zone: Zone, entity: Entity, raw: RawTables, start_date: date, end_date: date
) -> MergeCounts:
    """Merge the entity's raw rows loaded in a date range as one batch.

    The audit columns use the end of the range instead of the current time, which makes reruns idempotent.
    """
    stamp = BatchStamp(end_date, datetime.combine(end_date, time.max))
    with zone.transaction() as transaction:
        return merge_reduced(
            transaction,
            entity,
            reduce_batch(entity, raw.batch(start_date, end_date)),
            stamp,
        )


def rebuild_table(zone: Zone, entity: Entity, raw: RawTables) -> DataFrame:
    """Build one staging table in a new zone by merging its raw history day by day, and return it."""
    for load_date in raw.load_dates([entity.raw_table]) or [utc_today()]:
        merge_period(zone, entity, raw, load_date, load_date)
    return zone.snapshot()[entity.table]


def with_merge_action(df: DataFrame, batch_date: date) -> DataFrame:
    """Replace the audit columns with each row's ``merge_action``. ``batch_date`` must be the latest batch's date."""
    action = (
        when(col("inserted_date") == date_literal(batch_date), INSERTED)
        .when(col("processed_date") == date_literal(batch_date), UPDATED)
        .otherwise(UNTOUCHED)
    )
    return df.withColumn("merge_action", action).drop(*AUDIT_COLUMNS)
