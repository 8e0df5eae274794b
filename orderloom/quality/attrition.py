"""Quarantine tables for rejected raw rows, and raw-to-staging row count reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from orderloom.functions.times import day_of
from orderloom.plans.entities import ENTITIES, Entity
from orderloom.plans.gates import (
    CHRONOLOGY_VIOLATION,
    OUT_OF_BOUNDS,
    REJECT_REASONS,
    validate_rows,
)
from orderloom.sources.bookmark import Bookmark
from orderloom.sources.raw import RawTables
from orderloom.sources.zone import Zone
from orderloom.tables import Tables, run_in_parallel, union_all


def quarantine_table(entity: Entity) -> str:
    """Return the name of the table that stores an entity's rejected rows."""
    return f"{entity.raw_table}_quarantine"


def rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with all raw columns and the reject reason."""
    return validated_df.filter("reason IS NOT NULL").select("raw.*", "reason")


def write_quarantine(zone: Zone, raw: RawTables) -> Tables:
    """Append new raw rows that fail validation to each entity's quarantine table and return the zone's tables."""
    with zone.transaction() as transaction:
        bookmark = Bookmark(raw, transaction, [entity.raw_table for entity in ENTITIES])
        pending = bookmark.pending_rows()

        def write(entity: Entity) -> None:
            transaction.append(
                quarantine_table(entity),
                rejected_rows(validate_rows(entity, pending[entity.raw_table])),
            )

        run_in_parallel(zone.spark, write, ENTITIES)
        bookmark.advance()
    return zone.snapshot()


def quarantine_listing(quarantine: Tables) -> DataFrame:
    """List all quarantined rows with their table, reject reason, raw key values and lineage columns."""

    def build_listing(entity: Entity) -> DataFrame:
        first_key, second_key, *_ = [field.source for field in entity.key] + [
            "CAST(NULL AS string)"
        ]
        return quarantine[quarantine_table(entity)].selectExpr(
            f"'{entity.raw_table}' AS table_name",
            "reason",
            f"{first_key} AS key_1",
            f"{second_key} AS key_2",
            "loaded_at",
            "source_file",
        )

    return union_all(map(build_listing, ENTITIES))


def attrition_ledger(raw: Tables) -> DataFrame:
    """Break down each raw table's row count into the five reject reasons, superseded duplicates and staged keys."""

    def count_outcomes(entity: Entity) -> DataFrame:
        counts_df = (
            validate_rows(entity, raw[entity.raw_table])
            .groupBy("reason", *entity.key_names)
            .count()
        )
        return counts_df.selectExpr(
            f"'{entity.raw_table}' AS table_name",
            "coalesce(sum(count), 0) AS raw_rows",
            *(
                f"coalesce(sum(count) FILTER (WHERE reason = '{reason}'), 0) AS {reason.lower()}"
                for reason in REJECT_REASONS
            ),
            "coalesce(sum(count - 1) FILTER (WHERE reason IS NULL), 0) AS duplicate_key",
            "count_if(reason IS NULL) AS staged_rows",
        )

    return union_all(map(count_outcomes, ENTITIES))


def drop_rates(raw: Tables) -> DataFrame:
    """Compute overall, chronology and out-of-bounds coordinate rejection rates per raw table and load date."""
    outcomes_df = union_all(
        validate_rows(e, raw[e.raw_table]).selectExpr(
            f"'{e.raw_table}' AS table_name", "loaded_at", "reason"
        )
        for e in ENTITIES
    )
    row_count = count("*")
    return outcomes_df.groupBy(
        "table_name", day_of("loaded_at").alias("batch_date")
    ).agg(
        row_count.alias("row_count"),
        count("reason").alias("dropped_rows"),
        (count("reason") / row_count).alias("drop_rate"),
        (count_if(col("reason") == CHRONOLOGY_VIOLATION) / row_count).alias(
            "clock_drop_rate"
        ),
        (count_if(col("reason") == OUT_OF_BOUNDS) / row_count).alias(
            "coordinate_drop_rate"
        ),
    )
