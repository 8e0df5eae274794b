"""Incrementally refresh the materialized order-item fact table from new raw rows.

Alongside the fact rows, the zone stores the latest version of every order, line, customer and seller, the product IDs
and the coordinate sums for the centroids. A refresh merges new rows into these tables, then upserts only the affected
lines into the fact table. Distance changes with each load and lateness changes over time, so storing them would mean
rewriting nearly every row. Instead, the fact rows store their inputs and both are computed on read.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from orderloom.operators.joins import prefilter_by_join_keys
from orderloom.operators.upsert import UpdateRule, sum_rule, overwrite
from orderloom.plans.entities import (
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    Entity,
)
from orderloom.plans.gates import accepted_rows
from orderloom.plans.lines import PARTIES
from orderloom.plans.orders import DEFAULT_AS_OF, late_flag
from orderloom.plans.staging import COORDINATE_SUMS, centroids, coordinate_sums
from orderloom.plans.star import FACT_COLUMNS, join_fact_sources, with_keys_and_distance
from orderloom.plans.winners import keep_latest_rule, latest_per_key
from orderloom.sources.bookmark import Bookmark
from orderloom.sources.raw import RawTables
from orderloom.sources.scratch import ScratchTable
from orderloom.sources.zone import Snapshot, Transaction, Zone
from orderloom.tables import run_in_parallel, union_all

FACT = "fact_order_items"

_ENTITIES = (ORDERS, ORDER_ITEMS, CUSTOMERS, SELLERS, PRODUCTS, GEOLOCATION)

FACT_SOURCES = [entity.raw_table for entity in _ENTITIES]


def refresh_fact(
    zone: Zone, raw: RawTables, end_date: date, as_of: datetime = DEFAULT_AS_OF
) -> None:
    """Refresh the fact table with raw rows loaded on or before ``end_date``, creating it if needed.

    Lateness of all lines, including existing ones, is then evaluated at ``as_of``. This is a no-op if there are no
    new rows and ``as_of`` is unchanged.
    """
    with zone.transaction() as transaction:
        progress, bookmark = transaction.progress, Bookmark(
            raw, transaction, FACT_SOURCES
        )
        needs_merge = FACT not in transaction.stored or any(
            bookmark.pending_loads(end_date).values()
        )
        previous_as_of = progress.get("as_of", as_of.isoformat())
        if needs_merge or previous_as_of != as_of.isoformat():
            progress |= {
                "refresh": transaction.version,
                "as_of": as_of.isoformat(),
                "as_of_before": previous_as_of,
            }
        if needs_merge:
            pending = bookmark.pending_rows(end_date)
            bookmark.advance(end_date)
            changes = run_in_parallel(
                zone.spark,
                lambda e: _merge_entity_changes(transaction, e, pending[e.raw_table]),
                _ENTITIES,
            )
            _merge_affected_lines(
                transaction,
                {e.table: table for e, table in zip(_ENTITIES, changes, strict=True)},
            )
            for table in changes:
                table.discard()


def fact_with_changes(snapshot: Snapshot) -> DataFrame:
    """Return the fact table with each row's change type from the latest refresh, ignoring distance-only changes."""
    as_of, previous_as_of = (
        datetime.fromisoformat(snapshot.progress[name])
        for name in ("as_of", "as_of_before")
    )
    is_merged = col("refresh") == snapshot.progress["refresh"]
    was_late = late_flag(
        when(is_merged, col("delivery_before")).otherwise(col("delivery")),
        previous_as_of,
    )
    change = (
        when(is_merged & (col("change_type") != "SAME"), col("change_type"))
        .when(col("is_late").eqNullSafe(was_late), "SAME")
        .otherwise("CHANGED")
    )
    lines = (
        snapshot[FACT]
        .withColumn("is_late", late_flag(col("delivery"), as_of))
        .withColumn("change_type", change)
    )
    return with_keys_and_distance(lines, centroids(snapshot[GEOLOCATION.table])).select(
        *FACT_COLUMNS, "change_type"
    )


def _reduce_with_update_rule(
    entity: Entity, raw_df: DataFrame
) -> tuple[DataFrame, UpdateRule]:
    if entity is GEOLOCATION:
        return coordinate_sums(accepted_rows(entity, raw_df)), sum_rule(COORDINATE_SUMS)
    if entity is PRODUCTS:
        return accepted_rows(entity, raw_df).select("product_id").distinct(), {}
    return latest_per_key(entity, raw_df), keep_latest_rule(entity)


def _merge_entity_changes(
    transaction: Transaction, entity: Entity, raw_df: DataFrame
) -> ScratchTable:
    changes_df, on_match = _reduce_with_update_rule(entity, raw_df)
    changes = ScratchTable(changes_df, entity.table, rows=count("*"))
    transaction.merge(entity.table, changes.rows, entity.key_names, on_match)
    return changes


def _merge_affected_lines(
    transaction: Transaction, changes: dict[str, ScratchTable]
) -> None:
    """Rebuild and upsert the lines of every order affected by an order, line, customer, seller or product change."""
    merge_keys = ORDER_ITEMS.key_names
    staged = dict(transaction)
    if FACT in staged:
        order_changes = [changes[entity.table].rows for entity in (ORDERS, ORDER_ITEMS)]
        affected_lines = [
            _filter_by_keys(staged[FACT], changes[f"{dim}_stg"], f"{dim}_id")
            for dim in PARTIES
        ]
        order_ids = union_all(
            df.select("order_id") for df in order_changes + affected_lines
        ).distinct()
        with ScratchTable(order_ids, "touched", rows=count("*")) as affected_ids:
            orders = ScratchTable(
                _filter_by_keys(staged[ORDERS.table], affected_ids, "order_id"),
                "orders",
                rows=count("*"),
            )
        staged[ORDERS.table] = orders.rows
        staged[ORDER_ITEMS.table] = _filter_by_keys(
            staged[ORDER_ITEMS.table], orders, "order_id"
        )
        staged[CUSTOMERS.table] = _filter_by_keys(
            staged[CUSTOMERS.table], orders, "customer_id"
        )

    lines = join_fact_sources(staged).drop("is_late")

    def build_comparison_sql(alias: str) -> str:
        # Compare unmatched IDs as NULL: the fact only exposes an ID that exists in its dimension.
        matched_ids = [
            f"if({alias}.has_{dim}, {alias}.{dim}_id, NULL)" for dim in PARTIES
        ]
        return ", ".join(
            matched_ids
            + [f"{alias}.{name}" for name in lines.columns if name in FACT_COLUMNS]
        )

    tracking_columns = (
        f"{transaction.version}L AS refresh",
        "'INSERTED' AS change_type",
        "delivery AS delivery_before",
    )
    on_match = overwrite([*lines.columns, "refresh"]) | {
        "change_type": f"if(({build_comparison_sql('old')}) = ({build_comparison_sql('new')}), 'SAME', 'CHANGED')",
        "delivery_before": "old.delivery",
    }
    transaction.merge(
        FACT, lines.selectExpr("*", *tracking_columns), merge_keys, on_match
    )


def _filter_by_keys(df: DataFrame, key_table: ScratchTable, join_key: str) -> DataFrame:
    candidates = prefilter_by_join_keys(
        df, key_table.rows, [join_key], key_table.measured["rows"]
    )
    return candidates.join(key_table.rows.select(join_key), join_key, "left_semi")
