"""Data quality gates: the single source of truth for which raw rows staging rejects, and why.

Staging, the quarantine, the audit log and the streaming gate all use :func:`parse_raw_rows`, so they stay consistent.
"""

from functools import cache, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from orderloom.functions.parsing import is_non_finite_literal
from orderloom.plans.entities import GEOLOCATION, INTEGER, ORDERS, Entity

NULL_KEY = "NULL_KEY"
KEY_CAST_FAILURE = "KEY_CAST_FAILURE"
OUT_OF_BOUNDS = "OUT_OF_BOUNDS"
CHRONOLOGY_VIOLATION = "CHRONOLOGY_VIOLATION"
CAST_FAILURE = "CAST_FAILURE"
REJECT_REASONS = (
    NULL_KEY,
    KEY_CAST_FAILURE,
    OUT_OF_BOUNDS,
    CHRONOLOGY_VIOLATION,
    CAST_FAILURE,
)

# The country's bounding box in degrees (inclusive).
LATITUDE_RANGE = (-33.8, 5.3)
LONGITUDE_RANGE = (-74.0, -34.7)

_VALIDATED_ATTRIBUTES = {
    "latitude",
    "longitude",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
}


def parse_raw_rows(entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Parse raw rows into cleaned, typed fields, keeping ``loaded_at`` and the original row as a ``raw`` struct."""
    generator, parsed_columns = _field_parsers(entity)
    # Build the struct after the generator. Building it first would prevent Spark from pruning unused raw columns.
    raw_struct = F.expr(f"struct({', '.join(raw_df.columns)}) AS raw")
    return raw_df.select("*", generator).select(
        raw_struct, "loaded_at", *parsed_columns
    )


def accepted_rows(entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Return the rows from :func:`parse_raw_rows` that pass every quality gate."""
    return parse_raw_rows(entity, raw_df).filter(passes_gates(entity))


def validate_rows(entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Return all parsed rows with a ``reason`` column: the first failed gate, or null for a valid row."""
    return parse_raw_rows(entity, raw_df).withColumn(
        "reason", _first_reject_reason(entity)
    )


@cache
def faults(entity: Entity) -> dict[str, Column]:
    """Return the reject conditions for parsed rows, keyed by reason in priority order. A null result is a pass."""
    conditions = {
        NULL_KEY: reduce(or_, (isnull(f"raw.{field.source}") for field in entity.key))
    }
    if integer_keys := [field.name for field in entity.key if field.kind is INTEGER]:
        conditions[KEY_CAST_FAILURE] = reduce(or_, map(isnull, integer_keys))
    if entity is GEOLOCATION:
        invalid_lat = _is_out_of_bounds(
            "latitude", "raw.geolocation_lat", LATITUDE_RANGE
        )
        conditions[OUT_OF_BOUNDS] = invalid_lat | _is_out_of_bounds(
            "longitude", "raw.geolocation_lng", LONGITUDE_RANGE
        )
        conditions[CAST_FAILURE] = isnull("latitude") | isnull("longitude")
    if entity is ORDERS:
        delivered_before_purchase = col("order_delivered_customer_date") < col(
            "order_purchase_timestamp"
        )
        conditions[CHRONOLOGY_VIOLATION] = delivered_before_purchase
        conditions[CAST_FAILURE] = (
            isnotnull("raw.order_delivered_customer_date")
            & delivered_before_purchase.isNull()
        )
    return conditions


@cache
def passes_gates(entity: Entity) -> Column:
    """Return a predicate that is true for parsed rows matching none of the reject conditions in :func:`faults`."""
    return reduce(
        and_,
        (~coalesce(condition, lit(False)) for condition in faults(entity).values()),
    )


def _is_out_of_bounds(
    parsed_column: str, raw_column: str, bounds: tuple[float, float]
) -> Column:
    return coalesce(
        ~col(parsed_column).between(*bounds), is_non_finite_literal(col(raw_column))
    )


@cache
def _first_reject_reason(entity: Entity) -> Column:
    return coalesce(
        *(when(condition, reason) for reason, condition in faults(entity).items())
    )


@cache
def _field_parsers(entity: Entity) -> tuple[Column, list[Column]]:
    # Spark inlines a column's expression into every filter that references it, which would parse a coordinate five
    # times. A generator blocks predicate pushdown on its output, so the validated fields are emitted through one.
    parse_exprs = {
        field: field.kind.read(col(field.source)) for field in entity.raw_fields
    }
    validated = [
        field
        for field in parse_exprs
        if field in entity.key or field.name in _VALIDATED_ATTRIBUTES
    ]
    generator = inline(
        array(
            struct(
                *(
                    parse_exprs[field].alias(f"typed_{field.name}")
                    for field in validated
                )
            )
        )
    )
    parse_exprs |= {field: col(f"typed_{field.name}") for field in validated}
    return generator, [expr.alias(field.name) for field, expr in parse_exprs.items()]
