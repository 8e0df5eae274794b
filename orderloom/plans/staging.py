"""Clean, cast and deduplicate a batch of raw rows to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from orderloom.functions.parsing import MONEY_TYPE
from orderloom.functions.text import clean_label, clean_name
from orderloom.operators.joins import lookup_join
from orderloom.operators.versions import select_latest_versions
from orderloom.plans.entities import (
    ENGLISH_CATEGORY,
    ENTITIES,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Entity,
)
from orderloom.plans.gates import accepted_rows
from orderloom.sources.raw import open_raw
from orderloom.sources.schemas import TRANSLATIONS
from orderloom.sources.zone import Zone
from orderloom.tables import LazyTables, Tables

STAGING_ZONE = "staging"
UNASSIGNED = "UNASSIGNED"
COORDINATE_SUMS = ("latitude_sum", "longitude_sum", "point_count")


class LazyStagingTables(LazyTables):
    """The eight staging tables, computed lazily by processing the ``raw`` tables as a single batch."""

    def __init__(self, raw: Tables):
        entities = {entity.table: entity for entity in ENTITIES}
        super().__init__(entities, lambda table: reduce_batch(entities[table], raw))
        self.raw = raw


def open_staged(spark: SparkSession, data_dir: str) -> Tables:
    """Open the staging tables in ``data_dir``, or derive them lazily from its raw tables if none were written."""
    snapshot = Zone(spark, f"{data_dir}/{STAGING_ZONE}").snapshot()
    return (
        snapshot if snapshot.version else LazyStagingTables(open_raw(spark, data_dir))
    )


def staged_columns(staged: Tables, entity: Entity, *attributes: str) -> DataFrame:
    """Select the key columns and the given ``attributes`` from a staging table.

    For lazily staged tables, Spark would read every attribute, since each is a deduplication tiebreaker. Attributes
    after the last requested one only break ties between versions that match on all earlier ones, so they are pruned.
    """
    if not isinstance(staged, LazyStagingTables):
        return staged[entity.table].selectExpr(*entity.key_names, *attributes)
    names = entity.attribute_names
    last_index = max(
        (names.index(name) for name in attributes if name not in entity.newest_by),
        default=-1,
    )
    required_columns = [
        name
        for index, name in enumerate(names)
        if index <= last_index or name in attributes
    ]
    df = reduce_rows(
        entity,
        accepted_rows(entity, staged.raw[entity.raw_table]),
        staged.raw,
        required_columns,
    )
    return df.selectExpr(*entity.key_names, *attributes)


def staged_centroids(staged: Tables) -> DataFrame:
    """Return the centroid of each staged zip prefix."""
    return staged_columns(staged, GEOLOCATION, "latitude", "longitude")


def reduce_batch(entity: Entity, batch: Tables) -> DataFrame:
    """Build one entity's staging rows from a batch of raw tables."""
    return reduce_rows(entity, accepted_rows(entity, batch[entity.raw_table]), batch)


def reduce_rows(
    entity: Entity,
    typed_df: DataFrame,
    batch: Tables,
    attributes: Sequence[str] | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Reduce typed rows to one staging row per key. Product categories use the translations in ``batch``.

    Only ``attributes`` (all by default) are returned and used as tiebreakers. ``extra_aggs`` are additional per-key
    aggregates; each must be the sum or maximum of the column with the same name.
    """
    attributes = attributes or entity.attribute_names
    if entity is GEOLOCATION and "city" in attributes:
        return centroids(
            coordinate_sums_with_city_state(typed_df, **extra_aggs),
            "city",
            "state",
            *extra_aggs,
        )
    if entity is GEOLOCATION:
        return centroids(coordinate_sums(typed_df, **extra_aggs), *extra_aggs)
    if entity is PRODUCTS:
        typed_df = _with_english_category(
            typed_df, category_lookup(batch[TRANSLATIONS])
        )
    versions = with_staged_values(entity, typed_df)
    return select_latest_versions(
        versions, entity.key_names, entity.newest_by, attributes, **extra_aggs
    )


def with_staged_values(entity: Entity, typed_df: DataFrame) -> DataFrame:
    """Apply final staging transformations to validated rows: flag orders as valid and clamp negative amounts to 0."""
    if entity is ORDERS:
        return typed_df.withColumn("is_chronologically_valid", lit(True))
    if entity is ORDER_ITEMS:
        return typed_df.withColumns(
            {name: _clamp_to_zero(name) for name in ("price", "freight_value")}
        )
    return typed_df


def category_lookup(translations: DataFrame) -> DataFrame:
    """Return one English name per normalized category, taking the maximum among duplicates to avoid join fan-out."""
    english_name = ENGLISH_CATEGORY.kind.read(col(ENGLISH_CATEGORY.source))
    return (
        translations.filter("product_category_name IS NOT NULL")
        .groupBy(clean_name(col("product_category_name")).alias("category_name"))
        .agg(
            F.max(english_name).alias(ENGLISH_CATEGORY.name),
            count("*").alias("source_rows"),
        )
    )


def coordinate_sums(
    points: DataFrame, *group_by: str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate typed points into :data:`COORDINATE_SUMS` by zip prefix and the ``group_by`` columns."""
    return points.groupBy("zip_code_prefix", *group_by).agg(
        F.sum("latitude").alias("latitude_sum"),
        F.sum("longitude").alias("longitude_sum"),
        count("*").alias("point_count"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )


def coordinate_sums_with_city_state(
    points: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Return the :func:`coordinate_sums` and the maximum normalized city and state per zip prefix.

    Points are pre-aggregated by raw city and state. This keeps the expensive step a numeric hash aggregate, and
    normalizes each spelling once instead of once per point.
    """
    partial_sums = coordinate_sums(
        points, "raw.geolocation_city", "raw.geolocation_state", **extra_aggs
    )
    return partial_sums.groupBy("zip_code_prefix").agg(
        *(F.sum(name).alias(name) for name in COORDINATE_SUMS),
        F.max(clean_name(col("geolocation_city"))).alias("city"),
        F.max(clean_label(col("geolocation_state"))).alias("state"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )


def centroids(sums_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Compute the mean latitude and longitude of each zip prefix from its :func:`coordinate_sums`."""
    mean_exprs = [
        f"{axis}_sum / point_count AS {axis}" for axis in ("latitude", "longitude")
    ]
    return sums_df.selectExpr("zip_code_prefix", *mean_exprs, *extra_columns)


def _with_english_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    normalized_df = products.withColumn(
        "category_name", clean_name(col("raw.product_category_name"))
    )
    english_name = coalesce(ENGLISH_CATEGORY.name, lit(UNASSIGNED))
    return lookup_join(normalized_df, categories, "category_name").withColumn(
        ENGLISH_CATEGORY.name, english_name
    )


def _clamp_to_zero(column: str) -> Column:
    return expr(f"if({column} < 0, CAST(0 AS {MONEY_TYPE}), {column})")
