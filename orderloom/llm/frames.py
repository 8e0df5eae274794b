"""Shared DataFrame helpers for running Python on small Arrow batches and joining results back to the input rows."""

from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from orderloom.operators.components import connected_components
from orderloom.operators.joins import broadcast_if_small, lookup_join
from orderloom.sources.scratch import materialize

# A task's arrays use about 40x the size of a batch's text, and Spark's default allows batches of up to 64 MB.
BATCH_BYTES = "2m"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Estimated size of one document key in a broadcast table.
_KEY_BYTES = 128

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` over batches of about :data:`BATCH_BYTES`."""
    _set_default_batch_bytes(df.sparkSession)
    return df.mapInArrow(func, schema)


def apply_arrow_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    *cols: Column | str,
) -> Column:
    """Apply ``func`` to ``cols`` as an Arrow UDF. All other columns stay in the JVM."""

    def compute(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    _set_default_batch_bytes(spark)
    # Mark the UDF nondeterministic so that a filter on its result does not make Spark evaluate it twice.
    return arrow_udf(compute, return_type).asNondeterministic()(*cols)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with any input column."""
    return f"_{uuid4().hex}"


def document_key() -> Column:
    """Return a non-null key that sorts by id and distinguishes documents even if ids are null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("id"), xxhash64("text").alias("text_hash")
    )


def join_as_struct(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``lookup_df`` on its ``key``, nesting its other columns in ``output_col`` (null if unmatched)."""
    key_name = temp_column_name()
    nested_df = lookup_df.select(
        col("key").alias(key_name),
        struct(*lookup_df.drop("key").columns).alias(output_col),
    )
    return lookup_join(df.withColumn(key_name, join_key), nested_df, key_name).drop(
        key_name
    )


def filter_by_key(
    documents: DataFrame, keys: DataFrame, key_count: int, how: str
) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the documents whose key is in the ``key`` column of ``keys``.

    ``key_count`` is the number of rows in ``keys`` and determines whether it is broadcast.
    """
    key_name = temp_column_name()
    join_keys = broadcast_if_small(
        keys.select(col("key").alias(key_name)), key_count * _KEY_BYTES
    )
    return (
        documents.withColumn(key_name, document_key())
        .join(join_keys, key_name, how)
        .drop(key_name)
    )


def bounded_sample(df: DataFrame, row_count: int, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows deterministically by content hash, or return all if ``row_count <= limit``."""
    if row_count <= limit:
        return df
    hash_bucket = pmod(xxhash64(*df.columns), lit(row_count))
    return df.filter(hash_bucket < limit).orderBy(hash_bucket, *df.columns).limit(limit)


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each node's connected component.

    ``nodes`` needs the columns ``node`` and ``first_id``, and ``edges`` needs ``a`` and ``b``.
    """
    components = materialize(
        lookup_join(
            connected_components(edges), nodes.select("node", "first_id"), "node"
        ),
        "components",
    )
    min_ids = components.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = lookup_join(components, min_ids, "component").select(
        "node", "component_id"
    )
    return lookup_join(nodes, assignments, "node").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )


def _set_default_batch_bytes(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
