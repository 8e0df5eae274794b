"""Read and write bucketed Parquet directories, which can be joined on the bucket keys without a shuffle.

Spark keeps bucketing metadata only in the catalog, so a directory is registered as an external table just long
enough to write it or plan its scan. Dropping an external table does not delete its files.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_BUCKET = 2_000_000
MIN_BUCKETS, MAX_BUCKETS = 8, 65_536


def bucket_count(row_count: int) -> int:
    """Return a power of two giving at most :data:`ROWS_PER_BUCKET` rows per bucket, clamped to the bucket limits."""
    return min(
        max(
            2 ** math.ceil(math.log2(max(row_count / ROWS_PER_BUCKET, 1))), MIN_BUCKETS
        ),
        MAX_BUCKETS,
    )


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write ``df`` to a new bucketed directory, with one file per bucket if it is already partitioned by ``keys``."""
    with _temporary_table(df.sparkSession) as name:
        df.write.format("parquet").bucketBy(num_buckets, *keys).sortBy(
            *keys
        ).saveAsTable(name, path=path)


def read_bucketed(
    spark: SparkSession,
    pattern: str,
    schema: str,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read all directories matching a glob pattern. They must have been written with these keys and bucket count."""
    layout = (
        f"USING parquet CLUSTERED BY ({', '.join(keys)}) INTO {num_buckets} BUCKETS"
    )
    location = pattern.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as name:
        spark.sql(f"CREATE TABLE {name} ({schema}) {layout} LOCATION '{location}'")
        return spark.table(name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"orderloom_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
