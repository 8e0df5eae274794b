"""Named collections of DataFrames, and helpers for working with multiple tables."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

Tables = Mapping[str, DataFrame]

MAX_THREADS = 32


class LazyTables(Mapping[str, DataFrame]):
    """Tables that are loaded on first access, so that a report opens only the ones it needs."""

    def __init__(self, names: Iterable[str], open_table: Callable[[str], DataFrame]):
        self._frames: dict[str, DataFrame | None] = dict.fromkeys(names)
        self._open_table = open_table

    def __getitem__(self, name: str) -> DataFrame:
        if self._frames[name] is None:
            self._frames[name] = self._open_table(name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has optimizer size statistics and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``func`` on the items concurrently, so that small tables do not queue behind large ones.

    All calls finish before the first error is raised, which lets the caller roll back safely.
    """
    # Each call gets its own copy of the caller's job group and tags, so that cancellation propagates to it.
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
