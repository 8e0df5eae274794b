"""Helpers for building small test datasets and comparing results."""

import csv
import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.plans.orders import (
    APPROVED_AT,
    DELIVERED,
    SHIPPED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)
from orderloom.sources.loader import Drop
from orderloom.sources.schemas import RAW_TABLES

DAY_1, DAY_2, DAY_3 = (datetime(2018, 9, day, 9) for day in (1, 2, 3))

# With this config, AQE treats a partition of a few thousand rows as skewed.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.shuffle.partitions": "32",
}
# With this config, any query that broadcasts a table fails.
BROADCAST_FAILURE_CONF = {"spark.sql.maxBroadcastTableSize": "1b"}

_TIMESTAMP_ALIASES = {
    "bought": PURCHASED_AT,
    "approved": APPROVED_AT,
    "handed_over": SHIPPED_AT,
    "arrived": DELIVERED,
    "promised": ESTIMATED_DELIVERY_AT,
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def get_sample_dir(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def make_order(order_id: str | None, **columns) -> dict:
    """Build a raw order row. Accepts the timestamp aliases bought, approved, handed_over, arrived and promised."""
    return {"order_id": order_id} | {
        _TIMESTAMP_ALIASES.get(name, name): value for name, value in columns.items()
    }


def make_order_item(order_id: str, item_number: str = "1", **columns) -> dict:
    return {"order_id": order_id, "order_item_id": item_number, **columns}


def make_geolocation(
    zip_prefix: str | None, latitude: str | None, longitude: str | None, **columns
) -> dict:
    return {
        "geolocation_zip_code_prefix": zip_prefix,
        "geolocation_lat": latitude,
        "geolocation_lng": longitude,
        **columns,
    }


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write raw rows to a Parquet file. Omitted data columns are null, and ``loaded_at`` defaults to ``DAY_1``."""
    load_metadata = {"loaded_at": DAY_1, "source_file": RAW_TABLES[table].file_name}
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(RAW_TABLES[table].schema)
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(
        pa.Table.from_pylist([load_metadata | row for row in rows], schema), temp_path
    )
    temp_path.rename(path)


def write_raw(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all nine raw tables to ``folder`` and return its path. Tables are empty unless rows are given."""
    assert set(tables) <= set(RAW_TABLES)
    for table in RAW_TABLES:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def write_drop(
    folder: Path,
    arrived_at: datetime,
    leave_out: Sequence[str] = (),
    **tables: Iterable[dict],
) -> Drop:
    """Write a file drop: one CSV with a header and the given rows for each raw table not in ``leave_out``."""
    folder.mkdir(parents=True)
    for table in RAW_TABLES.values():
        if table.name not in leave_out:
            with (folder / table.file_name).open(
                "w", encoding="utf-8", newline=""
            ) as file:
                writer = csv.DictWriter(file, table.columns, lineterminator="\n")
                writer.writeheader()
                writer.writerows(tables.get(table.name, []))
    return Drop(
        str(folder), {table.file_name: arrived_at for table in RAW_TABLES.values()}
    )


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str, where: str = "true"):
    """Return a DuckDB relation for ``sql`` over the tables in ``data_dir``, with raw tables filtered by ``where``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        condition = where if path.stem in RAW_TABLES else "true"
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}' WHERE {condition}"
        )
    return connection.sql(sql)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, ignoring row order and comparing floats with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:20]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    types = [str(data_type).lower().replace(" ", "") for data_type in expected.types]
    assert actual.dtypes == [
        (name, _SPARK_TYPES.get(t, t))
        for name, t in zip(expected.columns, types, strict=True)
    ]
    assert_same_rows(actual, expected.fetchall())


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, including all AQE changes."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def checked_side_by_side(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Submit ``check(name)`` for each selected test that uses the calling fixture, and yield the futures by name.

    Spark query planning dominates runtime on small tables, so running the checks concurrently saves most of the time.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(min(6, os.cpu_count() or 1))
    try:
        yield {
            name: pool.submit(check, name)
            for name in (test.callspec.params["name"] for test in tests)
        }
    finally:
        pool.shutdown(cancel_futures=True)


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return [repr(v) for v in row if not isinstance(v, float)], [
            v for v in row if isinstance(v, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
