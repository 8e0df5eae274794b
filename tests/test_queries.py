"""Compare queries with their reference SQL on sample, scrambled and empty tables, and check their physical plans."""

import re

import pytest

from orderloom.catalog import QUERIES
from orderloom.plain_sql import load_statements
from tests.support import (
    assert_matches_sql,
    checked_side_by_side,
    get_final_plan,
    get_sample_dir,
    settings,
    write_raw,
)

SQL = {name: sql for name, sql in load_statements().items() if name in QUERIES}


@pytest.fixture(scope="class")
def sample_checks(request, spark):
    def check_query(name):
        result_df = QUERIES[name](spark, get_sample_dir("sf0.01"))
        assert_matches_sql(result_df, SQL[name], get_sample_dir("sf0.01"))
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_final_plan(result_df)
        )

    with checked_side_by_side(request, check_query) as checks:
        yield checks


class TestSampleTables:
    @pytest.mark.parametrize("name", SQL)
    def test_result_and_plan(self, sample_checks, name):
        sample_checks[name].result()


@pytest.fixture(scope="class")
def scrambled_checks(request, spark, scrambled_dir):
    def check_query(name):
        assert_matches_sql(
            QUERIES[name](spark, scrambled_dir), SQL[name], scrambled_dir
        )

    auto_broadcast_disabled = settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with auto_broadcast_disabled, checked_side_by_side(request, check_query) as checks:
        yield checks


class TestScrambledTables:
    @pytest.mark.parametrize("name", SQL)
    def test_result_with_auto_broadcast_disabled(self, scrambled_checks, name):
        scrambled_checks[name].result()


@pytest.fixture(scope="class")
def empty_checks(request, spark, tmp_path_factory):
    raw_dir = write_raw(tmp_path_factory.mktemp("empty"))

    def check_query(name):
        # Use a separate session because several queries publish views with the same names.
        result_df = QUERIES[name](spark.newSession(), raw_dir)
        if name in SQL:
            assert_matches_sql(result_df, SQL[name], raw_dir)
        else:
            expected_row_counts = {
                "silver_restart": 27,
                "silver_backfill": 8,
                "silver_publish": 10,
            }
            assert len(result_df.collect()) == expected_row_counts.get(name, 0)

    with checked_side_by_side(request, check_query) as checks:
        yield checks


class TestEmptyTables:
    @pytest.mark.parametrize(
        "name", [name for name in QUERIES if name != "file_contract_report"]
    )
    def test_result(self, empty_checks, name):
        empty_checks[name].result()


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("repeat_purchase_rate", {"order", "customer"}),
        ("approx_distinct_buyers", {"order", "customer"}),
        (
            "fact_order_items",
            {"order", "order_item", "customer", "seller", "product", "geolocation"},
        ),
        (
            "dq_star_key_holes",
            {"order", "order_item", "order_review", "customer", "seller", "product"},
        ),
    ],
)
def test_reads_only_required_tables(spark, name, tables):
    input_files = QUERIES[name](spark, get_sample_dir("sf0.001")).inputFiles()
    assert {re.search(r"(\w+)_raw\.parquet", path)[1] for path in input_files} == tables


def test_scans_prune_columns_and_push_down_null_key_filters(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(QUERIES["fact_reviews"](spark, get_sample_dir("sf0.001")))
    assert "review_comment_message" not in plan
    assert "PushedFilters: [IsNotNull(review_id), IsNotNull(order_id)]" in plan


@pytest.mark.parametrize(
    ("name", "unused_columns"),
    [
        (
            "fact_order_items",
            {
                "geolocation_city",
                "shipping_limit_date",
                "product_weight_g",
                "source_file",
            },
        ),
        ("dim_customer", {"geolocation_city", "geolocation_state", "source_file"}),
        (
            "dq_gate_counts",
            {
                "review_comment_message",
                "geolocation_city",
                "order_status",
                "source_file",
            },
        ),
        (
            "load_drop_rates",
            {"review_comment_message", "customer_city", "price", "source_file"},
        ),
        (
            "repeat_purchase_rate",
            {"order_status", "order_approved_at", "order_estimated_delivery_date"},
        ),
        (
            "revenue_reconciliation",
            {"order_status", "order_approved_at", "source_file"},
        ),
    ],
)
def test_prunes_unused_columns(spark, name, unused_columns):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(QUERIES[name](spark, get_sample_dir("sf0.001")))
    read_columns = set(
        re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: struct(<.*>)", plan)))
    )
    assert read_columns and not read_columns & unused_columns
