"""Check that queries run on every batch or read do not broadcast tables that grow over time."""

import pytest

from orderloom.plans.audit import count_orphan_items
from orderloom.plans.batch import run_daily_batches
from orderloom.plans.live import publish_live_star
from orderloom.plans.publish import control_totals, publish_staging
from orderloom.sources.raw import open_raw
from orderloom.sources.zone import MergeCounts, Zone
from tests.support import (
    DAY_2,
    DAY_3,
    BROADCAST_FAILURE_CONF,
    assert_same_rows,
    make_order_item,
    make_order,
    make_geolocation,
    settings,
    write_raw,
)


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    """Return a zone of bucketed tables in a separate Spark session, after a second batch has corrected one price."""
    data_dir = write_raw(
        tmp_path_factory.mktemp("raw"),
        order_raw=[make_order("o", customer_id="c", bought="2018-08-30")],
        order_item_raw=[
            make_order_item("o", product_id="p", seller_id="s", price="3"),
            make_order_item("o", "2", product_id="missing", price="4"),
            make_order_item("o", "2", product_id="missing", price="5", loaded_at=DAY_2),
        ],
        customer_raw=[{"customer_id": "c", "customer_zip_code_prefix": "1"}],
        seller_raw=[
            {"seller_id": "s", "seller_zip_code_prefix": "2"},
            {"seller_id": "nowhere"},
        ],
        product_raw=[{"product_id": "p"}],
        geolocation_raw=[
            make_geolocation("1", "0", "-40"),
            make_geolocation("2", "0", "-41"),
        ],
    )
    zone = Zone(
        spark.newSession(), str(tmp_path_factory.mktemp("staging")), large_table_rows=1
    )
    run_daily_batches(open_raw(zone.spark, data_dir), zone)
    return zone


def test_live_star_schema_is_read_without_broadcasts(staged):
    relation_names = publish_live_star(staged)
    with settings(staged.spark, BROADCAST_FAILURE_CONF):
        totals = {
            row.relation_name: row
            for row in control_totals(
                staged.spark, relation_names, with_deliveries=True
            ).collect()
        }
    assert (
        totals["dim_customer"].placeholder_rows,
        totals["dim_seller"].placeholder_rows,
    ) == (0, 1)
    fact_totals = totals["fact_order_items"]
    assert (
        fact_totals.row_count,
        fact_totals.amount,
        round(fact_totals.total_distance_km),
    ) == (2, 8, 111)


def test_published_table_reflects_updates_without_broadcasts(staged):
    publish_staging(staged)
    assert staged.snapshot().stored["order_item_stg"].updated_rows == 1
    with settings(staged.spark, BROADCAST_FAILURE_CONF):
        assert_same_rows(
            staged.spark.sql("SELECT price FROM order_item_stg"), [(3,), (5,)]
        )


def test_orphan_items_are_counted_without_broadcasting_products(staged):
    with settings(staged.spark, BROADCAST_FAILURE_CONF):
        assert_same_rows(count_orphan_items(staged.snapshot()), [(1,)])


def test_daily_batches_are_merged_without_broadcasts(spark, tmp_path):
    sellers = [
        {"seller_id": "a"},
        {"seller_id": "a", "loaded_at": DAY_2},
        {"seller_id": "b", "loaded_at": DAY_2},
    ]
    raw_tables = open_raw(spark, write_raw(tmp_path / "input", seller_raw=sellers))
    with settings(spark, BROADCAST_FAILURE_CONF):
        reports = run_daily_batches(
            raw_tables, Zone(spark, str(tmp_path / "zone"), large_table_rows=1)
        )
    assert [report.tables["seller_stg"].merged for report in reports] == [
        MergeCounts(1, 0),
        MergeCounts(1, 1),
    ]


def test_batch_is_rolled_back_and_retried_without_broadcasts(spark, tmp_path):
    sellers = [
        {"seller_id": "a"},
        {"seller_id": "a", "seller_city": "x" * 101, "loaded_at": DAY_2},
        {"seller_id": "a", "seller_city": "short", "loaded_at": DAY_3},
    ]
    raw_tables = open_raw(spark, write_raw(tmp_path / "input", seller_raw=sellers))
    with settings(spark, BROADCAST_FAILURE_CONF):
        reports = run_daily_batches(
            raw_tables, Zone(spark, str(tmp_path / "zone"), large_table_rows=1)
        )
    assert [(report.is_committed, report.rows_read) for report in reports] == [
        (True, 1),
        (False, 1),
        (True, 2),
    ]
    assert reports[-1].tables["seller_stg"].merged == MergeCounts(0, 1)
