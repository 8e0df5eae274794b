from datetime import datetime
from decimal import Decimal

import pytest

from orderloom.plans import queries
from orderloom.plans.entities import ENTITIES, ORDERS
from orderloom.plans.merge import BatchStamp, merge_period, merge_reduced
from orderloom.plans.staging import open_staged, reduce_batch, staged_columns
from orderloom.quality.attrition import write_quarantine
from orderloom.quality.queries import (
    dq_gate_counts,
    dq_quarantine_rows,
    dq_stale_order_columns,
)
from orderloom.sources.raw import open_raw
from orderloom.sources.zone import Zone
from tests.support import (
    DAY_1,
    DAY_2,
    assert_same_rows,
    make_order_item,
    make_order,
    make_geolocation,
    get_sample_dir,
    write_raw,
)


def test_rejected_rows_report_first_violation_and_metrics_count_all_violations(
    spark, tmp_path
):
    raw_dir = write_raw(
        tmp_path,
        geolocation_raw=[
            make_geolocation("edge", "-33.8", "-74.0", geolocation_city="Itajá"),
            make_geolocation(" edge", "5.3", "-34.7", geolocation_state=" sp"),
            make_geolocation("north", "5.31", None),
            make_geolocation("endless", " NaN", "-40"),
            make_geolocation("words", "abc", "-40"),
            make_geolocation(None, "50", "-40"),
        ],
        order_raw=[
            make_order("same instant", bought="2018-01-02", arrived="2018-01-02"),
            make_order("undelivered", bought="junk"),
            make_order("early", bought="2018-01-02", arrived="2018-01-01"),
            make_order("unreadable", bought="2018-01-02", arrived=" "),
            make_order("unbought", arrived="2018-01-01"),
            make_order(None, bought="2018-01-02", arrived="2018-01-01"),
        ],
        order_item_raw=[make_order_item("o", "abc", price="-1"), make_order_item("o")],
    )
    staged = open_staged(spark, raw_dir)
    assert_same_rows(
        staged["geolocation_stg"], [("edge", -14.25, -54.35, "ITAJ", "SP")]
    )
    assert_same_rows(
        staged["order_stg"].select("order_id"), [("same instant",), ("undelivered",)]
    )
    assert_same_rows(
        dq_quarantine_rows(spark, raw_dir).select("key_1", "reason"),
        [
            *[(None, "NULL_KEY")] * 2,
            ("o", "KEY_CAST_FAILURE"),
            *[(key, "OUT_OF_BOUNDS") for key in ("north", "endless")],
            ("early", "CHRONOLOGY_VIOLATION"),
            *[(key, "CAST_FAILURE") for key in ("words", "unreadable", "unbought")],
        ],
    )
    assert {
        row[:2]: row[2] for row in dq_gate_counts(spark, raw_dir).collect() if row[2]
    } == {
        ("PRIMARY_KEY_CONSTRAINT", "GEOLOCATION_RAW"): 1,
        ("PRIMARY_KEY_CONSTRAINT", "STR_ORDER_RAW"): 1,
        ("RANGE_BOUNDS_CONSTRAINT", "GEOLOCATION_RAW"): 3,
        ("CHRONOLOGY_VIOLATION", "STR_ORDER_RAW"): 2,
        ("FORMAT_VALUE_CONSTRAINT", "STR_ORDER_ITEM_RAW"): 1,
        ("REFERENTIAL_INTEGRITY", "ORDER_ITEM"): 1,
    }


def test_deduplication_uses_cleaned_keys_and_values(spark, tmp_path):
    raw_dir = write_raw(
        tmp_path,
        order_raw=[
            make_order("A", bought="2018-01-02", order_status="later purchase"),
            make_order(
                " a", bought="2018-01-01", order_status="later load", loaded_at=DAY_2
            ),
            make_order("b", order_status="no purchase"),
            make_order(
                "b", bought="2018-01-01", order_status="later load", loaded_at=DAY_2
            ),
        ],
        order_item_raw=[
            {
                "order_id": "a",
                "order_item_id": "01",
                "price": "-1",
                "freight_value": "2",
            },
            {
                "order_id": "A",
                "order_item_id": "1.0",
                "price": "-5",
                "freight_value": "3",
            },
            {"order_id": "", "order_item_id": "1", "price": "123456789.00"},
        ],
    )
    staged = open_staged(spark, raw_dir)
    assert_same_rows(
        staged["order_stg"].select("order_status"),
        [("LATER PURCHASE",), ("NO PURCHASE",)],
    )
    items_df = staged["order_item_stg"].drop("product_id", "seller_id")
    assert_same_rows(
        items_df, [("a", 1, Decimal("0.00"), Decimal("3.00")), ("", 1, None, None)]
    )


def test_merge_updates_only_status_and_delivery_for_existing_order(spark, tmp_path):
    versions = [
        make_order(
            "a", bought="2018-01-01", promised="2018-01-09", order_status="created"
        ),
        make_order(
            "a",
            bought="2018-01-02",
            approved="2018-01-03",
            arrived="2018-01-05",
            loaded_at=DAY_2,
        ),
    ]
    raw_dir = write_raw(tmp_path, order_raw=versions)
    timestamps = (
        datetime(2018, 1, 1),
        None,
        None,
        datetime(2018, 1, 5),
        datetime(2018, 1, 9),
    )
    assert_same_rows(
        queries.merge_orders(spark, raw_dir),
        [("a", None, None, *timestamps, True, DAY_1.date(), DAY_2.date())],
    )
    assert dict(
        dq_stale_order_columns(spark, raw_dir)
        .select("column_name", "stale_kind")
        .collect()
    ) == {
        "order_purchase_timestamp": "OUTDATED",
        "order_approved_at": "NEVER_FILLED",
        "order_estimated_delivery_date": "WITHDRAWN",
    }


def test_late_arriving_translation_is_not_applied_retroactively(spark, tmp_path):
    raw_dir = write_raw(
        tmp_path,
        product_raw=[
            {"product_id": "early", "product_category_name": "pipa_leve"},
            {
                "product_id": "late",
                "product_category_name": "PIPA-LEVE",
                "loaded_at": DAY_2,
            },
        ],
        category_translation_raw=[
            {
                "product_category_name": "pipa_leve",
                "product_category_name_english": english_name,
                "loaded_at": DAY_2,
            }
            for english_name in ("light_kites", "kites", None)
        ],
    )
    merged_df = queries.merge_products(spark, raw_dir).select(
        "product_id", "category_name_english"
    )
    assert_same_rows(merged_df, [("early", "UNASSIGNED"), ("late", "LIGHTKITES")])


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.table)
def test_batch_merge_is_idempotent(spark, tmp_path, entity):
    batch = open_raw(spark, get_sample_dir("sf0.001"))
    stamp = BatchStamp()
    with Zone(spark, str(tmp_path)).transaction() as transaction:
        transaction.create_if_missing(entity.table, entity.schema())
        first_counts = merge_reduced(
            transaction, entity, reduce_batch(entity, batch), stamp
        )
        first_merge_df = transaction[entity.table]
        second_counts = merge_reduced(
            transaction, entity, reduce_batch(entity, batch), stamp
        )
    assert (second_counts.inserted, second_counts.updated) == (0, first_counts.inserted)
    assert_same_rows(transaction[entity.table], first_merge_df)


@pytest.mark.parametrize(
    "large_table_rows", [1, 1000], ids=["large table", "small table"]
)
def test_replaying_daily_batch_preserves_data_and_audit_columns(
    spark, tmp_path, large_table_rows
):
    raw = open_raw(spark, get_sample_dir("sf0.001"))
    zone = Zone(spark, str(tmp_path), large_table_rows)
    first_day, second_day, *_ = raw.load_dates([ORDERS.raw_table])
    for day in (first_day, second_day, second_day):
        merge_period(zone, ORDERS, raw, day, day)
    assert_same_rows(
        zone.snapshot(version=3)[ORDERS.table], zone.snapshot(version=2)[ORDERS.table]
    )


def test_quarantines_each_rejected_row_once_across_runs(spark, tmp_path):
    zone = Zone(spark, str(tmp_path / "quality"))
    sellers = []
    for day in (DAY_1, DAY_2):
        sellers += [
            {"loaded_at": day},
            {"loaded_at": day},
            {"seller_id": "s", "loaded_at": day},
        ]
        quarantine = write_quarantine(
            zone, open_raw(spark, write_raw(tmp_path / "input", seller_raw=sellers))
        )
    expected = [(DAY_1, "NULL_KEY"), (DAY_2, "NULL_KEY")] * 2
    assert_same_rows(
        quarantine["seller_raw_quarantine"].select("loaded_at", "reason"), expected
    )


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.table)
def test_pruning_trailing_attributes_preserves_preceding_values(
    spark, scrambled_dir, entity
):
    staged = open_staged(spark, scrambled_dir)
    full_rows = staged[entity.table].collect()
    for attribute in entity.attribute_names:
        expected = [
            [row[name] for name in (*entity.key_names, attribute)] for row in full_rows
        ]
        assert_same_rows(staged_columns(staged, entity, attribute), expected)
