import math
from datetime import date, datetime

import pytest

from orderloom.functions.geo import EARTH_RADIUS_KM
from orderloom.functions.keys import UNKNOWN_KEY
from orderloom.plain_sql import load_statements
from orderloom.plans import queries
from orderloom.plans.orders import with_delivery_status
from orderloom.plans.publish import control_totals, publish_to_catalog, publish_views
from orderloom.plans.refresh import fact_with_changes, refresh_fact
from orderloom.plans.staging import open_staged
from orderloom.plans.star import dim_date
from orderloom.sources.raw import open_raw
from orderloom.sources.zone import Zone
from tests.support import (
    DAY_1,
    DAY_2,
    assert_matches_sql,
    assert_same_rows,
    make_order_item,
    make_order,
    make_geolocation,
    run_sql,
    write_raw,
)

KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180


def test_dim_date_range_and_attributes(spark):
    days = dim_date(spark).collect()
    assert len(days) == 1200 and days[-1].full_date == date(2019, 4, 14)
    assert days[0] == (20160101, date(2016, 1, 1), 2016, 1, 1, "Jan", 5, False)
    assert [(day.day_of_week, day.is_weekend) for day in days[1:4]] == [
        (6, True),
        (0, True),
        (1, False),
    ]


def test_delivery_status_flags_late_orders(spark, tmp_path):
    cases = [
        (make_order("canceled", order_status="Canceled", promised="2030-01-01"), 1),
        (make_order("overdue", promised="2018-09-30 23:59:59"), 1),
        (make_order("due at the as-of time", promised="2018-10-01"), None),
        (make_order("nothing known"), None),
        (
            make_order(
                "afternoon",
                bought="2018-01-01 23:59:00",
                arrived="2018-01-02 00:01:00",
                promised="2018-01-02",
            ),
            1,
        ),
        (
            make_order(
                "on the dot",
                bought="2018-01-01",
                arrived="2018-01-02",
                promised="2018-01-02",
            ),
            0,
        ),
        (make_order("no promise", bought="2018-01-01", arrived="2018-01-02"), 0),
    ]
    orders_df = open_staged(
        spark, write_raw(tmp_path, order_raw=[row for row, _ in cases])
    )["order_stg"]
    actual = {row.order_id: row for row in with_delivery_status(orders_df).collect()}
    assert {key: row.is_late for key, row in actual.items()} == {
        row["order_id"]: is_late for row, is_late in cases
    }
    assert (
        actual["afternoon"].delivery_days_actual,
        actual["afternoon"].delay_days,
    ) == (1, 0)
    assert (
        with_delivery_status(orders_df, datetime(2019, 1, 1))
        .filter("is_late IS NULL")
        .count()
        == 1
    )


def test_unmatched_dimension_keys_fall_back_to_unknown_member(spark, tmp_path):
    zip_prefixes = {"near": "1", "far": "2", "nowhere": "9", "literal": "UNKNOWN"}
    raw_dir = write_raw(
        tmp_path,
        geolocation_raw=[
            make_geolocation("1", "0", "-40"),
            make_geolocation("2", "0", "-50"),
            make_geolocation("UNKNOWN", "0", "-41"),
        ],
        seller_raw=[{"seller_id": "s", "seller_zip_code_prefix": "1"}],
        customer_raw=[
            {"customer_id": name, "customer_zip_code_prefix": prefix}
            for name, prefix in zip_prefixes.items()
        ],
        order_raw=[
            make_order(name, customer_id=name) for name in (*zip_prefixes, "stranger")
        ],
        order_item_raw=[
            make_order_item(name, seller_id="s", product_id="p")
            for name in (*zip_prefixes, "stranger", "no order")
        ],
    )
    facts_by_order = {
        row.order_id: row for row in queries.fact_order_items(spark, raw_dir).collect()
    }
    distance_degrees = {
        name: row.avg_distance_km / KM_PER_DEGREE
        for name, row in facts_by_order.items()
    }
    assert distance_degrees == pytest.approx(
        {"near": 0, "far": 10, "nowhere": 40, "literal": 40, "stranger": 0}
    )
    assert (
        facts_by_order["stranger"].customer_key
        == facts_by_order["near"].product_key
        == UNKNOWN_KEY
    )
    unknown_member_df = queries.dim_geography(spark, raw_dir).filter(
        "zip_code_prefix = 'UNKNOWN'"
    )
    assert_same_rows(
        unknown_member_df, [(UNKNOWN_KEY, "UNKNOWN", 0.0, 0.0, "UNKNOWN", "UNKNOWN")]
    )


def test_product_volume_is_exact_or_null(spark, tmp_path):
    sizes = {
        "large": ("2000", "2000", "2000"),
        "huge": ("2147483647",) * 3,
        "flat": ("1", None, "1"),
    }
    size_columns = ["product_length_cm", "product_height_cm", "product_width_cm"]
    products = [
        {"product_id": key, **dict(zip(size_columns, size, strict=True))}
        for key, size in sizes.items()
    ]
    dim_product_df = queries.dim_product(
        spark, write_raw(tmp_path, product_raw=products)
    )
    volumes_df = dim_product_df.select("product_id", "product_volume_cm3")
    assert dict(volumes_df.collect()) == {
        "large": 8_000_000_000,
        "huge": None,
        "flat": None,
        "UNKNOWN": 0,
    }


@pytest.mark.parametrize("database", [None, "published"])
def test_republishing_replaces_existing_relations(spark, tmp_path, database):
    zone = Zone(spark, str(tmp_path / "star"))
    for count in (2, 1):
        payments = [
            {"order_id": "o", "payment_sequential": str(n), "payment_value": "1.5"}
            for n in range(count)
        ]
        staged = open_staged(
            spark, write_raw(tmp_path / str(count), order_payment_raw=payments)
        )
        relation_names = (
            publish_to_catalog(zone, staged, database)
            if database
            else publish_views(spark, staged)
        )
    totals = {
        row[0]: row[1:] for row in control_totals(spark, relation_names).collect()
    }
    assert len(totals) == 8
    assert (totals["fact_payments"], totals["fact_order_items"]) == (
        (1, 0, 1.5),
        (0, 0, 0),
    )
    assert totals["dim_product"] == totals["dim_geography"] == (1, 1, None)


def test_refresh_applies_late_arriving_parents_and_centroid_shifts_idempotently(
    spark, tmp_path
):
    names = ["same", "moved", "late order", "late product", "corrected"]
    raw_dir = write_raw(
        tmp_path / "input",
        geolocation_raw=[
            make_geolocation("1", "0", "-40"),
            make_geolocation("2", "0", "-42"),
            make_geolocation("2", "0", "-44", loaded_at=DAY_2),
        ],
        seller_raw=[{"seller_id": "s", "seller_zip_code_prefix": "1"}],
        customer_raw=[
            {"customer_id": n, "customer_zip_code_prefix": "2" if n == "moved" else "1"}
            for n in names
        ],
        product_raw=[
            {"product_id": n, "loaded_at": DAY_2 if n == "late product" else DAY_1}
            for n in names
        ],
        order_raw=[
            make_order(
                n, customer_id=n, loaded_at=DAY_2 if n == "late order" else DAY_1
            )
            for n in names
        ],
        order_item_raw=[
            *(make_order_item(n, seller_id="s", product_id=n) for n in names),
            make_order_item("CORRECTED", loaded_at=DAY_2),
        ],
    )
    raw = open_raw(spark, raw_dir)
    zone = Zone(spark, str(tmp_path / "gold"))
    refresh_fact(zone, raw, DAY_1.date())
    refresh_fact(zone, raw, DAY_2.date())
    before_replay_df = fact_with_changes(zone.snapshot())
    refresh_fact(zone, raw, DAY_2.date())

    change_types = dict(before_replay_df.select("order_id", "change_type").collect())
    assert [change_types[name] for name in names] == [
        "SAME",
        "SAME",
        "INSERTED",
        "CHANGED",
        "CHANGED",
    ]
    assert_same_rows(
        before_replay_df.drop("change_type"), queries.fact_order_items(spark, raw_dir)
    )
    assert_same_rows(fact_with_changes(zone.snapshot()), before_replay_df)


def test_refresh_reads_only_new_load_and_flags_overdue_items_when_as_of_advances(
    spark, tmp_path
):
    zone = Zone(spark, str(tmp_path / "gold"))
    order_dates = {"promised": "2018-09-05"}
    first_load_dir = write_raw(
        tmp_path / "1",
        order_raw=[make_order("a", **order_dates)],
        order_item_raw=[make_order_item("a"), make_order_item("b")],
    )
    refresh_fact(zone, open_raw(spark, first_load_dir), DAY_1.date(), as_of=DAY_1)
    # This input omits the first load, so the refresh cannot rely on rereading it.
    second_load = open_raw(
        spark, write_raw(tmp_path / "2", order_raw=[make_order("b", loaded_at=DAY_2)])
    )
    for as_of, expected in [
        (DAY_2, [("a", None, "SAME"), ("b", None, "INSERTED")]),
        (DAY_2.replace(day=20), [("a", 1, "CHANGED"), ("b", None, "SAME")]),
    ]:
        refresh_fact(zone, second_load, as_of.date(), as_of)
        assert_same_rows(
            fact_with_changes(zone.snapshot()).select(
                "order_id", "is_late", "change_type"
            ),
            expected,
        )


def test_refresh_matches_diff_of_two_full_builds(spark, scrambled_dir):
    sql = load_statements()["fact_order_items"]
    before = {
        row[1:3]: row[:-1]
        for row in run_sql(sql, scrambled_dir, "loaded_at < '2018-10-01'").fetchall()
    }
    expected = [
        (
            *row,
            (
                "INSERTED"
                if row[1:3] not in before
                else "SAME" if before[row[1:3]] == row[:-1] else "CHANGED"
            ),
        )
        for row in run_sql(sql, scrambled_dir).fetchall()
    ]
    assert {row[-1] for row in expected} == {"INSERTED", "CHANGED", "SAME"}
    assert_same_rows(queries.refresh_fact_order_items(spark, scrambled_dir), expected)


def test_incremental_refreshes_match_full_build(spark, tmp_path, scrambled_dir):
    raw = open_raw(spark, scrambled_dir)
    zone = Zone(spark, str(tmp_path))
    for day in raw.load_dates()[::2]:
        refresh_fact(zone, raw, day)
    fact_df = fact_with_changes(zone.snapshot()).drop("change_type")
    assert_matches_sql(fact_df, load_statements()["fact_order_items"], scrambled_dir)
