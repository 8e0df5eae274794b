"""Test reports on small synthetic datasets against hand-calculated expected values."""

import math
from datetime import date

import pytest

from orderloom.marts import queries as marts
from orderloom.quality import queries as quality
from tests.support import (
    DAY_2,
    DAY_3,
    assert_same_rows,
    make_order_item,
    make_order,
    make_geolocation,
    write_raw,
)

JANUARY = date(2018, 1, 1)
FEBRUARY = date(2018, 2, 1)
# Length of one degree of longitude at the equator.
KM_PER_DEGREE = 6371.009 * math.pi / 180


def make_payment(
    order_id: str,
    sequence_number: int,
    payment_type: str | None,
    value: str,
    installments: str | None = None,
) -> dict:
    columns = (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_value",
        "payment_installments",
    )
    return dict(
        zip(
            columns,
            (order_id, str(sequence_number), payment_type, value, installments),
            strict=True,
        )
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write raw tables for three orders and return the data directory.

    Buyer ann places order a (two sellers, delivered on time) on 31 January and order b (delivered late) a day later.
    Buyer bob's order c is still open.
    """
    milestones = ("bought", "approved", "handed_over", "arrived", "promised")
    timestamps_by_order = {
        "a": (
            "2018-01-31",
            "2018-01-31 02:00:00",
            "2018-02-01",
            "2018-02-04",
            "2018-02-10",
        ),
        "b": (
            "2018-02-01",
            "2018-02-01 06:00:00",
            "2018-02-02",
            "2018-02-11",
            "2018-02-05",
        ),
        "c": ("2018-02-01", "2018-01-31", None, None, "2019-01-01"),
    }
    order_items = [
        ("a", "1", "near", "kite", "10", "1"),
        ("a", "2", "near", "kite", "20", "3"),
        ("a", "3", "far", "unlisted", "70", "8"),
        ("b", "1", "near", "kite", "40", "5"),
        ("c", "1", "small", "kite", "5", None),
        ("no order", "1", "near", "kite", "999", "9"),
    ]
    sellers = [
        ("near", "1", "NE"),
        ("far", "2", "FA"),
        ("small", None, None),
        ("idle", "1", "NE"),
    ]
    return write_raw(
        tmp_path_factory.mktemp("shop"),
        order_raw=[
            make_order(
                order_id,
                customer_id=order_id,
                **dict(zip(milestones, timestamps, strict=True)),
            )
            for order_id, timestamps in timestamps_by_order.items()
        ],
        customer_raw=[
            {
                "customer_id": customer_id,
                "customer_unique_id": buyer,
                "customer_zip_code_prefix": "0",
                "customer_state": "HO",
            }
            for customer_id, buyer in [("a", "ann"), ("b", "ann"), ("c", "bob")]
        ],
        seller_raw=[
            {"seller_id": s, "seller_zip_code_prefix": z, "seller_state": state}
            for s, z, state in sellers
        ],
        geolocation_raw=[
            make_geolocation("0", "0", "-40"),
            make_geolocation("1", "0", "-41"),
            make_geolocation("2", "0", "-42"),
        ],
        product_raw=[{"product_id": "kite", "product_category_name": "pipa"}],
        category_translation_raw=[
            {"product_category_name": "pipa", "product_category_name_english": "toys"}
        ],
        order_item_raw=[
            make_order_item(*k, seller_id=s, product_id=p, price=v, freight_value=f)
            for *k, s, p, v, f in order_items
        ],
        order_review_raw=[
            {"review_id": "r", "order_id": o, "review_score": s}
            for o, s in [("a", "5"), ("b", "2")]
        ],
        order_payment_raw=[
            make_payment("a", 1, "voucher", "10", "1"),
            make_payment("a", 2, "voucher", "-2", "2"),
            make_payment("a", 3, "card", "104", "6"),
            make_payment("b", 1, None, "45"),
            make_payment("c", 1, None, "5"),
        ],
    )


def test_backlog_updates_on_each_milestone_date(spark, shop):
    backlog_by_date = {
        row.full_date.isoformat(): row[1:]
        for row in marts.open_order_backlog(spark, shop).collect()
    }
    expected = {
        "2018-01-30": (0, 0, 0, 0),
        "2018-01-31": (0, 1, 0, 0),
        "2018-02-01": (0, 2, 1, 0),
        "2018-02-03": (0, 1, 2, 0),
        "2018-02-04": (0, 1, 1, 0),
        "2018-02-05": (0, 1, 1, 0),
        "2018-02-06": (0, 1, 1, 1),
        "2018-02-11": (0, 1, 0, 0),
        "2019-01-02": (0, 1, 0, 1),
    }
    assert (
        len(backlog_by_date) == 1200
        and {day: backlog_by_date[day] for day in expected} == expected
    )


def test_order_trend_uses_28_day_rolling_window(spark, shop):
    trend_by_date = {
        row.full_date.isoformat(): row[1:]
        for row in marts.daily_order_trend(spark, shop).collect()
    }
    expected = {
        "2018-01-31": (1, 112, 1, 1, 0.0),
        "2018-02-01": (2, 50, 3, 2, 0.5),
        "2018-02-27": (0, 0, 3, 2, 0.5),
        "2018-02-28": (0, 0, 2, 2, 1.0),
        "2018-03-01": (0, 0, 0, 0, None),
    }
    assert {day: trend_by_date[day] for day in expected} == expected


def test_cohort_retention_uses_calendar_month_offsets(spark, shop):
    expected = [
        (JANUARY, 0, 1, 1, 1.0, 1, 112),
        (JANUARY, 1, 1, 1, 1.0, 1, 45),
        (FEBRUARY, 0, 1, 1, 1.0, 1, 5),
    ]
    assert_same_rows(marts.cohort_retention(spark, shop), expected)


def test_rollup_totals_count_multi_category_order_once(spark, shop):
    totals = [
        ("TOYS", 4, 3, 75, 9, 1 / 3),
        ("UNASSIGNED", 1, 1, 70, 8, 0.0),
        ("all", 5, 3, 145, 17, 0.25),
    ]
    january = [
        ("TOYS", 2, 1, 30, 4, 0.0),
        ("UNASSIGNED", 1, 1, 70, 8, 0.0),
        ("all", 3, 1, 100, 12, 0.0),
    ]
    february = [("TOYS", 2, 2, 45, 5, 1.0), ("all", 2, 2, 45, 5, 1.0)]
    rows_by_period = {
        "all": totals,
        "2018": totals,
        "2018-Q1": totals,
        "2018-01": january,
        "2018-02": february,
    }
    assert_same_rows(
        marts.revenue_rollup(spark, shop),
        [(period, *row) for period in rows_by_period for row in rows_by_period[period]],
    )


def test_counts_order_once_per_shipping_lane(spark, shop):
    expected = [
        ("NE", "HO", 3, KM_PER_DEGREE, 3.0, 2, 7.0, 0.5),
        ("FA", "HO", 1, 2 * KM_PER_DEGREE, 8.0, 1, 4.0, 0.0),
        ("UNKNOWN", "HO", 1, None, None, 1, None, None),
    ]
    assert_same_rows(marts.lane_performance(spark, shop), expected)


def test_tied_sellers_share_rank_and_next_rank_is_skipped(spark, shop):
    expected = [
        ("near", 3, 2, 70, 0.5, 3.5, 1),
        ("far", 1, 1, 70, 0.0, 5.0, 1),
        ("small", 1, 1, 5, None, None, 3),
        ("idle", 0, 0, 0, None, None, 4),
    ]
    assert_same_rows(marts.seller_scorecard(spark, shop), expected)


def test_counts_split_payment_order_once_per_payment_type(spark, shop):
    expected = [
        (JANUARY, "VOUCHER", 2, 8, 1.5, 1, 2.0),
        (JANUARY, "CARD", 1, 104, 6.0, 1, 2.0),
        (FEBRUARY, "UNKNOWN", 2, 50, None, 2, 6.0),
    ]
    assert_same_rows(marts.payment_mix(spark, shop), expected)


def test_groups_freight_into_100_km_bands(spark, shop):
    expected = [
        (100, 3, 3.0, 3 / KM_PER_DEGREE, 3 / KM_PER_DEGREE),
        (200, 1, 8.0, 4 / KM_PER_DEGREE, 4 / KM_PER_DEGREE),
    ]
    assert_same_rows(marts.freight_distance_bands(spark, shop), expected)


def test_funnel_interpolates_percentiles_and_excludes_out_of_sequence_orders(
    spark, tmp_path
):
    def make_order_at_hours(order_id: str, *hours: int) -> dict:
        timestamps = (f"2018-01-05 {hour:02}:00:00" for hour in hours)
        return make_order(
            order_id,
            **dict(
                zip(
                    ("bought", "approved", "handed_over", "arrived"),
                    timestamps,
                    strict=True,
                )
            ),
        )

    orders = [
        make_order_at_hours("a", 0, 0, 2, 5),
        make_order_at_hours("b", 0, 10, 12, 20),
        make_order_at_hours("muddled", 0, 9, 8, 20),
    ]
    expected = [
        (JANUARY, "APPROVAL", 2, 5.0, 5.0, 9.0, 10 / 25),
        (JANUARY, "HANDLING", 2, 2.0, 2.0, 2.0, 4 / 25),
        (JANUARY, "TRANSIT", 2, 5.5, 5.5, 7.5, 11 / 25),
    ]
    assert_same_rows(
        marts.fulfilment_funnel(spark, write_raw(tmp_path, order_raw=orders)), expected
    )


def test_weekday_sales_cover_full_order_date_range(spark, tmp_path):
    purchase_dates = {
        "early": "2015-12-31",
        "inside": "2018-02-03",
        "late": "2024-03-11",
        "undated": None,
    }
    orders = [
        make_order(order_id, bought=day) for order_id, day in purchase_dates.items()
    ]
    sales_df = marts.weekday_sales(
        spark,
        write_raw(
            tmp_path,
            order_raw=orders,
            order_item_raw=[make_order_item("late", price="7")],
        ),
    )
    expected = [
        (2015, 4, 12, "Dec", 4, False, 1, 1, 0, 1.0),
        (2018, 1, 2, "Feb", 6, True, 4, 1, 0, 0.25),
        (2024, 1, 3, "Mar", 1, False, 2, 1, 7, 0.5),
    ]
    assert_same_rows(sales_df.filter("order_count > 0"), expected)


def test_reports_late_arriving_and_missing_parent_records(spark, tmp_path):
    order_items = [
        make_order_item("o", str(i), product_id=product_id)
        for i, product_id in enumerate(["p", "q", "q", "r", "never"])
    ]
    products = [
        {"product_id": "p"},
        {"product_id": "q", "loaded_at": DAY_2},
        {"product_id": "r", "loaded_at": DAY_3},
    ]
    delays_df = quality.dq_parent_delays(
        spark, write_raw(tmp_path, order_item_raw=order_items, product_raw=products)
    )
    assert_same_rows(
        delays_df.filter("key_column = 'product_id'"),
        [("order_item_stg", "product_id", 4, 2, 1, 1.5, 2)],
    )


def test_reports_zip_state_conflict_only_if_another_state_has_more_points(
    spark, tmp_path
):
    states_by_zip = {
        "typo": ["aa", "AA", "ZZ"],
        "tie": ["AA", "ZZ"],
        "right": ["AA", "ZZ", "ZZ"],
    }
    points = [
        make_geolocation(zip_prefix, "0", "-40", geolocation_state=state)
        for zip_prefix in states_by_zip
        for state in states_by_zip[zip_prefix]
    ]
    conflicts_df = quality.dq_zip_state_conflicts(
        spark, write_raw(tmp_path, geolocation_raw=points)
    )
    assert_same_rows(conflicts_df, [("typo", "ZZ", 1, "AA", 2)])
