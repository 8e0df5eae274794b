"""Tests for reports without reference SQL, and edge cases for reports that have it."""

import math
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from orderloom.functions.geo import EARTH_RADIUS_KM
from orderloom.marts import queries as marts
from orderloom.plain_sql import load_statements
from orderloom.quality import queries as quality
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_same_rows,
    make_order,
    make_geolocation,
    read_rows,
    run_sql,
    get_sample_dir,
    write_raw,
)

SQL = load_statements()


def test_city_spellings_map_to_most_frequent_repaired_spelling(spark, tmp_path):
    # The mojibake city name is synthetic test data.
    raw_dir = write_raw(
        tmp_path,
        customer_raw=[
            {"customer_city": city} for city in ["vezão", "vezão", "b", "B", "?", None]
        ],
        seller_raw=[{"seller_city": "vezÃ£o"}] * 2,
        geolocation_raw=[{"geolocation_city": "VEZAO"}] * 3,
    )
    assert_same_rows(
        quality.city_spelling_map(spark, raw_dir),
        [
            ("vezão", 2, "vezão", "VEZAO", "vezão"),
            ("vezÃ£o", 2, "vezão", "VEZAO", "vezão"),
            ("VEZAO", 3, "VEZAO", "VEZAO", "vezão"),
            ("b", 1, "b", "B", "B"),
            ("B", 1, "B", "B", "B"),
            ("?", 1, "?", "", "?"),
        ],
    )


def test_detects_hot_prefix_at_exactly_one_percent_among_rare_prefixes(spark, tmp_path):
    counts = {"flood": 20_000, "": 600, "cool": 299} | {
        str(i): 1 for i in range(39_101)
    }
    points = [
        make_geolocation(f" {prefix}", None, None)
        for prefix in Counter(counts).elements()
    ] + [{}] * 5000
    estimates = dict(
        quality.approx_hot_zip_prefixes(
            spark, write_raw(tmp_path, geolocation_raw=points)
        ).collect()
    )
    assert set(estimates) == {"flood", ""}
    assert all(
        abs(estimate - counts[prefix]) <= 300 for prefix, estimate in estimates.items()
    )


def test_hot_prefixes_in_sample_data_are_within_error_bounds(spark):
    prefixes = [
        row["geolocation_zip_code_prefix"]
        for row in read_rows(get_sample_dir("sf0.01"), "geolocation_raw")
    ]
    counts = Counter(prefix.strip(" ") for prefix in prefixes if prefix is not None)
    estimates = dict(
        quality.approx_hot_zip_prefixes(spark, get_sample_dir("sf0.01")).collect()
    )
    required, allowed = (
        {key for key, count in counts.items() if count >= share * counts.total()}
        for share in (0.01, 0.005)
    )
    assert required <= set(estimates) <= allowed


def test_delivery_percentiles_are_within_rank_error(spark):
    sample_dir = get_sample_dir("sf0.1")
    hours_by_state = defaultdict(list)
    customer_states = {
        row[0]: row[4]
        for row in run_sql(SQL["stage_customers"], sample_dir).fetchall()
        if row[4] is not None
    }
    for _, customer_id, _, purchased_at, _, _, delivered_at, _ in run_sql(
        SQL["order_steps"], sample_dir
    ).fetchall():
        if purchased_at and delivered_at:
            for state in (customer_states.get(customer_id, "UNKNOWN"), "all"):
                hours_by_state[state].append(
                    (delivered_at - purchased_at).total_seconds() / 3600
                )

    actual = marts.approx_delivery_percentiles(spark, sample_dir).collect()
    assert {row.state: row.order_count for row in actual} == {
        state: len(values) for state, values in hours_by_state.items()
    }
    for state, count, *estimates in actual:
        values = sorted(hours_by_state[state])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count) + 1, count)
            assert (
                values[min_rank - 1] - 1e-9 <= estimate <= values[max_rank - 1] + 1e-9
            )


def test_approx_distinct_buyers_are_within_five_percent(spark):
    sample_dir = get_sample_dir("sf0.1")
    buyers_by_group = defaultdict(list)
    for _, buyer_id, customer_state, purchased_at, *_ in run_sql(
        SQL["order_summary"], sample_dir
    ).fetchall():
        if buyer_id is not None and purchased_at:
            for period in (f"{purchased_at:%Y-%m}", "all"):
                for state in (
                    "UNKNOWN" if customer_state is None else customer_state,
                    "all",
                ):
                    buyers_by_group[period, state].append(buyer_id)

    actual = marts.approx_distinct_buyers(spark, sample_dir).collect()
    assert {row[:2]: row.order_count for row in actual} == {
        group: len(ids) for group, ids in buyers_by_group.items()
    }
    for row in actual:
        exact_count = len(set(buyers_by_group[row[:2]]))
        assert row.approx_buyers >= 1 and abs(row.approx_buyers - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_tipping_point_picks_first_tied_split_and_requires_score_drop(spark, tmp_path):
    def get_tipping_points(case_name, scores):
        days = range(1, len(scores) + 1)
        start_date = "2018-01-01"
        raw_dir = write_raw(
            tmp_path / case_name,
            order_raw=[
                make_order(
                    str(d),
                    bought=start_date,
                    promised=start_date,
                    arrived=f"2018-01-0{d}",
                )
                for d in days
            ],
            order_review_raw=[
                {"review_id": "r", "order_id": str(d), "review_score": scores[d - 1]}
                for d in days
            ],
        )
        splits = marts.delay_tipping_point(spark, raw_dir).collect()
        return [row.threshold_days for row in splits if row.is_tipping_point]

    assert get_tipping_points("tied", "531") == [0]
    assert get_tipping_points("rising", "335") == []


def test_bottleneck_is_first_stage_when_all_durations_match_baseline(spark, tmp_path):
    timestamps = {
        "bought": "2018-01-01",
        "approved": "2018-01-02",
        "handed_over": "2018-01-04",
        "arrived": "2018-01-09",
    }
    raw_dir = write_raw(
        tmp_path, order_raw=[make_order("o", promised="2018-01-08", **timestamps)]
    )
    assert_same_rows(
        marts.late_order_bottlenecks(spark, raw_dir), [("o", "APPROVAL", 24.0, 24.0)]
    )


def test_spike_detection_uses_failure_rate_not_count(spark, tmp_path):
    counts_by_day = {DAY_1: (2, 100), DAY_2: (40, 2000), DAY_3: (20, 100)}
    sellers = [
        {"seller_id": None if i < null_id_count else "s", "loaded_at": day}
        for day, (null_id_count, row_count) in counts_by_day.items()
        for i in range(row_count)
    ]
    trend_df = quality.dq_metric_trend(spark, write_raw(tmp_path, seller_raw=sellers))
    assert_same_rows(
        trend_df.select("batch_date", "rate", "earlier_rate", "is_spike"),
        [
            (DAY_1.date(), 0.02, None, False),
            (DAY_2.date(), 0.02, 0.02, False),
            (DAY_3.date(), 0.2, 0.02, True),
        ],
    )


def test_stale_order_status_is_reported_as_backward_transition_that_clears_delivery(
    spark, tmp_path
):
    shipped = make_order("o", bought="2018-01-01", order_status="shipped")
    delivered = make_order(
        "o",
        bought="2018-01-01",
        arrived="2018-01-05",
        order_status="delivered",
        loaded_at=DAY_2,
    )
    raw_dir = write_raw(
        tmp_path, order_raw=[shipped, delivered, shipped | {"loaded_at": DAY_3}]
    )
    expected = [
        ("SHIPPED", "DELIVERED", 1, 0, False),
        ("DELIVERED", "SHIPPED", 1, 1, True),
    ]
    assert_same_rows(quality.dq_order_status_changes(spark, raw_dir), expected)


def test_late_arriving_point_shifts_merged_centroid(spark, tmp_path):
    points = [
        *[make_geolocation("1", "0", "-40")] * 3,
        make_geolocation("1", "0", "-44", loaded_at=DAY_2),
    ]
    shifts_df = quality.dq_centroid_shift(
        spark, write_raw(tmp_path, geolocation_raw=points)
    )
    assert_same_rows(
        shifts_df, [("1", 4, DAY_2.date(), 1, EARTH_RADIUS_KM * math.radians(3))]
    )


@pytest.mark.parametrize(
    ("as_of", "undelivered", "expected"),
    [
        (datetime(2018, 1, 15), 1, (10, 4 / 10, 5.0, 10, -5.0)),
        (datetime(2018, 1, 16), 1, (11, 4 / 11, 5.0, 11, -6.0)),
        (datetime(2018, 1, 16), 2, (12, 4 / 12, 5.0, None, None)),
    ],
)
def test_calibrated_promise_covers_ninety_percent_of_orders_including_overdue(
    spark, tmp_path, as_of, undelivered, expected
):
    timestamps = {"bought": "2018-01-10", "promised": "2018-01-15"}
    orders = [
        make_order(str(day), arrived=f"2018-01-{day} 15:00:00", **timestamps)
        for day in range(11, 21)
    ]
    orders += [make_order(f"open {i}", **timestamps) for i in range(undelivered)]
    orders.append(make_order("failed", order_status="canceled", **timestamps))
    calibration_df = marts.promise_calibration(
        spark, write_raw(tmp_path, order_raw=orders), as_of=as_of
    )
    assert_same_rows(
        calibration_df, [(state, *expected) for state in ("UNKNOWN", "all")]
    )
