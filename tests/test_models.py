import math
import random
import statistics
from datetime import datetime, timedelta

import pandas as pd
import pytest

from orderloom.models import queries
from orderloom.plain_sql import load_statements
from orderloom.sources.schemas import RAW_TABLES
from tests.support import (
    DAY_1,
    assert_same_rows,
    make_order_item,
    make_order,
    make_geolocation,
    read_rows,
    run_sql,
    get_sample_dir,
    write_raw,
)

SQL = load_statements()


def table(result) -> pd.DataFrame:
    """Convert a Spark or DuckDB result to a pandas DataFrame, indexed and sorted by its first column."""
    records = result.fetchall() if hasattr(result, "fetchall") else result.collect()
    return (
        pd.DataFrame(records, columns=result.columns)
        .set_index(result.columns[0])
        .sort_index()
    )


def compute_holdout_auc(scored_df: pd.DataFrame) -> float:
    _, labels, scores = (
        column for _, column in scored_df[scored_df.data_split == "TEST"].items()
    )
    assert scored_df.iloc[:, -1].between(0, 1).all()
    num_positives = labels.sum()
    concordant_pairs = (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    )
    return concordant_pairs / (num_positives * (len(labels) - num_positives))


@pytest.fixture(scope="module")
def summary():
    return table(run_sql(SQL["order_summary"], get_sample_dir("sf0.01"))).dropna(
        subset="purchased_at"
    )


def test_late_delivery_model_meets_auc_threshold(spark, summary):
    scored_df = table(queries.late_delivery_model(spark, get_sample_dir("sf0.01")))
    labeled_df = summary.dropna(subset="is_late")
    assert scored_df.is_late.to_dict() == labeled_df.is_late.to_dict()
    assert (
        (scored_df.data_split == "TRAIN")
        == (labeled_df.purchased_at < datetime(2018, 6, 1))
    ).all()
    assert compute_holdout_auc(scored_df) >= 0.65


def test_delivery_days_model_outperforms_median_baseline(spark):
    scored_df = table(queries.delivery_days_model(spark, get_sample_dir("sf0.01")))
    actual_days = table(
        run_sql(SQL["order_delivery_status"], get_sample_dir("sf0.01"))
    ).delivery_days_actual.dropna()
    assert scored_df.delivery_days_actual.to_dict() == actual_days.to_dict()
    is_test = scored_df.data_split == "TEST"
    baseline_mae = (actual_days[is_test] - actual_days[~is_test].median()).abs().mean()
    assert (scored_df.predicted_days - actual_days)[
        is_test
    ].abs().mean() <= 0.9 * baseline_mae


def test_low_review_model_meets_auc_threshold(spark, summary):
    scored_df = table(queries.low_review_model(spark, get_sample_dir("sf0.01")))
    assert scored_df.is_low.to_dict() == (summary.mean_score.dropna() <= 2).to_dict()
    assert compute_holdout_auc(scored_df) >= 0.65


def test_repeat_purchase_model_meets_auc_threshold(spark):
    scored_df = table(queries.repeat_purchase_model(spark, get_sample_dir("sf0.1")))
    orders_df = table(
        run_sql(SQL["numbered_buyer_orders"], get_sample_dir("sf0.1"))
    ).query("first_at < '2018-04-01'")
    in_window = (
        orders_df.purchased_at.dt.normalize() - orders_df.first_at.dt.normalize()
    ).dt.days <= 180
    assert (
        scored_df.came_back.to_dict()
        == (in_window & (orders_df.number > 1))
        .groupby(orders_df.buyer_id)
        .any()
        .to_dict()
    )
    assert compute_holdout_auc(scored_df) >= 0.6


@pytest.mark.parametrize(
    "model",
    [
        queries.late_delivery_model,
        queries.delivery_days_model,
        queries.low_review_model,
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path, model):
    before = model(spark, get_sample_dir("sf0.001")).collect()
    holdout_order_ids = {row.order_id for row in before if row.data_split == "TEST"}
    changed_table = "order_raw"
    column = "order_delivered_customer_date"
    value = "2019-01-01"
    if model is queries.low_review_model:
        changed_table = "order_review_raw"
        column = "review_score"
        value = "1"
    tables = {name: read_rows(get_sample_dir("sf0.001"), name) for name in RAW_TABLES}
    for row in tables[changed_table]:
        if row["order_id"] in holdout_order_ids and row[column] is not None:
            row[column] = value

    after = model(spark, write_raw(tmp_path, **tables)).collect()
    assert sum(row[2] for row in after) > sum(row[2] for row in before)
    assert {row[0]: row[3] for row in after} == pytest.approx(
        {row[0]: row[3] for row in before}, abs=1e-9
    )


@pytest.mark.parametrize(
    ("bought", "probability"), [("2018-01-01", 1.0), ("2018-07-01", 0.5)]
)
def test_classifier_handles_single_class_or_empty_training_set(
    spark, tmp_path, bought, probability
):
    orders = [
        make_order("a", bought=bought, order_status="canceled"),
        make_order("b", bought="2018-07-01", arrived="2018-07-02"),
    ]
    scored_df = queries.late_delivery_model(
        spark, write_raw(tmp_path, order_raw=orders)
    )
    assert [row.late_probability for row in scored_df.collect()] == [probability] * 2


def test_regressor_predicts_baseline_when_all_features_are_missing(spark, tmp_path):
    orders = [
        make_order(day, bought="2018-01-01", arrived=f"2018-01-{day}")
        for day in ("02", "08")
    ]
    scored_df = queries.delivery_days_model(
        spark, write_raw(tmp_path, order_raw=orders)
    )
    assert [row.predicted_days for row in scored_df.collect()] == pytest.approx(
        [3.0, 3.0]
    )


def test_freight_model_handles_constant_distance_and_weight(spark, tmp_path):
    raw_dir = write_raw(
        tmp_path,
        geolocation_raw=[
            make_geolocation("1", "0", "-40"),
            make_geolocation("2", "0", "-50"),
        ],
        seller_raw=[{"seller_id": "s", "seller_zip_code_prefix": "1"}],
        customer_raw=[{"customer_id": "c", "customer_zip_code_prefix": "2"}],
        product_raw=[{"product_id": "p", "product_weight_g": "300"}],
        order_raw=[make_order(key, customer_id="c") for key in "280"],
        order_item_raw=[
            make_order_item(key, seller_id="s", product_id="p", freight_value=key)
            for key in "280"
        ],
    )
    scored_df = queries.freight_elasticity_model(spark, raw_dir).select(
        "order_id", "expected_freight", "freight_ratio"
    )
    assert_same_rows(scored_df, [("2", 4.0, 0.5), ("8", 4.0, 2.0)])


def test_seller_effects_count_each_order_once_per_seller(spark, tmp_path):
    raw_dir = write_raw(
        tmp_path,
        customer_raw=[{"customer_id": "c", "customer_zip_code_prefix": "z"}],
        order_raw=[
            make_order(
                day, customer_id="c", bought="2018-01-01", arrived=f"2018-01-{day}"
            )
            for day in ("05", "17")
        ],
        order_item_raw=[
            make_order_item("05", seller_id="fast"),
            make_order_item("05", "2", seller_id="fast"),
            make_order_item("17", seller_id="slow"),
            make_order_item("17", "2"),
        ],
    )
    expected = [
        ("SELLER", "fast", 1, 9.0),
        ("SELLER", "slow", 1, 11.0),
        ("ZIP", "z", 2, 10.0),
    ]
    assert_same_rows(queries.seller_destination_effects(spark, raw_dir), expected)


def test_causal_effect_adjusts_for_regional_confounding(spark, tmp_path):
    rng = random.Random(10)
    customers = []
    orders = []
    order_items = []
    for buyer_id in map(str, range(3000)):
        state, late_rate, base_spend = rng.choice(
            [("REMOTE", 0.7, 50), ("CENTRAL", 0.1, 150)]
        )
        is_late = rng.random() < late_rate
        delivered_at = "2018-01-20" if is_late else "2018-01-05"
        customers.append(
            {
                "customer_id": buyer_id,
                "customer_unique_id": buyer_id,
                "customer_state": state,
            }
        )
        order_dates = {
            "bought": "2018-01-01",
            "promised": "2018-01-10",
            "arrived": delivered_at,
        }
        orders.append(make_order(f"{buyer_id}a", customer_id=buyer_id, **order_dates))
        orders.append(
            make_order(f"{buyer_id}b", customer_id=buyer_id, bought="2018-03-01")
        )
        order_items.append(
            make_order_item(
                f"{buyer_id}b",
                price=str(base_spend - 20 * is_late + rng.randint(-5, 5)),
            )
        )

    raw_dir = write_raw(
        tmp_path, customer_raw=customers, order_raw=orders, order_item_raw=order_items
    )
    effect = table(queries.first_order_causal_effect(spark, raw_dir)).loc["later_value"]
    assert effect.raw_difference < -70
    assert (
        effect.adjusted_effect == pytest.approx(-20, abs=1)
        and effect.effect_low < -20 < effect.effect_high
    )


def test_causal_effect_excludes_reorders_before_due_date_and_failed_first_orders(
    spark, tmp_path
):
    customers, orders = [], []
    for index in range(45):
        buyer_id = str(index)
        status = ("late", "punctual", "canceled")[index % 3]
        order_dates = {"bought": "2018-01-01", "promised": "2018-01-10"}
        delivered_at = {"late": "2018-01-20", "punctual": "2018-01-05"}.get(status)
        customers.append({"customer_id": buyer_id, "customer_unique_id": buyer_id})
        orders.append(
            make_order(
                f"{buyer_id}a",
                customer_id=buyer_id,
                order_status=status,
                arrived=delivered_at,
                **order_dates,
            )
        )
        if status == "punctual":
            orders.append(
                make_order(
                    f"{buyer_id}b", customer_id=buyer_id, bought="2018-01-09 23:00:00"
                )
            )
        if status != "canceled":
            orders.append(
                make_order(f"{buyer_id}c", customer_id=buyer_id, bought="2018-01-10")
            )
    raw_dir = write_raw(tmp_path, customer_raw=customers, order_raw=orders)
    effects_df = table(queries.first_order_causal_effect(spark, raw_dir))
    assert effects_df.adjusted_effect.tolist() == pytest.approx([0, 0, 0])
    assert (
        effects_df[["late_buyers", "on_time_buyers", "failed_first_orders"]] == 15
    ).all(axis=None)


def test_identity_groups_link_buyers_transitively_by_customer_id(spark, tmp_path):
    pairs = [
        ("1", "d"),
        ("1", "C "),
        ("2", "c"),
        ("2", "b"),
        ("2", "b"),
        ("3", "d"),
        ("4", "a"),
    ]
    pairs += [(" ", "a"), (" ", "b"), ("5", None)]
    rows = [
        {"customer_id": customer_id, "customer_unique_id": buyer_id}
        for customer_id, buyer_id in pairs
    ]
    groups_df = queries.buyer_identity_groups(
        spark, write_raw(tmp_path, customer_raw=rows)
    )
    assert_same_rows(
        groups_df,
        [("a", "a", 1, 1), ("b", "b", 3, 3), ("c", "b", 3, 3), ("d", "b", 3, 3)],
    )


def test_robust_centre_is_unaffected_by_outliers(spark, tmp_path):
    points = [
        *[make_geolocation("1", "-20", "-45")] * 3,
        make_geolocation(" 1", "-20", "-65"),
        make_geolocation("1", "40", "-45"),
    ]
    [centre] = queries.zip_robust_centres(
        spark, write_raw(tmp_path, geolocation_raw=points)
    ).collect()
    assert centre[:2] == ("1", 4) and centre[2:] == pytest.approx(
        (-20, -45, 5), abs=0.005
    )


def test_fallback_locations_outperform_national_centroid_on_holdout_prefixes(
    spark, tmp_path
):
    sample_dir = get_sample_dir("sf0.01")
    centroids = {
        row[0]: row[1:3]
        for row in run_sql(SQL["stage_geolocation"], sample_dir).fetchall()
    }
    held_out = set(
        sorted(prefix for prefix in centroids if len(prefix) == 5 and prefix.isdigit())[
            ::10
        ]
    )
    points = read_rows(sample_dir, "geolocation_raw")
    raw_dir = write_raw(
        tmp_path,
        geolocation_raw=[
            row
            for row in points
            if (row["geolocation_zip_code_prefix"] or "").strip(" ") not in held_out
        ],
        customer_raw=[
            {"customer_id": prefix, "customer_zip_code_prefix": prefix}
            for prefix in held_out
        ],
    )

    estimates = {
        row.zip_code_prefix: row[-2:]
        for row in queries.zip_fallback_places(spark, raw_dir).collect()
    }

    national_centroid = [
        statistics.mean(axis) for axis in zip(*centroids.values(), strict=True)
    ]
    median_error = statistics.median(
        math.dist(estimates[prefix], centroids[prefix]) for prefix in held_out
    )
    assert median_error < 0.5 * statistics.median(
        math.dist(national_centroid, centroids[prefix]) for prefix in held_out
    )


def test_address_history_removes_only_consecutive_duplicates(spark, tmp_path):
    days = [DAY_1 + timedelta(offset) for offset in range(5)]
    cities = zip(["old", " OLD", None, None, "old"], days, strict=True)
    raw_dir = write_raw(
        tmp_path,
        seller_raw=[
            {"seller_id": "s", "seller_city": c, "loaded_at": d} for c, d in cities
        ],
    )
    history_df = queries.seller_address_history(spark, raw_dir).select(
        "city", "valid_from", "valid_to"
    )
    day_1, _, day_3, _, day_5 = (day.date() for day in days)
    assert_same_rows(
        history_df, [("OLD", day_1, day_3), (None, day_3, day_5), ("OLD", day_5, None)]
    )
