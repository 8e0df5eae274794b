"""Tests for published tables and views that reflect a zone's latest commit, and for backfills."""

from datetime import date, datetime

import pytest

from orderloom.plans import queries
from orderloom.plans.backfill import BackfillCounts, backfill
from orderloom.plans.batch import run_batch
from orderloom.plans.live import publish_live_star, set_as_of_date
from orderloom.plans.platform import publish_stored_tables
from orderloom.plans.recovery import FailingZone, StorageOutage
from orderloom.plans.star import star_schema
from orderloom.quality.integrity import log_orphan_counts
from orderloom.sources.raw import open_raw
from orderloom.sources.zone import Zone
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_same_rows,
    make_order_item,
    make_order,
    make_geolocation,
    write_raw,
)


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    """Write three daily loads that produce a stale order, an overwritten centroid and a late-arriving translation."""
    initial_order = make_order("o", bought="2018-08-30", promised="2018-09-05")
    return write_raw(
        tmp_path_factory.mktemp("history"),
        order_raw=[
            initial_order,
            initial_order
            | make_order(
                "o", approved="2018-08-31", order_status="shipped", loaded_at=DAY_2
            ),
        ],
        order_item_raw=[
            make_order_item("o", price="3"),
            make_order_item("o", "2", price="4", loaded_at=DAY_3),
        ],
        geolocation_raw=[
            make_geolocation("1", "0", "-40"),
            make_geolocation("1", "0", "-42", loaded_at=DAY_2),
        ],
        product_raw=[{"product_id": "p", "product_category_name": "pipa"}],
        category_translation_raw=[
            {
                "product_category_name": "pipa",
                "product_category_name_english": "toys",
                "loaded_at": DAY_2,
            }
        ],
    )


def test_live_views_match_rebuilt_star_schema(spark, tmp_path, scrambled_dir):
    session = spark.newSession()
    zone = Zone(session, str(tmp_path))
    view_names = publish_live_star(zone)
    run_batch(open_raw(session, scrambled_dir), zone, enforce_widths=False)
    set_as_of_date(session, date(2018, 6, 1))
    expected = star_schema(session, zone.snapshot(), datetime(2018, 6, 1))
    assert view_names == list(expected)
    for name in view_names:
        assert session.table(name).dtypes == expected[name].dtypes
        assert_same_rows(session.table(name), expected[name])
    assert all(
        "payment_stg" in path for path in session.table("fact_payments").inputFiles()
    )


def test_published_database_reflects_other_sessions_commits_and_as_of_date(
    spark, tmp_path, history
):
    root = str(tmp_path / "it's odd")
    writer_session = spark.newSession()
    raw = open_raw(writer_session, history)
    zone = Zone(writer_session, f"{root}/staging", large_table_rows=1)
    assert len(publish_stored_tables(spark, root, "following")) == 10
    publish_live_star(Zone(spark, zone.root), "following")

    run_batch(raw, zone, DAY_1.date())
    with pytest.raises(StorageOutage):
        run_batch(raw, FailingZone(writer_session, zone.root), DAY_2.date())
    assert spark.table("following.dq_health_audit_log").count() == 12
    run_batch(raw, zone, DAY_2.date())
    log_orphan_counts(Zone(writer_session, f"{root}/quality"), zone.snapshot())
    assert_same_rows(
        spark.sql("SELECT order_status, order_approved_at FROM following.order_stg"),
        [("SHIPPED", None)],
    )
    assert spark.table("following.dq_referential_log").count() == 8

    assert spark.table("following.fact_order_items").first().is_late == 1
    set_as_of_date(spark, date(2018, 9, 5), "following")
    assert spark.table("following.fact_order_items").first().is_late is None


def test_gold_totals_update_after_each_batch_and_as_of_date_change(spark, history):
    totals_df = queries.gold_follows_staging(spark.newSession(), history)
    fact_totals_df = totals_df.filter("relation_name = 'fact_order_items'").drop(
        "relation_name"
    )
    days = [DAY_1.date(), DAY_2.date(), DAY_3.date(), date(2018, 10, 3)]
    expected_totals = [
        (1, 1, 3, 0, 1, 0.0),
        (1, 1, 3, 0, 1, 0.0),
        (2, 2, 7, 0, 2, 0.0),
        (2, 2, 7, 2, 0, 0.0),
    ]
    assert totals_df.count() == 32
    assert_same_rows(
        fact_totals_df,
        [(day, *row) for day, row in zip(days, expected_totals, strict=True)],
    )


def test_control_totals_for_published_tables_and_logs(spark, history):
    totals = {
        name: tuple(metrics)
        for name, *metrics in queries.silver_publish(
            spark.newSession(), history
        ).collect()
    }
    assert totals == {
        "geolocation_stg": (1, 2, None),
        "order_stg": (1, 4, None),
        "order_item_stg": (2, 6, 7),
        "product_stg": (1, 4, None),
        "payment_stg": (0, 0, 0),
        **dict.fromkeys(["customer_stg", "seller_stg", "review_stg"], (0, 0, None)),
        "dq_health_audit_log": (36, None, 1 + 1 + 2),
        "dq_referential_log": (8, None, 2 + 2 + 1),
    }


def test_backfill_is_idempotent_and_repairs_only_stale_rows(spark, tmp_path, history):
    raw = open_raw(spark, history)
    zone = Zone(spark, str(tmp_path))
    for day in (DAY_1, DAY_2):
        run_batch(raw, zone, day.date())
    before = zone.snapshot()
    counts_by_table = {
        name: counts
        for name, counts in backfill(raw, zone).items()
        if counts.rows_rebuilt
    }
    assert counts_by_table == {
        "order_stg": BackfillCounts(1, 1, 1),
        "geolocation_stg": BackfillCounts(1, 1, 0),
        "product_stg": BackfillCounts(1, 1, 0),
        "order_item_stg": BackfillCounts(1, 0, 0),
    }
    assert not any(counts.rows_repaired for counts in backfill(raw, zone).values())

    after = zone.snapshot()
    assert (
        after.progress == before.progress
        and after.stored["dq_health_audit_log"].rows == 24
    )
    assert_same_rows(before["geolocation_stg"].select("longitude"), [(-42.0,)])
    assert_same_rows(
        after["geolocation_stg"].select("longitude", "inserted_date"),
        [(-41.0, DAY_1.date())],
    )


def test_daily_job_resumes_after_backfill(spark, history):
    report_df = queries.silver_backfill(spark, history).filter(
        "table_name LIKE 'order%'"
    )
    assert_same_rows(
        report_df, [("order_stg", 1, 1, 1, 0, 1), ("order_item_stg", 1, 0, 0, 1, 2)]
    )
