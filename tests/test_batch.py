import os
from datetime import date, timedelta

import pytest

from orderloom.operators.upsert import upsert
from orderloom.plain_sql import load_statements
from orderloom.plans import queries
from orderloom.plans.audit import AUDIT_LOG
from orderloom.plans.batch import TextTooLongError, run_batch, run_daily_batches
from orderloom.plans.entities import ENTITIES, ORDER_ITEMS, PAYMENTS
from orderloom.plans.intake import StagedBatch
from orderloom.plans.merge import with_merge_action
from orderloom.plans.staging import reduce_batch
from orderloom.sources.bookmark import Bookmark
from orderloom.sources.loader import load_drops
from orderloom.sources.raw import MAX_RESCANS, open_raw
from orderloom.sources.scratch import materialize
from orderloom.sources.zone import LARGE_TABLE_ROWS, Zone
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_matches_sql,
    assert_same_rows,
    get_final_plan,
    make_geolocation,
    run_sql,
    get_sample_dir,
    write_drop,
    write_raw,
    write_rows,
)

SQL = load_statements()
TABLE_NAMES = [
    "geolocation",
    "orders",
    "order_items",
    "customers",
    "sellers",
    "products",
    "payments",
    "reviews",
]


@pytest.mark.parametrize(
    "large_table_rows", [1, LARGE_TABLE_ROWS], ids=["large tables", "small tables"]
)
def test_daily_batches_produce_merged_tables_and_complete_audit_log(
    spark, tmp_path, large_table_rows
):
    data_dir = get_sample_dir("sf0.01")
    zone = Zone(spark, str(tmp_path), large_table_rows)
    reports = run_daily_batches(open_raw(spark, data_dir), zone, enforce_widths=False)

    for entity, name in zip(ENTITIES, TABLE_NAMES, strict=True):
        merged_df = zone.snapshot()[entity.table].drop("processed_at")
        if entity in (ORDER_ITEMS, PAYMENTS):
            # Their reference SQL returns each row's merge action in the last batch instead of the two date columns.
            merged_df = with_merge_action(merged_df, reports[-1].batch_date)
        assert_matches_sql(merged_df, SQL[f"merge_{name}"], data_dir)

    expected = []
    for day in (report.batch_date for report in reports):
        for comparison, is_cumulative in (("=", False), ("<=", True)):
            counts = run_sql(
                SQL["dq_gate_counts"],
                data_dir,
                f"CAST(loaded_at AS DATE) {comparison} '{day}'",
            ).fetchall()
            expected += [
                (day, *row)
                for row in counts
                if (row[0] == "REFERENTIAL_INTEGRITY") == is_cumulative
            ]
    audit_df = zone.snapshot()[AUDIT_LOG]
    assert_same_rows(
        audit_df.select(
            "batch_date", "metric_category", "source_entity", "records_affected_count"
        ),
        expected,
    )
    audit_rows = sorted(
        audit_df.collect(), key=lambda row: (row.batch_date, row.audit_id)
    )
    assert [row.audit_id for row in audit_rows] == list(range(1, 12 * len(reports) + 1))
    assert all(
        0 < len(row.anomaly_description) <= 255 and row.logged_at_utc
        for row in audit_rows
    )


def test_overlong_text_rolls_back_batches_until_corrected(spark, tmp_path):
    data_dir = write_raw(
        tmp_path / "input",
        seller_raw=[
            {"seller_id": "s1", "seller_city": "é" * 100},
            {
                "seller_id": "s2",
                "seller_city": "x" * 101,
                "seller_state": "x" * 11,
                "loaded_at": DAY_2,
            },
            {"seller_id": "s2", "seller_city": "short", "loaded_at": DAY_3},
        ],
        order_raw=[{"order_id": "o1", "loaded_at": DAY_2}],
    )
    assert_same_rows(
        queries.silver_batch_rollback(spark, data_dir),
        [
            (DAY_1.date(), "COMMITTED", 1, 0, 1, 12),
            (DAY_2.date(), "ROLLED_BACK", 2, 1, 1, 12),
            (DAY_3.date(), "COMMITTED", 3, 0, 3, 24),
        ],
    )
    with pytest.raises(
        TextTooLongError, match=r"seller_stg\.city \(1 rows\), seller_stg\.state"
    ):
        run_batch(
            open_raw(spark, data_dir),
            Zone(spark, str(tmp_path / "staging")),
            DAY_2.date(),
        )
    assert not list((tmp_path / "staging").rglob("*.parquet"))


def test_rollbacks_on_sample_data_match_reference_sql(spark):
    data_dir, expected = get_sample_dir("sf0.01"), []
    last_commit_date = date.min
    staged_keys = set()
    audit_row_count = 0
    for day in open_raw(spark, data_dir).load_dates():
        date_filter = f"CAST(loaded_at AS DATE) > '{last_commit_date}' AND CAST(loaded_at AS DATE) <= '{day}'"
        input_row_count = sum(
            row[1]
            for row in run_sql(
                SQL["dq_attrition_ledger"], data_dir, date_filter
            ).fetchall()
        )
        batch_keys, overlong_count = set(), 0
        for entity, name in zip(ENTITIES, TABLE_NAMES, strict=True):
            widths = [field.kind.width for field in entity.fields]
            for row in run_sql(SQL[f"stage_{name}"], data_dir, date_filter).fetchall():
                batch_keys.add((name, row[: len(entity.key)]))
                overlong_count += any(
                    width and len(value or "") > width
                    for value, width in zip(row, widths, strict=True)
                )
        if not overlong_count:
            last_commit_date = day
            staged_keys = staged_keys | batch_keys
            audit_row_count = audit_row_count + 12
        status = "ROLLED_BACK" if overlong_count else "COMMITTED"
        expected.append(
            (
                day,
                status,
                input_row_count,
                overlong_count,
                len(staged_keys),
                audit_row_count,
            )
        )

    assert {row[1] for row in expected} == {"COMMITTED", "ROLLED_BACK"}
    assert_same_rows(queries.silver_batch_rollback(spark, data_dir), expected)


def test_interrupted_batch_is_not_visible_and_applies_exactly_once_on_restart(
    spark, tmp_path
):
    def make_rows_for_both_days(make_row):
        return [
            make_row("1"),
            make_row("2") | {"loaded_at": DAY_2},
            {"loaded_at": DAY_2},
        ]

    rows_by_table = {
        e.raw_table: make_rows_for_both_days(
            lambda key, e=e: {field.source: key for field in e.key}
        )
        for e in ENTITIES
    }
    data_dir = write_raw(
        tmp_path,
        **rows_by_table
        | {
            "geolocation_raw": make_rows_for_both_days(
                lambda key: make_geolocation(key, "-10", "-40")
            )
        },
    )
    phases = {"STOPPED": (1, 2, 12), "RESUMED": (2, 0, 24), "IDLE": (2, 0, 36)}
    expected = [
        (phase, e.table, row_count, pending_count)
        for phase, (row_count, pending_count, _) in phases.items()
        for e in ENTITIES
    ]
    expected += [
        (phase, AUDIT_LOG, audit_row_count, 0)
        for phase, (_, _, audit_row_count) in phases.items()
    ]
    assert_same_rows(queries.silver_restart(spark, data_dir), expected)


def test_runs_batch_for_day_with_only_translations(spark, tmp_path):
    audit_df = queries.silver_audit_log(
        spark, write_raw(tmp_path, category_translation_raw=[{}])
    )
    assert_same_rows(
        audit_df.select("batch_date", "records_affected_count"),
        [(DAY_1.date(), 0)] * 12,
    )


def test_stages_late_arriving_drop_with_old_timestamp(spark, tmp_path):
    raw_zone = Zone(spark, str(tmp_path / "raw"))
    staging_zone = Zone(spark, str(tmp_path / "staging"))
    load_drops(
        raw_zone,
        [write_drop(tmp_path / "new", DAY_3, seller_raw=[{"seller_id": "new"}])],
    )
    run_daily_batches(open_raw(spark, str(tmp_path)), staging_zone)
    load_drops(
        raw_zone,
        [write_drop(tmp_path / "old", DAY_1, seller_raw=[{"seller_id": "old"}])],
    )

    raw_tables = open_raw(spark, str(tmp_path))
    assert (
        len(
            Bookmark(raw_tables, staging_zone.snapshot())
            .pending_rows()["seller_raw"]
            .inputFiles()
        )
        == 1
    )
    with pytest.raises(ValueError, match="cannot follow"):
        run_batch(raw_tables, staging_zone, date(2018, 1, 1))
    [report] = run_daily_batches(raw_tables, staging_zone)

    assert (report.batch_date, report.rows_read) == (DAY_3.date(), 1)
    assert_same_rows(
        staging_zone.snapshot()["seller_stg"].select("seller_id"), [("new",), ("old",)]
    )
    assert run_daily_batches(raw_tables, staging_zone) == []


def test_same_day_rerun_reads_only_new_rows(spark, tmp_path):
    zone = Zone(spark, str(tmp_path / "staging"))
    early_row = {"seller_id": "early"}
    late_row = {"seller_id": "late", "loaded_at": DAY_1 + timedelta(microseconds=1)}
    for sellers, new_row_count in [
        ([early_row], 1),
        ([early_row, late_row, late_row], 2),
        ([early_row, late_row, late_row], 0),
    ]:
        raw_tables = open_raw(spark, write_raw(tmp_path / "input", seller_raw=sellers))
        assert run_batch(raw_tables, zone, DAY_1.date()).rows_read == new_row_count
    assert_same_rows(
        zone.snapshot()["seller_stg"].select("seller_id"), [("early",), ("late",)]
    )


def test_batch_skips_files_from_other_load_dates(spark, tmp_path):
    files = {
        day: tmp_path / "seller_raw.parquet" / f"{day.day}.parquet"
        for day in (DAY_1, DAY_2, DAY_3)
    }
    for day, path in files.items():
        write_rows(path, "seller_raw", [{"seller_id": str(day.day), "loaded_at": day}])
        os.utime(path, (day.timestamp(), day.timestamp()))
    raw_tables = open_raw(spark, str(tmp_path))
    assert raw_tables.load_dates(["seller_raw"]) == [day.date() for day in files]

    # Deliberately corrupt the other days' files so that reading either one fails.
    for day in (DAY_1, DAY_3):
        files[day].write_bytes(bytes(files[day].stat().st_size))
    assert_same_rows(
        raw_tables.batch(DAY_2.date(), DAY_2.date())["seller_raw"].select("seller_id"),
        [("2",)],
    )


def test_long_history_is_partitioned_by_load_date_to_avoid_rescans(spark, tmp_path):
    days = [DAY_1 + timedelta(offset) for offset in range(MAX_RESCANS + 2)]
    sellers = [
        {"seller_id": str(day.day % 3), "seller_city": str(day), "loaded_at": day}
        for day in days
    ]
    data_dir = write_raw(tmp_path, seller_raw=sellers)

    raw_tables = open_raw(spark, data_dir)
    batches = [
        raw_tables.loaded_between("seller_raw", day.date(), day.date()) for day in days
    ]
    uses_partition_pruning = [
        "PartitionFilters: [isnotnull(load_date" in get_final_plan(batch)
        for batch in batches
    ]
    assert uses_partition_pruning == [False] * MAX_RESCANS + [True] * 2
    assert all(batch.count() == 1 for batch in batches)
    assert_matches_sql(
        queries.merge_sellers(spark, data_dir), SQL["merge_sellers"], data_dir
    )


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.table)
def test_counts_raw_rows_after_last_shuffle_to_avoid_double_counting_on_retry(
    spark, entity
):
    raw_tables = open_raw(spark, get_sample_dir("sf0.001"))
    target_df = materialize(reduce_batch(entity, raw_tables), "stored")
    plan = get_final_plan(
        upsert(target_df, StagedBatch(entity, raw_tables).rows, entity.key_names, {})
    )
    downstream_nodes = [
        node
        for node in plan.split("CollectMetrics")[0].splitlines()
        if " :" not in node
    ]
    assert "CollectMetrics" in plan and not any(
        "Exchange" in node for node in downstream_nodes
    )
