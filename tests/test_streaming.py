import os
import random
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from orderloom.plain_sql import load_statements
from orderloom.plans.entities import CUSTOMERS, ORDERS, REVIEWS
from orderloom.plans.recovery import CrashAfterCommitZone, FailingZone
from orderloom.quality.attrition import quarantine_table
from orderloom.quality.loads import payment_totals
from orderloom.sources.zone import Snapshot, Zone
from orderloom.streaming import feeds, state
from orderloom.streaming.increments import changes_table, raw_stream
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_matches_sql,
    assert_same_rows,
    make_order_item,
    make_order,
    read_rows,
    write_rows,
)

SQL = load_statements()


class StreamInputDirectory:
    """A streaming source directory where each new file is processed as one micro-batch."""

    def __init__(self, spark, parent_dir, table):
        self._folder = parent_dir / table
        self._table = table
        self._folder.mkdir()
        self.stream = raw_stream(spark, table, str(self._folder), max_files=1)

    def deliver(self, *rows):
        path = self._folder / f"{len(os.listdir(self._folder))}.parquet"
        write_rows(path, self._table, rows)
        return path


@pytest.fixture
def zone(spark, tmp_path):
    return Zone(spark, str(tmp_path / "zone"))


def drain_shuffled(job, zone, source, rows):
    random.Random(11).shuffle(rows)
    source.deliver(*rows[::3])
    job.drain(zone)
    source.deliver(*rows[1::3])
    source.deliver(*rows[2::3])
    return job.drain(zone)


@pytest.mark.parametrize("broken_zone", [FailingZone, CrashAfterCommitZone])
def test_change_feed_writes_rows_exactly_once_after_micro_batch_failure(
    spark, tmp_path, zone, broken_zone
):
    source = StreamInputDirectory(spark, tmp_path, "order_payment_raw")
    job = feeds.change_feed(source.stream, "feed")
    assert job.drain(zone)["feed"].isEmpty()

    source.deliver(
        *[{"order_id": "o", "payment_sequential": "1", "payment_value": "2.5"}] * 2
    )
    with pytest.raises(StreamingQueryException, match="StorageOutage"):
        job.drain(broken_zone(spark, zone.root))
    os.utime(source.deliver({"payment_value": "abc"}), (1e9, 1e9))
    snapshot = job.drain(zone)

    assert_same_rows(
        payment_totals(snapshot["feed"]),
        [(DAY_1, "order_payments.csv", 3, 1, Decimal("5.00"))],
    )
    assert job.drain(zone).version == snapshot.version


@pytest.mark.parametrize(
    ("entity", "name"),
    [(CUSTOMERS, "customers"), (ORDERS, "orders"), (REVIEWS, "reviews")],
)
def test_streaming_latest_versions_match_batch_result(
    spark, tmp_path, zone, scrambled_dir, entity, name
):
    source = StreamInputDirectory(spark, tmp_path, entity.raw_table)
    job = state.track_latest_versions(entity, source.stream)
    current_df = state.current_versions(
        entity,
        drain_shuffled(job, zone, source, read_rows(scrambled_dir, entity.raw_table)),
    )
    assert_matches_sql(
        current_df.drop("loaded_at", "version_count"),
        SQL[f"stage_{name}"],
        scrambled_dir,
    )


@pytest.mark.parametrize("broken_zone", [FailingZone, CrashAfterCommitZone])
def test_state_counts_rows_exactly_once_after_micro_batch_failure(
    spark, tmp_path, zone, broken_zone
):
    source = StreamInputDirectory(spark, tmp_path, "order_item_raw")
    job = state.build_seller_totals_job(source.stream)
    source.deliver(make_order_item("a", seller_id="first", price="1"))
    job.drain(zone)
    source.deliver(
        make_order_item("a", seller_id="second", price="2", loaded_at=DAY_2),
        make_order_item("b", seller_id="second", price="4"),
    )
    with pytest.raises(StreamingQueryException, match="StorageOutage"):
        job.drain(broken_zone(spark, zone.root))
    source.deliver(make_order_item("b", seller_id="third", price="8", loaded_at=DAY_3))
    assert_same_rows(
        state.get_seller_revenue(job.drain(zone)),
        [("second", 1, 2, 0), ("third", 1, 8, 0)],
    )


def test_micro_batch_writes_only_affected_keys_without_reading_stored_rows(
    spark, tmp_path, zone, monkeypatch
):
    source = StreamInputDirectory(spark, tmp_path, "customer_raw")
    job = state.track_latest_versions(CUSTOMERS, source.stream)
    source.deliver(*({"customer_id": str(i)} for i in range(500)))
    job.drain(zone)
    source.deliver({"customer_id": "7"}, {"customer_id": "new"})
    with monkeypatch.context() as patched:
        patched.delattr(Snapshot, "read_folders")
        snapshot = job.drain(zone)
    table_name = changes_table(CUSTOMERS.table)
    last_batch_df = snapshot.read_folders(
        table_name, snapshot.stored[table_name].folders[-1:]
    )
    assert_same_rows(
        last_batch_df.select("customer_id", "version_count"), [("7", 2), ("new", 1)]
    )
    assert state.current_versions(CUSTOMERS, snapshot).count() == 501


def test_changes_are_stored_as_plain_parquet_with_batch_number(spark, tmp_path, zone):
    source = StreamInputDirectory(spark, tmp_path, "customer_raw")
    job = state.track_latest_versions(CUSTOMERS, source.stream)
    for ids in ("ab", "a"):
        source.deliver(*({"customer_id": customer_id} for customer_id in ids))
        snapshot = job.drain(zone)
    [table_name] = snapshot
    parquet_df = spark.read.parquet(
        snapshot.pattern(table_name, snapshot.stored[table_name].folders)
    )
    assert (
        parquet_df.count()
        == snapshot[table_name].count()
        == snapshot.stored[table_name].rows
    )
    expected_changes = [("a", 1, 0), ("b", 1, 0), ("a", 2, 1)]
    assert_same_rows(
        parquet_df.select("customer_id", "version_count", "batch_number"),
        expected_changes,
    )
    current_df = state.current_versions(CUSTOMERS, snapshot)
    assert_same_rows(
        current_df.select("customer_id", "version_count"), [("a", 2), ("b", 1)]
    )


def test_streaming_centroids_match_batch_result(spark, tmp_path, zone, scrambled_dir):
    source = StreamInputDirectory(spark, tmp_path, "geolocation_raw")
    job = state.track_running_centroids(source.stream)
    snapshot = drain_shuffled(
        job, zone, source, read_rows(scrambled_dir, "geolocation_raw")
    )
    assert_matches_sql(
        state.zip_centroids(snapshot).drop("point_count"),
        SQL["stage_geolocation"],
        scrambled_dir,
    )


def test_quality_gate_counts_match_accepted_and_quarantined_rows(spark, tmp_path, zone):
    source = StreamInputDirectory(spark, tmp_path, "order_raw")
    query = feeds.quality_gate(ORDERS, source.stream).start(zone, every="0 seconds")
    try:
        for rows in (
            [make_order("a"), make_order(None)],
            [make_order("a"), make_order("b", arrived="soon", loaded_at=DAY_2)],
        ):
            source.deliver(*rows)
            query.processAllAvailable()
    finally:
        query.stop()

    snapshot = zone.snapshot()
    expected_counts = [
        (DAY_1.date(), "ACCEPTED", 2),
        (DAY_1.date(), "NULL_KEY", 1),
        (DAY_2.date(), "CAST_FAILURE", 1),
    ]
    assert_same_rows(snapshot[feeds.counts_table(ORDERS)], expected_counts)
    assert_same_rows(
        snapshot[feeds.accepted_table(ORDERS)].select("order_id"), [("a",), ("a",)]
    )
    quarantine_df = snapshot[quarantine_table(ORDERS)].select("order_id", "reason")
    assert_same_rows(quarantine_df, [(None, "NULL_KEY"), ("b", "CAST_FAILURE")])


def test_product_orphan_status_updates_from_either_stream(spark, tmp_path, zone):
    item_source = StreamInputDirectory(spark, tmp_path, "order_item_raw")
    product_source = StreamInputDirectory(spark, tmp_path, "product_raw")
    job = state.track_product_first_seen(item_source.stream, product_source.stream)

    item_source.deliver({"product_id": "P ", "loaded_at": DAY_2}, {})
    assert_same_rows(
        state.get_product_orphan_status(job.drain(zone)),
        [("p", 1, DAY_2, None, "MISSING")],
    )
    product_loaded_at = DAY_2.replace(hour=23)
    product_source.deliver(
        {"product_id": "p", "loaded_at": product_loaded_at},
        {"product_id": "never sold"},
    )
    assert_same_rows(
        state.get_product_orphan_status(job.drain(zone)),
        [("p", 1, DAY_2, product_loaded_at, "ON_TIME")],
    )
    item_source.deliver({"product_id": "p"})
    assert_same_rows(
        state.get_product_orphan_status(job.drain(zone)),
        [("p", 2, DAY_1, product_loaded_at, "LATE")],
    )


def test_correction_retracts_amounts_from_previous_seller(spark, tmp_path, zone):
    source = StreamInputDirectory(spark, tmp_path, "order_item_raw")
    job = state.build_seller_totals_job(source.stream)

    source.deliver(
        make_order_item("a", seller_id="wrong", price="10", freight_value="1"),
        make_order_item("b", price="-3"),
    )
    assert_same_rows(
        state.get_seller_revenue(job.drain(zone)),
        [("wrong", 1, 10, 1), ("UNKNOWN", 1, 0, 0)],
    )
    source.deliver(make_order_item("a", seller_id="right", price="7", loaded_at=DAY_3))
    job.drain(zone)
    source.deliver(
        make_order_item("a", seller_id="stale", price="99", loaded_at=DAY_2),
        make_order_item("b", price="-3"),
    )
    assert_same_rows(
        state.get_seller_revenue(job.drain(zone)),
        [("right", 1, 7, 0), ("UNKNOWN", 1, 0, 0)],
    )


def test_file_ingest_maps_columns_by_header_and_logs_rejected_files_once(
    spark, tmp_path, zone
):
    def write_csv(dir_name, content, file_name="category_translation.csv"):
        (tmp_path / "inbox" / dir_name).mkdir(parents=True)
        (tmp_path / "inbox" / dir_name / file_name).write_text(content)

    job = feeds.file_ingest(
        spark,
        "category_translation_raw",
        str(tmp_path / "inbox"),
        {"day 1": DAY_1, "2": DAY_2},
    )
    write_csv("empty", "")
    assert_same_rows(
        job.drain(zone)[feeds.REFUSED_FILES].select("status"), [("EMPTY",)]
    )
    write_csv(
        "day 1", "product_category_name,product_category_name_english\npipa,kite\n"
    )
    job.drain(zone)
    write_csv("2", "product_category_name_english,product_category_name\nNA,bola\n")
    write_csv("drifted", "product_category_name\nlost\n")
    write_csv("other", "not watched", "orders.csv")
    snapshot = job.drain(zone)

    ingested_df = snapshot["category_translation_raw"].drop("source_file")
    assert_same_rows(ingested_df, [("pipa", "kite", DAY_1), ("bola", None, DAY_2)])
    assert_same_rows(
        snapshot[feeds.REFUSED_FILES].select("status"), [("EMPTY",), ("DRIFT",)]
    )
    assert job.drain(zone).version == snapshot.version
