import json
import random
import re

import pytest

from orderloom.operators import joins
from orderloom.operators.upsert import sum_rule, overwrite
from orderloom.sources.scratch import materialize
from orderloom.sources.upkeep import unused_folders
from orderloom.sources.zone import ConcurrentWriteError, MergeCounts, Transaction, Zone
from orderloom.streaming.increments import (
    changes_table,
    current_rows,
    with_batch_number,
)
from orderloom.tables import create_local_dataframe
from tests.support import (
    BROADCAST_FAILURE_CONF,
    assert_same_rows,
    get_final_plan,
    settings,
)


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(
        spark, values, "id int, name string, total int"
    )


def test_commits_tables_and_progress_atomically_and_preserves_old_snapshots(
    spark, tmp_path, rows
):
    zone = Zone(spark, str(tmp_path))
    with zone.transaction() as transaction:
        assert transaction.append("left", rows((1, "a", 1))) == 1
        assert transaction.append("right", rows()) == 0
        transaction.progress["step"] = 1
        assert list(zone.snapshot()) == []
    first_snapshot = zone.snapshot()
    with zone.transaction() as transaction:
        transaction.overwrite("left", rows((2, "b", 2)))
    assert (sorted(first_snapshot), first_snapshot.progress) == (
        ["left", "right"],
        {"step": 1},
    )
    assert_same_rows(first_snapshot["left"], [(1, "a", 1)])
    assert_same_rows(zone.snapshot(version=1)["left"], [(1, "a", 1)])
    assert_same_rows(zone.snapshot()["left"], [(2, "b", 2)])


def test_failed_transaction_removes_only_its_own_files(spark, tmp_path, rows):
    zone = Zone(spark, str(tmp_path))
    with zone.transaction() as transaction:
        transaction.append("table", rows((1, "a", 1)))
    files_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(
        ValueError, match="table has the columns"
    ), zone.transaction() as transaction:
        transaction.overwrite("table", rows((2, "b", 2)))
        transaction.append("table", spark.range(1))
    assert sorted(tmp_path.rglob("*")) == files_before
    assert_same_rows(zone.snapshot()["table"], [(1, "a", 1)])


def test_rejects_second_concurrent_commit(spark, tmp_path, rows):
    zone = Zone(spark, str(tmp_path))
    with pytest.raises(ConcurrentWriteError), zone.transaction() as slow_transaction:
        slow_transaction.append("table", rows((1, "slow", 1)))
        with zone.transaction() as fast_transaction:
            fast_transaction.append("table", rows((2, "fast", 2)))
    assert_same_rows(zone.snapshot()["table"], [(2, "fast", 2)])


def test_rejects_root_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="for a pattern"):
        Zone(spark, str(tmp_path / "[odd]"))


def test_latest_version_matches_commit_count(spark, tmp_path):
    zone = Zone(spark, str(tmp_path))
    for commit_count in range(20):
        assert zone.latest_version() == commit_count
        with zone.transaction():
            pass


@pytest.mark.parametrize(
    "large_table_rows", [1, 1000], ids=["large table", "small table"]
)
def test_merge_updates_only_the_listed_columns(spark, tmp_path, rows, large_table_rows):
    source_df = rows((2, "x", None), (3, "c", 3), (4, "d", 4))
    with Zone(spark, str(tmp_path), large_table_rows).transaction() as transaction:
        assert transaction.merge("table", rows(), ["id"], {}) == MergeCounts(0, 0)
        transaction.merge(
            "table", rows((1, "a", 1), (2, "b", 2), (4, None, None)), ["id"], {}
        )
        assert transaction.merge("table", rows(), ["id"], {}) == MergeCounts(0, 0)
        assert transaction.merge(
            "table", source_df, ["id"], overwrite(["total"])
        ) == MergeCounts(inserted=1, updated=2)
    assert_same_rows(
        transaction["table"], [(1, "a", 1), (2, "b", None), (3, "c", 3), (4, None, 4)]
    )


def test_large_table_merge_writes_only_changes_until_compaction(spark, tmp_path, rows):
    zone = Zone(spark, str(tmp_path / "with space"), large_table_rows=1)
    rng = random.Random(1)
    expected, folder_counts = {}, []
    for step, keys in enumerate(
        [range(100), [1, 2, 100], [2, 3, 100, 101], [], range(50, 150), [3, 150], [150]]
    ):
        batch = [(key, f"step {step}", rng.randint(1, 9)) for key in keys]
        matched_count = len(expected.keys() & keys)
        for key, name, total in batch:
            _, original_name, running_total = expected.get(key, (key, name, 0))
            expected[key] = (key, original_name, running_total + total)

        with zone.transaction() as transaction:
            counts = transaction.merge(
                "table", rows(*batch), ["id"], sum_rule(["total"])
            )
        metadata = zone.snapshot().stored["table"]
        assert (counts, metadata.rows) == (
            MergeCounts(len(batch) - matched_count, matched_count),
            len(expected),
        )
        assert_same_rows(zone.snapshot()["table"], expected.values())
        folder_counts.append(len(metadata.folders))
    assert folder_counts == [1, 2, 3, 4, 5, 1, 2]


def test_large_table_merge_and_read_do_not_shuffle_stored_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    plans = []

    class PlanRecordingZone(Zone):
        def write_files(self, table, df, *args):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            super().write_files(table, df, *args)

    zone = PlanRecordingZone(spark, str(tmp_path), large_table_rows=100)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for start, end in [(0, 5000), (4900, 5100), (4950, 5200)]:
            plans.clear()
            with zone.transaction() as transaction:
                source_df = spark.range(start, end).selectExpr("id", "1 AS n")
                transaction.merge("table", source_df, ["id"], sum_rule(["n"]))
        merged_df = zone.snapshot()["table"]
        assert "Exchange" not in get_final_plan(merged_df)
    [join_plan] = [plan for plan in plans if "Join" in plan]
    assert not re.search("ENSURE_REQUIREMENTS|Broadcast", join_plan), join_plan
    assert_same_rows(merged_df.groupBy("n").count(), [(1, 5000), (2, 150), (3, 50)])
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("orderloom_")
    ]


@pytest.mark.parametrize(
    "max_hashed_keys", [None, 0], ids=["few keys", "too many keys to hash"]
)
def test_large_table_merge_does_not_broadcast(
    spark, tmp_path, monkeypatch, rows, max_hashed_keys
):
    if max_hashed_keys is not None:
        monkeypatch.setattr(joins, "MAX_HASHED_KEYS", max_hashed_keys)
    with settings(spark, BROADCAST_FAILURE_CONF), Zone(
        spark, str(tmp_path), large_table_rows=1
    ).transaction() as txn:
        batches = (
            rows(*((key, None, 1) for key in keys))
            for keys in (range(20), [0, 1, 20], [1, 2, 21])
        )
        counts = [
            txn.merge("table", batch_df, ["id"], sum_rule(["total"]))
            for batch_df in batches
        ]
        assert counts == [MergeCounts(20, 0), MergeCounts(1, 2), MergeCounts(1, 2)]
        assert txn.stored["table"].updated_rows == 3
        assert_same_rows(
            txn["table"],
            [(key, None, {0: 2, 1: 3, 2: 2}.get(key, 1)) for key in range(22)],
        )
        assert "Exchange" not in get_final_plan(txn["table"])


def test_compaction_limits_folder_count_across_many_small_upserts(
    spark, tmp_path, rows
):
    zone = Zone(spark, str(tmp_path))
    max_folder_count = 0
    changelog_table = changes_table("table")
    for step in range(200):
        with zone.transaction() as transaction:
            transaction.extend(
                changelog_table, with_batch_number(rows((step % 30, None, step)), step)
            )
        max_folder_count = max(
            max_folder_count, len(transaction.stored[changelog_table].folders)
        )
    assert (max_folder_count, len(transaction.stored[changelog_table].folders)) == (
        2 + 7 + 7,
        3 + 1,
    )
    current_df = current_rows(zone.snapshot(), "table", ["id"])
    assert_same_rows(current_df, [(step % 30, None, step) for step in range(170, 200)])


def test_legacy_commits_are_readable_unless_table_is_layered(spark, tmp_path):
    zone = Zone(spark, str(tmp_path))
    for version, is_layered in enumerate([False, True], 1):
        tables = {"table": {"columns": {"id": "int"}, "is_layered": is_layered}}
        zone.write_commit(
            version, json.dumps({"tables": tables, "progress": {}}).encode()
        )
    assert zone.snapshot(1)["table"].columns == ["id"]
    with pytest.raises(ValueError, match="written in layers"):
        zone.snapshot(2)


def test_extend_preserves_duplicate_rows_during_compaction(spark, tmp_path, rows):
    with Zone(spark, str(tmp_path)).transaction() as transaction:
        for _ in range(9):
            transaction.extend("table", rows((1, "a", 1)))
    assert len(transaction.stored["table"].folders) == 2
    assert transaction["table"].count() == transaction.stored["table"].rows == 9


def test_unused_folders_include_expired_and_orphaned_but_not_in_progress_writes(
    spark, tmp_path, rows
):
    zone, folders = Zone(spark, str(tmp_path)), {}
    for step in ("old", "killed", "previous", "latest", "running"):
        transaction = Transaction(zone)
        transaction.overwrite("table", rows((1, step, 1)))
        folders[step] = f"{zone.root}/table/{transaction.stored['table'].folders[0]}"
        if step not in ("killed", "running"):
            transaction.commit()
    assert unused_folders(zone, kept_versions=2) == [folders["old"], folders["killed"]]
    with pytest.raises(ValueError, match="must be kept"):
        unused_folders(zone, kept_versions=0)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )
