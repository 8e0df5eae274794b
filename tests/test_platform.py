import pytest

from orderloom.catalog import QUERIES
from orderloom.cli import main
from orderloom.plans.platform import run_platform
from orderloom.sources.zone import Zone
from orderloom.streaming.jobs import STREAM_JOBS
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_same_rows,
    make_order_item,
    make_order,
    make_geolocation,
    write_drop,
    write_raw,
    write_rows,
)


def test_platform_builds_fact_table_and_is_idempotent(spark, tmp_path):
    updated_order = make_order("o", bought="2018-01-02", arrived="2018-01-05")
    drops = [
        write_drop(
            tmp_path / "1",
            DAY_1,
            order_raw=[make_order("O", bought="2018-01-01")],
            order_item_raw=[make_order_item("o")],
        ),
        write_drop(
            tmp_path / "2",
            DAY_2,
            leave_out=["seller_raw"],
            order_item_raw=[make_order_item("o", "2")],
        ),
        write_drop(tmp_path / "3", DAY_3, order_raw=[updated_order]),
    ]
    for expected_status, batch_dates in [
        ("LOADED", [DAY_1.date(), DAY_3.date()]),
        ("ALREADY_LOADED", []),
    ]:
        report = run_platform(spark, drops, str(tmp_path / "platform"), as_of=DAY_3)
        assert [load.status for load in report.loads] == [
            expected_status,
            "REJECTED",
            expected_status,
        ]
        assert [batch.batch_date for batch in report.batches] == batch_dates
        fact_df = spark.sql(
            "SELECT order_id, purchase_date_key, delivery_days_actual FROM fact_order_items"
        )
        assert_same_rows(fact_df, [("o", 20180101, 4)])


def test_catch_up_recovers_from_rolled_back_batch_after_correction(spark, tmp_path):
    root = str(tmp_path / "platform")
    invalid_seller = {"seller_id": "s", "seller_state": "x" * 11}
    drops = [
        write_drop(
            tmp_path / "1", DAY_1, seller_raw=[invalid_seller, {"seller_id": "t"}]
        ),
        write_drop(tmp_path / "2", DAY_2, seller_raw=[{"seller_id": "s"}]),
    ]
    assert [
        batch.is_committed
        for batch in run_platform(spark, drops[:1], root, DAY_3).batches
    ] == [False]
    assert main(["stage", root, "--day-by-day"]) == 1
    assert [
        batch.is_committed for batch in run_platform(spark, drops, root, DAY_3).batches
    ] == [False, True]
    assert spark.table("dim_seller").count() == 2
    assert main(["stage", str(tmp_path / "again"), "--raw", root, "--day-by-day"]) == 0


def test_cli_commands_run_end_to_end_and_exit_nonzero_on_failure(spark, tmp_path):
    root = str(tmp_path / "platform")
    output_dir = str(tmp_path / "sellers")
    invalid_drop = write_drop(
        tmp_path / "1", DAY_1, seller_raw=[{"seller_id": "s", "seller_state": "x" * 11}]
    )
    corrected_drop = write_drop(
        tmp_path / "2", DAY_2, seller_raw=[{"seller_id": "s"}, {"seller_city": "no id"}]
    )

    assert main(["load", root, invalid_drop.folder, str(tmp_path / "nowhere")]) == 1
    assert main(["stage", root]) == 1
    assert main(["load", root, corrected_drop.folder]) == 0
    assert main(["stage", root]) == 0
    assert main(["inspect", root]) == 0
    assert main(["backfill", root]) == 0
    assert main(["refresh", root, "--changes", str(tmp_path / "changes")]) == 0
    assert main(["publish", root, "from_commands"]) == 0
    assert spark.table("from_commands.dq_health_audit_log").count() == 12
    assert main(["query", root, "dim_seller", "--output", output_dir]) == 0
    assert spark.table("from_commands.dim_seller").count() == 1
    assert_same_rows(
        spark.read.parquet(output_dir), spark.table("from_commands.dim_seller")
    )
    quality_tables = Zone(spark, f"{root}/quality").snapshot()
    assert_same_rows(
        quality_tables["seller_raw_quarantine"].select("seller_city", "reason"),
        [("no id", "NULL_KEY")],
    )
    assert quality_tables["dq_referential_log"].count() == 8


@pytest.mark.parametrize(
    ("options", "is_late"), [(["--as-of", "2019-12-31"], None), ([], 1)]
)
def test_query_evaluates_open_orders_at_current_time_unless_as_of_is_set(
    spark, tmp_path, options, is_late
):
    raw_dir = write_raw(
        tmp_path / "raw", order_raw=[make_order("o", promised="2020-01-01")]
    )
    output_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "query",
                raw_dir,
                "order_delivery_status",
                "--output",
                output_dir,
                *options,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_dir).first().is_late == is_late


def test_stream_command_resumes_and_superseded_files_are_listed_as_unused(
    spark, tmp_path, capsys
):
    root = str(tmp_path / "platform")
    source_dir = tmp_path / "source"
    for name in ("a", "b"):
        write_rows(
            source_dir / "geolocation_raw" / f"{name}.parquet",
            "geolocation_raw",
            [make_geolocation(name, "0", "-40")],
        )
        assert main(["stream", root, "zip_centroids", str(source_dir)]) == 0
    centroids_df = Zone(spark, f"{root}/streams/zip_centroids").snapshot()[
        "zip_centroids"
    ]
    assert_same_rows(
        centroids_df.select("zip_code_prefix", "point_count"), [("a", 1), ("b", 1)]
    )

    assert main(["unused", root, "streams/zip_centroids", "--keep", "1"]) == 0
    [unused_path] = capsys.readouterr().out.splitlines()
    assert not any(
        unused_path.rsplit("/", 1)[1] in path for path in centroids_df.inputFiles()
    )


@pytest.mark.parametrize(
    ("options", "names"), [([], QUERIES), (["--streams"], STREAM_JOBS)]
)
def test_list_command_shows_every_query_and_stream_with_description(
    capsys, options, names
):
    assert main(["list", *options]) == 0
    assert [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.endswith(".")
    ] == list(names)
