import random

from orderloom.plans.recovery import simulate_loader_recovery
from orderloom.quality.loads import column_profile, totals_per_drop
from orderloom.sources.csv_files import NULL_TOKENS, write_extract
from orderloom.sources.loader import (
    ALREADY_LOADED,
    LOADED,
    REJECTED,
    Drop,
    load_drop,
    load_drops,
    read_valid_files,
)
from orderloom.sources.raw import open_raw
from orderloom.sources.schemas import RAW_TABLES
from orderloom.sources.zone import Zone
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_same_rows,
    read_rows,
    get_sample_dir,
    write_drop,
    write_raw,
)

SELLER = {
    "seller_id": "s1",
    "seller_zip_code_prefix": "01037",
    "seller_city": " NA",
    "seller_state": "NA",
}


def test_load_maps_columns_by_name_adds_metadata_and_is_idempotent(spark, tmp_path):
    drop = write_drop(tmp_path / "monday", DAY_1)
    header = (
        "\N{BYTE ORDER MARK}SELLER_STATE, seller_city ,seller_zip_code_prefix,seller_id"
    )
    content = f'{header}\r\n"NA", NA,01037,s1\r\n\r\n"NA", NA,01037,s1\r\n'
    (tmp_path / "monday" / "sellers.csv").write_bytes(content.encode())
    (tmp_path / "monday" / "notes.txt").write_text("ignored")
    zone = Zone(spark, str(tmp_path / "raw"))

    first_report, second_report = load_drops(zone, [drop, drop])

    assert (first_report.status, second_report.status) == (LOADED, ALREADY_LOADED)
    assert first_report.rows == dict.fromkeys(RAW_TABLES, 0) | {"seller_raw": 2}
    assert_same_rows(
        zone.snapshot()["seller_raw"],
        [("s1", "01037", " NA", None, DAY_1, "sellers.csv", 1)] * 2,
    )
    totals = totals_per_drop(zone.snapshot(), [first_report]).collect()
    assert len(totals) == 9 and ("monday", "seller_raw", LOADED, 2, 2, 20) in totals


def test_invalid_file_rejects_entire_drop(spark, tmp_path):
    drop = write_drop(
        tmp_path / "drop", DAY_1, leave_out=["order_raw"], seller_raw=[SELLER]
    )
    (tmp_path / "drop" / "products.csv").write_text("")
    (tmp_path / "drop" / "category_translation.csv").write_text(
        "product_category_name,english\n"
    )
    zone = Zone(spark, str(tmp_path / "raw"))

    report = load_drop(zone, drop)

    assert report.status == REJECTED
    assert [
        (file.table.file_name, file.status, file.unexpected_columns)
        for file in report.refused
    ] == [
        ("orders.csv", "MISSING", ""),
        ("products.csv", "EMPTY", ""),
        ("category_translation.csv", "DRIFT", "english"),
    ]
    assert zone.snapshot()["seller_raw"].isEmpty() and not list(
        (tmp_path / "raw").rglob("*.parquet")
    )
    assert read_valid_files(spark, [drop], "seller_raw").count() == 1
    assert read_valid_files(spark, [drop], "product_raw").isEmpty()


def test_extract_round_trips(spark, tmp_path):
    source_dir = get_sample_dir("sf0.01")
    zone = Zone(spark, str(tmp_path / "raw"))
    write_extract(spark, open_raw(spark, source_dir), str(tmp_path / "extract"))
    load_drop(zone, Drop(str(tmp_path / "extract")))

    profile = []
    for table in RAW_TABLES.values():
        source_rows = read_rows(source_dir, table.name)
        rows = [
            [
                None if row[column] in NULL_TOKENS else row[column]
                for column in table.columns
            ]
            for row in source_rows
        ]
        assert_same_rows(zone.snapshot()[table.name].select(*table.columns), rows)
        for column, values in zip(table.columns, zip(*rows, strict=True), strict=True):
            texts = [value for value in values if value is not None]
            profile.append(
                (
                    table.name,
                    column,
                    len(rows),
                    values.count(None),
                    sum(map(len, texts)),
                    len(set(texts)),
                )
            )
    assert_same_rows(column_profile(zone.snapshot()), profile)


def test_extract_preserves_control_characters(spark, tmp_path):
    # The garbled strings are synthetic test data.
    alphabet = [
        *'a ,"\\#\n\r\t\x00\x1a\x85',
        "\r\n",
        "\N{BYTE ORDER MARK}",
        "\N{LINE SEPARATOR}",
        "🙂",
    ]
    rng = random.Random(12)
    columns = RAW_TABLES["seller_raw"].columns
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randint(0, 4))) or None for _ in columns]
        for _ in range(3000)
    ]
    source_dir = write_raw(
        tmp_path / "source",
        seller_raw=[dict(zip(columns, row, strict=True)) for row in rows],
    )
    zone = Zone(spark, str(tmp_path / "raw"))

    write_extract(spark, open_raw(spark, source_dir), str(tmp_path / "extract"))
    load_drop(zone, Drop(str(tmp_path / "extract")))

    assert_same_rows(zone.snapshot()["seller_raw"].select(*columns), rows)


def test_long_header_is_not_truncated(spark, tmp_path):
    drop = write_drop(tmp_path / "drop", DAY_1)
    header = f"{' ' * 20_000},".join(RAW_TABLES["seller_raw"].columns)
    (tmp_path / "drop" / "sellers.csv").write_text(f"{header}\ns1\n")
    assert read_valid_files(spark, [drop], "seller_raw").first().seller_id == "s1"


def test_failed_load_is_not_committed_and_resumes_without_duplicates(spark, tmp_path):
    drops = [
        write_drop(
            tmp_path / "1", DAY_1, order_raw=[{"order_id": "o1"}], seller_raw=[SELLER]
        ),
        write_drop(
            tmp_path / "2",
            DAY_2,
            order_raw=[{"order_id": "o2"}] * 2,
            seller_raw=[SELLER],
        ),
        write_drop(
            tmp_path / "3",
            DAY_3,
            leave_out=["seller_raw"],
            order_raw=[{"order_id": "o3"}],
        ),
    ]
    recovery_report = simulate_loader_recovery(
        spark, drops, str(tmp_path / "raw")
    ).collect()
    assert len(recovery_report) == 18
    assert_same_rows(
        [row for row in recovery_report if row[2:] != (0, None)],
        [
            ("FAILED", "order_raw", 1, DAY_1),
            ("FAILED", "seller_raw", 1, DAY_1),
            ("RESUMED", "order_raw", 3, DAY_2),
            ("RESUMED", "seller_raw", 2, DAY_2),
        ],
    )
