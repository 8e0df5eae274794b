import csv
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from orderloom.sources import csv_files
from orderloom.sources.csv_records import inspect_files, read_records
from orderloom.sources.headers import contract_report
from orderloom.sources.loader import Drop, check_drops, read_valid_files
from orderloom.sources.schemas import RAW_TABLES, TRANSLATIONS
from orderloom.tables import create_local_dataframe
from tests.support import assert_same_rows, get_final_plan, settings

COLUMNS = ["a", "b", "c"]
WHOLE, IN_BLOCKS = 2**27, 100
PARAMETRIZE_BLOCK_SIZES = pytest.mark.parametrize(
    "block_size", [WHOLE, IN_BLOCKS], ids=["one block", "many blocks"]
)
PARAMETRIZE_LINE_ENDINGS = pytest.mark.parametrize(
    "line_end", ["\n", "\r\n"], ids=["LF", "CRLF"]
)


def read(spark, path, content: str, block_size: int) -> tuple[list, int]:
    """Write a CSV file, read it back, and return its records and the number of non-empty partitions."""
    path.write_bytes(content.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(block_size)}):
        [file] = inspect_files(spark, [str(path)]).collect()
        assert file.path == f"file:{path}"
        records_df = read_records(
            spark,
            [file.path],
            COLUMNS,
            file.first_line.endswith("\r"),
            file.is_splittable,
        )
        rows = records_df.withColumn("task", spark_partition_id()).collect()
        assert records_df.count() == len(rows)
        return [tuple(value or None for value in row[:-1]) for row in rows], len(
            {row.task for row in rows}
        )


@PARAMETRIZE_BLOCK_SIZES
@PARAMETRIZE_LINE_ENDINGS
@pytest.mark.parametrize(
    "has_line_breaks", [False, True], ids=["plain lines", "line breaks"]
)
def test_edge_case_records_parse_consistently(
    spark, tmp_path, block_size, line_end, has_line_breaks
):
    # The records with unescaped quotes are synthetic test data.
    records = {
        '1,5" nail,x': ("1", '5" nail', "x"),
        '5",6",7"': ('5"', '6"', '7"'),
        '#2,"a\\""b\\", c\\ ': ("#2", 'a\\"b\\', " c\\ "),
        '3,x,"q\r"': ("3", "x", "q\r"),
        '3,"q\r"': ("3", "q\r", None),
        "4,short": ("4", "short", None),
        "a,b,c": ("a", "b", "c"),
        "": None,
        "   ": None,
        '"   "': ("   ", None, None),
        "  ,,": ("  ", None, None),
        ",,": (None, None, None),
    }
    if has_line_breaks:
        long_text = "line\n" * 200
        records |= {
            '1,"x\r\ny",z': ("1", "x\r\ny", "z"),
            f'3,"{long_text}","\n\n  \n"': ("3", long_text, "\n\n  \n"),
            "\t": ("\t", None, None),
        }
    content = "".join(
        line + line_end
        for line in ['\N{BYTE ORDER MARK}"a","b","c"', *records, *records]
    )
    rows, num_partitions = read(
        spark, tmp_path / "odd [1] +5%é.csv", content, block_size
    )
    assert_same_rows(rows, filter(None, [*records.values()] * 2))
    assert (num_partitions > 1) == (block_size == IN_BLOCKS and not has_line_breaks)


@PARAMETRIZE_BLOCK_SIZES
@PARAMETRIZE_LINE_ENDINGS
def test_random_text_round_trips(spark, tmp_path, block_size, line_end):
    rng, buffer = random.Random(9), io.StringIO()
    alphabet = ["a", "ç", "🙂", " ", ",", '"', "\\", "\n", "\r\n", "\r"]
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randint(0, 8))) or None for _ in COLUMNS]
        for _ in range(120)
    ]
    csv.writer(buffer, lineterminator=line_end).writerows([COLUMNS, *rows])
    assert_same_rows(
        read(spark, tmp_path / "random.csv", buffer.getvalue(), block_size)[0], rows
    )


def test_job_and_scan_counts_do_not_grow_with_part_file_count(spark, tmp_path):
    table = RAW_TABLES[TRANSLATIONS]
    job_and_scan_counts = []
    for num_parts in (2, 200):
        (table_dir := tmp_path / str(num_parts) / table.file_name).mkdir(parents=True)
        for part in range(num_parts):
            value = '"two\nlines"' if part % 2 else "one"
            (table_dir / f"{part}.csv").write_text(f"{table.header}\n{part},{value}\n")
        # Raise the threshold so Spark does not launch a separate file listing job.
        with settings(
            spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"}
        ):
            spark.sparkContext.setJobGroup(str(table_dir), "reading parts")
            df = read_valid_files(spark, [Drop(str(table_dir.parent))], TRANSLATIONS)
            assert len(df.collect()) == num_parts
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup(str(table_dir))
        job_and_scan_counts.append((len(job_ids), get_final_plan(df).count("FileScan")))
    assert job_and_scan_counts[0] == job_and_scan_counts[1] == (3, 2)


def test_oversized_unsplittable_file_is_rejected_before_loading(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "MAX_UNSPLIT_BYTES", 10)
    table = RAW_TABLES[TRANSLATIONS]
    (table_dir := tmp_path / table.file_name).mkdir()
    for name, record in {"lines": '5" nail,x', "with breaks": '"two\nlines",x'}.items():
        (table_dir / name).write_text(f"{table.header}\n{record}\n")
    [files] = check_drops(spark, [Drop(str(tmp_path))], [table]).values()
    assert [file.status for file in files] == ["OK", "NEEDS_PARTS"]


def test_contract_report_validates_headers(spark):
    name_col = "product_category_name"
    english_col = "product_category_name_english"
    expected = {
        f"{name_col},{english_col}": ("OK", "", ""),
        f'\N{BYTE ORDER MARK}"{english_col}",\t{name_col.upper()} \r': ("OK", "", ""),
        None: ("EMPTY", "", ""),
        "": ("EMPTY", "", ""),
        name_col: ("DRIFT", english_col, ""),
        f"{name_col},{english_col},": ("DRIFT", "", ""),
        f"z,{name_col},{english_col},{name_col},z": ("DRIFT", "", f"{name_col},z"),
        f'"{name_col},x","say ""hi"""': (
            "DRIFT",
            f"{name_col},{english_col}",
            f'{name_col},x,say "hi"',
        ),
    }
    files = [
        (drop_id, "category_translation.csv", header)
        for drop_id, header in enumerate(expected)
    ]
    files.append((99, "notes.txt", "a"))
    files_df = create_local_dataframe(
        spark, files, "drop_id bigint, file_name string, header_line string"
    )
    report = contract_report(files_df).collect()

    assert len(report) == 9 * len(files)
    assert {
        row[0]: row[2:] for row in report if row[2:] != ("MISSING", "", "")
    } == dict(enumerate(expected.values()))


def test_multipart_file_reports_most_severe_part_status(spark):
    header = "product_category_name,product_category_name_english"
    header_lines = [(1, header), (1, header), (2, header), (2, "")]
    parts = [
        (drop_id, "category_translation.csv", line) for drop_id, line in header_lines
    ]
    report_df = contract_report(
        create_local_dataframe(
            spark, parts, "drop_id bigint, file_name string, header_line string"
        )
    )
    assert_same_rows(
        report_df.filter("status <> 'MISSING'").select("drop_id", "status"),
        [(1, "OK"), (2, "EMPTY")],
    )
