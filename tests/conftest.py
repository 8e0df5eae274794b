import random

import pytest

from orderloom.session import build_session
from orderloom.sources.schemas import RAW_TABLES
from tests.support import read_rows, get_sample_dir, write_raw


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with midnight DST transitions. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # On such small tables, the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def scrambled_dir(tmp_path_factory):
    """Write the smallest sample plus fuzzed duplicates with nulls, blanks, ties, out-of-order load times and skew."""
    rng, tables = random.Random(0), {}
    for table in RAW_TABLES.values():
        rows = read_rows(get_sample_dir("sf0.001"), table.name)
        fuzzed_rows = [dict(rng.choice(rows)) for _ in rows]
        for fuzzed_row in fuzzed_rows:
            fuzzed_row["loaded_at"] = rng.choice(
                [fuzzed_row, rows[-1], rng.choice(rows)]
            )["loaded_at"]
            for column in rng.sample(table.columns, rng.randint(0, 2)):
                hot_value = rows[0][column]
                fuzzed_row[column] = rng.choice(
                    [None, " ", hot_value, hot_value, rng.choice(rows)[column]]
                )
        tables[table.name] = rows + fuzzed_rows
    return write_raw(tmp_path_factory.mktemp("scrambled"), **tables)
