import math
import random
import re
import sys
import unicodedata
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import col, lit, struct

from orderloom.functions.geo import EARTH_RADIUS_KM, haversine_km
from orderloom.functions.keys import UNKNOWN_KEY, date_key, surrogate_key
from orderloom.functions.parsing import as_double, as_int, as_money, as_timestamp
from orderloom.functions.text import (
    clean_id,
    clean_label,
    clean_name,
    fold_name,
    repair_encoding,
)
from orderloom.functions.times import hours_between, timestamp_literal
from orderloom.tables import create_local_dataframe
from tests.support import settings


def apply(spark, function, texts) -> dict:
    """Apply a column function to each string and return a mapping from input to result.

    Repartitioning forces the expression to be evaluated in tasks rather than by the optimizer.
    """
    df = create_local_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).repartition(1)
    return dict(df.select("text", function(col("text"))).collect())


def all_readings(text):
    return struct(as_int(text), as_money(text), as_double(text))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_parsing_edge_cases(spark, ansi):
    expected = {
        "3.7": (4, Decimal("3.70"), 3.7),
        "-2.5": (-3, Decimal("-2.50"), -2.5),
        " +.5e1 ": (5, Decimal("5.00"), 5.0),
        "01.": (1, Decimal("1.00"), 1.0),
        "12.345": (12, Decimal("12.35"), 12.345),
        "-0.004": (0, Decimal("0.00"), -0.004),
        "2.4" + "9" * 60: (2, Decimal("2.50"), 2.5),
        "99999999.994": (100000000, Decimal("99999999.99"), 99999999.994),
        "99999999.995": (100000000, None, 99999999.995),
        "2147483647.4": (2147483647, None, 2147483647.4),
        "2147483647.5": (None, None, 2147483647.5),
        "-2147483648": (-2147483648, None, -2147483648.0),
        "1" + "0" * 50 + "e-50": (1, Decimal("1.00"), 1.0),
        "0e999": (0, Decimal("0.00"), 0.0),
        "1e-99999999999": (0, Decimal("0.00"), 0.0),
    }
    invalid_inputs = [
        "1e999",
        "9" * 400,
        "12,50",
        "abc",
        "NaN",
        "inf",
        "",
        " ",
        ".",
        "e1",
        "1e",
        "1d",
    ]
    invalid_inputs += ["1\t", "1\n", "١", None]
    expected |= dict.fromkeys(invalid_inputs, (None, None, None))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(spark, all_readings, expected) == expected


def test_parsing_random_numeric_strings_matches_exact_arithmetic(spark):
    def parse_expected(text):
        try:
            value = float(text)
        except ValueError:
            return None, None, None
        if abs(value) > 1e12:
            return None, None, value if math.isfinite(value) else None
        exact = Decimal(text) if value else Decimal(0)
        integer, money = (
            exact.quantize(Decimal(unit), ROUND_HALF_UP, Context(prec=50))
            for unit in ("1", "0.01")
        )
        return (
            int(integer) if -(2**31) <= integer < 2**31 else None,
            money if abs(money) < 10**8 else None,
            value,
        )

    rng = random.Random(1)
    texts = {
        "".join(rng.choices("00145599.e-+ ", k=rng.randint(1, 12)))
        for _ in range(20_000)
    }
    assert apply(spark, all_readings, texts) == {
        text: parse_expected(text) for text in texts
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_timestamp_parsing(spark, ansi):
    expected = {
        "2018-03-09 14:05:00": datetime(2018, 3, 9, 14, 5),
        " 2018-03-09T14:05:00.25  ": datetime(2018, 3, 9, 14, 5, 0, 250000),
        "2016-02-29": datetime(2016, 2, 29),
        "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
        "1582-10-10": datetime(1582, 10, 10),
    }
    out_of_range = [
        "2018-02-30",
        "0000-01-01",
        "2018-13-01",
        "2018-03-09 24:00:00",
        "2018-03-09 23:59:60",
    ]
    unsupported_formats = [
        "2018",
        "1506941793",
        "09.03.2018",
        "2018-3-9",
        "2018-03-09 14:05",
        "2018-03-09 14:05:00Z",
    ]
    unsupported_formats += ["today", "2018-03-09 14:05:00.1234567", "2018-03-09\n"]
    expected |= dict.fromkeys([*out_of_range, *unsupported_formats, " ", None])
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(spark, as_timestamp, expected) == expected


def test_date_and_surrogate_keys(spark):
    date_keys = {
        "2017-10-02 23:59:59": 20171002,
        "0001-01-01": 10101,
        "9999-12-31": 99991231,
        "soon": 19000101,
    }
    assert (
        apply(spark, lambda text: date_key(as_timestamp(text)), date_keys) == date_keys
    )
    surrogate_keys = {
        "abc": "900150983cd24fb0d6963f7d28e17f72",
        "UNKNOWN": UNKNOWN_KEY,
        None: UNKNOWN_KEY,
    }
    assert apply(spark, surrogate_key, surrogate_keys) == surrogate_keys


def test_hours_between_ignores_dst_in_session_time_zone(spark):
    before, after = map(
        timestamp_literal,
        (datetime(2017, 10, 14, 23, 30), datetime(2017, 10, 15, 0, 45)),
    )
    assert spark.range(1).select(
        hours_between(before, after), hours_between(after, before)
    ).first() == (1.25, -1.25)


def test_haversine(spark):
    def compute_distance_km(*coordinates):
        points = [
            struct(lit(lat).alias("latitude"), lit(lon).alias("longitude"))
            for lat, lon in coordinates
        ]
        return spark.range(1).select(haversine_km(*points)).first()[0]

    assert compute_distance_km((-23.5, -46.6), (-23.5, -46.6)) == 0
    assert compute_distance_km((0.0, 0.0), (0.0, 90.0)) == pytest.approx(
        EARTH_RADIUS_KM * math.pi / 2
    )
    assert compute_distance_km((-12.0, -60.0), (12.0, 120.0)) == pytest.approx(
        EARTH_RADIUS_KM * math.pi
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (clean_id, {" AbC ": "abc", "abc\t": "abc\t", " ": "", None: None}),
        (clean_label, {" são-joão ": "SÃO-JOÃO", "straße": "STRASSE", None: None}),
        (
            clean_name,
            {"São Paulo": "SÃO PAULO", "Itajá": "ITAJ", "JOÃO": "JOO", None: None},
        ),
        (clean_name, {"* a  b_c": "A  BC", "-": ""}),
        (
            fold_name,
            {
                " vezão  do-Sul": "VEZAO DOSUL",
                "VEZÃO": "VEZAO",
                "veza\N{COMBINING TILDE}o": "VEZAO",
                "ß": "",
            },
        ),
        # The mojibake names are synthetic test data.
        (
            repair_encoding,
            {"vezÃ£o": "vezão", "vezão": "vezão", "Ã£ €": "Ã£ €", "Ã": "Ã", "À€": "À€"},
        ),
        (repair_encoding, {"": "", None: None}),
    ],
)
def test_text_cleaning(spark, function, expected):
    assert apply(spark, function, expected) == expected


def test_fold_name_matches_nfd_for_all_decomposable_characters(spark):
    texts = [
        f"a{char}b"
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.decomposition(char)
    ]
    expected = {
        text: re.sub("[^A-Za-z0-9 ]", "", unicodedata.normalize("NFD", text)).upper()
        for text in texts
    }
    assert apply(spark, fold_name, texts) == expected


def test_repair_encoding_decodes_only_valid_utf8_sequences(spark):
    def decode_expected(text):
        try:
            return text.encode("latin-1").decode()
        except UnicodeDecodeError:
            return text

    rng = random.Random(2)
    alphabet = "a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xf5"
    texts = {"".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(20_000)}
    assert apply(spark, repair_encoding, texts) == {
        text: decode_expected(text) for text in texts
    }
