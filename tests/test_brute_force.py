"""Compare queries that have no reference SQL against brute-force, single-machine implementations."""

import csv
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderloom.catalog import QUERIES
from orderloom.plain_sql import load_statements
from orderloom.sources.schemas import RAW_TABLES
from tests.support import assert_same_rows, read_rows, run_sql, get_sample_dir

SQL = load_statements()


@pytest.fixture(params=["sample", "scrambled"])
def folder(request, scrambled_dir):
    return get_sample_dir("sf0.01") if request.param == "sample" else scrambled_dir


def test_file_contract_report(spark):
    data_dir, expected = get_sample_dir("sf0.01"), []
    headers = {
        (file["drop_id"], file["file_name"]): file["header_line"]
        for file in read_rows(data_dir, "landing_file")
    }
    for drop_id in {drop_id for drop_id, _ in headers}:
        for table in RAW_TABLES.values():
            key = drop_id, table.file_name
            if not headers.get(key):
                expected.append(
                    (*key, "EMPTY" if key in headers else "MISSING", "", "")
                )
                continue
            [fields] = csv.reader([headers[key].removeprefix("\N{BYTE ORDER MARK}")])
            actual_columns = Counter(name.strip().lower() for name in fields)
            expected_columns = Counter(table.columns)
            differences = ",".join(sorted(expected_columns - actual_columns)), ",".join(
                sorted(actual_columns - expected_columns)
            )
            expected.append(
                (
                    *key,
                    "OK" if actual_columns == expected_columns else "DRIFT",
                    *differences,
                )
            )
    assert_same_rows(QUERIES["file_contract_report"](spark, data_dir), expected)


def test_city_spelling_map(spark, folder):
    def fix_encoding(city):
        try:
            return city.encode("latin-1").decode()
        except UnicodeError:
            return city

    def normalize_city(city):
        return " ".join(
            re.sub(
                "[^A-Za-z0-9 ]", "", unicodedata.normalize("NFD", fix_encoding(city))
            )
            .upper()
            .split()
        )

    entities = ("customer", "seller", "geolocation")
    city_counts = Counter(
        row[f"{entity}_city"]
        for entity in entities
        for row in read_rows(folder, f"{entity}_raw")
    )
    del city_counts[None]
    groups = defaultdict(Counter)
    for city, row_count in city_counts.items():
        groups[normalize_city(city)][fix_encoding(city)] += row_count
    canonical_spellings = {
        name: min(group, key=lambda city: (-group[city], city))
        for name, group in groups.items()
    }

    expected = [
        (
            city,
            row_count,
            fix_encoding(city),
            normalize_city(city),
            canonical_spellings[normalize_city(city)],
        )
        for city, row_count in city_counts.items()
    ]
    assert_same_rows(QUERIES["city_spelling_map"](spark, folder), expected)


def test_buyer_identity_groups(spark, folder):
    component_by_node = {}
    for row in read_rows(folder, "customer_raw"):
        nodes = [
            (column, (row[column] or "").strip(" ").lower())
            for column in ("customer_id", "customer_unique_id")
        ]
        if all(value for _, value in nodes):
            component = set().union(
                *(component_by_node.get(node, {node}) for node in nodes)
            )
            component_by_node |= dict.fromkeys(component, component)

    expected = []
    for (column, buyer), component in component_by_node.items():
        if column == "customer_unique_id":
            buyers = [value for id_type, value in component if id_type == column]
            expected.append(
                (buyer, min(buyers), len(buyers), len(component) - len(buyers))
            )
    assert_same_rows(QUERIES["buyer_identity_groups"](spark, folder), expected)


def test_seller_destination_effects(spark, folder):
    def build_lookup(query_name, column_index):
        return {
            row[0]: row[column_index]
            for row in run_sql(SQL[query_name], folder).fetchall()
        }

    days_by_order = build_lookup("order_delivery_status", 2)
    customer_by_order = build_lookup("stage_orders", 1)
    zip_by_customer = build_lookup("stage_customers", 2)
    order_seller_pairs = {
        (row[0], row[3]) for row in run_sql(SQL["stage_order_items"], folder).fetchall()
    }
    observations = [
        (
            seller,
            zip_by_customer.get(customer_by_order.get(order)),
            days_by_order.get(order),
        )
        for order, seller in order_seller_pairs
    ]
    observations = [
        ({("SELLER", row[0]), ("ZIP", row[1])}, row[2])
        for row in observations
        if None not in row
    ]

    features = sorted(set().union(*(pair for pair, _ in observations)))
    design_matrix = np.array(
        [[feature in pair for feature in features] for pair, _ in observations],
        dtype=float,
    )
    y = np.array([value for _, value in observations])
    expected_days = y.mean() + np.linalg.solve(
        design_matrix.T @ design_matrix + 5 * np.eye(len(features)),
        design_matrix.T @ (y - y.mean()),
    )

    actual = sorted(QUERIES["seller_destination_effects"](spark, folder).collect())
    assert [row[:3] for row in actual] == [
        (*feature, n) for feature, n in zip(features, design_matrix.sum(0), strict=True)
    ]
    assert [row.adjusted_days for row in actual] == pytest.approx(
        expected_days.tolist(), abs=1e-7
    )


def test_zip_robust_centres(spark, folder):
    points_by_zip = defaultdict(list)
    for zip_prefix, latitude, longitude, _, _, _, rejection_reason, *_ in run_sql(
        SQL["judged_points"], folder
    ).fetchall():
        if rejection_reason is None:
            points_by_zip[zip_prefix].append(complex(longitude, latitude))

    actual = QUERIES["zip_robust_centres"](spark, folder).collect()
    assert {row.zip_code_prefix: row.point_count for row in actual} == {
        key: len(zip_points) for key, zip_points in points_by_zip.items()
    }
    for zip_prefix, _, latitude, longitude, mean_offset in actual:
        points = np.array(points_by_zip[zip_prefix])
        geometric_median = points.mean()
        for _ in range(500):
            geometric_median = np.average(
                points, weights=1 / (abs(points - geometric_median) + 1e-13)
            )
        assert mean_offset == pytest.approx(
            abs(points - complex(longitude, latitude)).mean(), abs=1e-12
        )
        assert mean_offset <= 1.001 * abs(points - geometric_median).mean()
        assert mean_offset == 0 or len(set(points)) > 1
