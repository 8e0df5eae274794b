import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from orderloom.operators.components import connected_components
from orderloom.operators.geometric_median import geometric_medians, weiszfeld
from orderloom.operators.joins import (
    MAX_BROADCAST_KEYS,
    prefilter_by_join_keys,
    lookup_join,
)
from orderloom.operators.ranks import exact_percentiles, with_descending_rank
from orderloom.operators.spans import WeightedInterval, daily_interval_totals
from orderloom.operators.two_way_effects import fit_two_way_effects
from orderloom.operators.versions import select_latest_versions
from orderloom.tables import create_local_dataframe
from tests.support import (
    LOW_SKEW_THRESHOLD_CONF,
    assert_same_rows,
    get_final_plan,
    settings,
)


def test_latest_version_keeps_entire_row_regardless_of_input_order(spark):
    rows = [
        ("newest", 1, "z", 9),
        ("newest", 2, "a", None),
        ("timeless", 5, "z", 9),
        ("timeless", None, "a", 1),
        ("tied", 1, None, 9),
        ("tied", 1, "é", 1),
        ("tied", 1, "z", 2),
        ("tied", 1, "é", 1),
    ]
    for input_rows in (rows, rows[::-1]):
        df = create_local_dataframe(
            spark, input_rows, "key string, time int, text string, number int"
        )
        latest_df = select_latest_versions(
            df, ["key"], ["time"], ["time", "text", "number"], versions=count("*")
        )
        assert_same_rows(
            latest_df,
            [
                ("newest", 2, "a", None, 2),
                ("timeless", None, "a", 1, 2),
                ("tied", 1, "é", 1, 4),
            ],
        )


def test_lookup_join_splits_skewed_partition_unlike_plain_join(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = spark.range(100).selectExpr("id % 50 AS key").groupBy("key").count()

    def agg_by_key(joined_df):
        return (
            joined_df.groupBy("key")
            .agg(F.max("payload"), F.sum("count"))
            .filter("key < 60")
        )

    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        assert "skew=true" not in get_final_plan(df.join(lookup_df, "key", "left"))
        aggregated_df = (
            lookup_join(df, lookup_df, "key")
            .groupBy("key")
            .agg(F.max("payload"), F.sum("count"))
        )
        assert "skew=true" in get_final_plan(aggregated_df)
        assert_same_rows(
            agg_by_key(lookup_join(df, lookup_df, "key")),
            agg_by_key(df.join(lookup_df, "key", "left")),
        )


def test_prefilter_applies_only_within_broadcast_key_limit(spark):
    df = spark.range(1000).selectExpr("id % 10 AS a", "string(id) AS b")
    keys_df = create_local_dataframe(
        spark, [(1, "11"), (2, "11"), (3, "13")], "a bigint, b string"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = prefilter_by_join_keys(df, keys_df, ["a", "b"], 3)
        assert "hashpartitioning" not in get_final_plan(filtered_df)
    assert_same_rows(filtered_df, [(1, "11"), (3, "13")])
    assert prefilter_by_join_keys(df, keys_df, ["a", "b"], MAX_BROADCAST_KEYS + 1) is df


def test_exact_percentiles_match_numpy_quantiles(spark):
    rng = np.random.default_rng(3)
    groups = {
        "single": [4.0],
        "far apart": [0.0, 1e12],
        "signed": rng.normal(0, 5, 501),
        "one block": 1000 + rng.random(400) * 1e-6,
        "mostly tied": [*[7.0] * 300, *rng.lognormal(2, 1, 200)],
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = create_local_dataframe(
        spark,
        [*rows, ("signed", None), ("no values", None)],
        "name string, value double",
    )
    actual_df = exact_percentiles(
        df, ["name"], "value", least=0.0, median=0.5, p90=0.9, greatest=1.0
    )
    assert_same_rows(
        actual_df,
        [
            (name, *np.quantile(v, [0, 0.5, 0.9, 1]).tolist())
            for name, v in groups.items()
        ],
    )


def test_descending_rank_is_one_plus_count_of_greater_values(spark):
    rng = random.Random(4)
    cents = [
        rng.choice([0, rng.randint(-500, 500), 10**19 + rng.randint(0, 9)])
        for _ in range(300)
    ]
    amounts = [Decimal(amount) / 100 for amount in cents]
    df = create_local_dataframe(
        spark, enumerate([*amounts, None]), "id int, amount decimal(20,2)"
    )
    expected = [
        (index, amount, 1 + sum(other > amount for other in amounts))
        for index, amount in enumerate(amounts)
    ]
    assert_same_rows(
        with_descending_rank(df, "amount", "rank"), [*expected, (300, None, None)]
    )


def test_daily_interval_totals_match_brute_force_sums(spark):
    first_day = date(2018, 1, 1)
    rng = random.Random(5)
    days = [None, *(first_day + timedelta(offset) for offset in range(-3, 14))]
    rows = [
        (rng.choice(days), rng.choice(days), rng.choice([None, 1, 5]))
        for _ in range(200)
    ]
    interval = WeightedInterval(col("start"), col("end"), col("weight"))
    actual_df = daily_interval_totals(
        create_local_dataframe(spark, rows, "start date, end date, weight int"),
        first_day,
        10,
        total=interval,
    )

    def sum_weights(day):
        return sum(
            weight or 0
            for start, end, weight in rows
            if (start or date.max) <= day < (end or date.max)
        )

    assert_same_rows(
        actual_df,
        [
            (first_day + timedelta(offset), sum_weights(first_day + timedelta(offset)))
            for offset in range(10)
        ],
    )


@pytest.mark.parametrize("max_task_edges", [0, 100, 10_000])
def test_connected_components_of_path_star_and_cycle_graphs(spark, max_task_edges):
    graphs = [
        [(f"c{index:04}", f"c{index + 1:04}") for index in range(1000)],
        [(f"leaf{index}", "hub") for index in range(500)],
        [("x", "y"), ("y", "x"), ("y", "z"), ("z", "x"), ("z", "z")],
    ]
    edges = [edge for graph in graphs for edge in graph]
    edges_df = create_local_dataframe(
        spark, [*edges, ("alone", "alone")], "a string, b string"
    )
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(edges_df, max_task_edges).collect():
        nodes_by_component[component].append(node)
    expected = [sorted({node for edge in graph for node in edge}) for graph in graphs]
    assert sorted(map(sorted, nodes_by_component.values())) == expected
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_two_way_effects_solve_the_normal_equations(spark):
    rng = random.Random(6)
    rows = [
        (
            f"m{rng.choice([0, rng.randint(0, 15)])}",
            f"m{rng.randint(0, 9)}",
            rng.randint(0, 30),
        )
        for _ in range(400)
    ]
    rows.append(("island", "island", 50))
    levels = sorted({("a", a) for a, _, _ in rows} | {("b", b) for _, b, _ in rows})
    design = np.array(
        [[level in (("a", a), ("b", b)) for level in levels] for a, b, _ in rows],
        dtype=float,
    )
    y = np.array([row[2] for row in rows])
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(levels)), design.T @ (y - y.mean())
    )
    expected = [
        (*level, int(n), float(y.mean() + e))
        for level, n, e in zip(levels, design.sum(axis=0), effects, strict=True)
    ]
    assert_same_rows(
        fit_two_way_effects(
            create_local_dataframe(spark, rows, "a string, b string, y int"), 5.0
        ),
        expected,
    )


def make_edge_case_point_sets() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(7)

    def make_cluster(size, centre, std):
        return centre + std * (rng.normal(size=size) + 1j * rng.normal(size=size))

    return {
        "single": np.array([-46.1 - 23.7j]),
        "coincident": np.full(77, -46.1 - 23.7j),
        "pair": np.array([0, 1 + 1j]),
        "line": np.arange(41) ** 2 * (0.01 + 0.01j),
        "on a point": np.array([*[-40.3 - 5.1j] * 51, *[-50 - 9j] * 50]),
        "strays": np.concatenate(
            [make_cluster(400, -46 - 23j, 0.01), make_cluster(12, -55 - 10j, 5)]
        ),
        "twin clusters": np.concatenate(
            [
                make_cluster(200, -46 - 23j, 0.05),
                make_cluster(200, -40 - 20j, 0.05),
                [-70 + 5j],
            ]
        ),
    }


def find_min_mean_distance(points: np.ndarray) -> float:
    """Estimate the minimum mean distance to the points with a coarse-to-fine grid search."""
    centre = points.mean()
    radius = np.abs(points - points.mean()).max()
    grid = (np.linspace(-1, 1, 21)[:, None] + 1j * np.linspace(-1, 1, 21)).ravel()
    for _ in range(40):
        candidates = np.append(centre + radius * grid, points[0])
        mean_distances = np.abs(candidates[:, None] - points).mean(axis=1)
        centre = candidates[mean_distances.argmin()]
        radius = radius * 0.6
    return mean_distances.min()


def test_geometric_medians_are_near_the_optimum(spark):
    point_sets = make_edge_case_point_sets()
    rows = [
        (key, float(point.real), float(point.imag))
        for key, points in point_sets.items()
        for point in points
    ]
    medians = geometric_medians(
        create_local_dataframe(spark, rows, "key string, x double, y double")
    ).collect()
    assert sorted(row.key for row in medians) == sorted(point_sets)
    for row in medians:
        points = point_sets[row.key]
        assert row.point_count == len(points)
        assert row.mean_distance == pytest.approx(
            np.abs(points - complex(row.x, row.y)).mean(), rel=1e-9, abs=0
        )
        assert row.mean_distance <= 1.001 * find_min_mean_distance(points), row.key


def test_weiszfeld_lower_bound_never_exceeds_the_optimum():
    rng = np.random.default_rng(8)
    point_sets = [
        rng.standard_cauchy(size) + 1j * rng.integers(0, 2, size)
        for size in rng.integers(1, 9, 200)
    ]
    points = np.concatenate(point_sets)
    _, mean_distances, lower_bounds = weiszfeld(
        points,
        np.ones(len(points)),
        np.array([len(point_set) for point_set in point_sets]),
        2e-4,
    )
    optima = np.array([find_min_mean_distance(point_set) for point_set in point_sets])
    assert (lower_bounds <= optima + 1e-12).all() and (
        mean_distances <= 1.0002 * optima + 1e-12
    ).all()
