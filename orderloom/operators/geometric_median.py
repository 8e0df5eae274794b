"""Per-group geometric medians of 2D points, with a guaranteed error bound."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    log,
)

from orderloom.operators.joins import lookup_join
from orderloom.sources.scratch import ScratchTable
from orderloom.tables import union_all

TOLERANCE = 1e-3
MAX_PASSES = 50

# Error budget: binning into 128 sectors contributes at most 0.03 percent, and the solver 0.02 percent.
_SECTORS = 128
_SOLVER_TOLERANCE = TOLERANCE / 5
_RESOLUTION = 1e-12
_MAX_STEPS = 200_000


def geometric_medians(points: DataFrame) -> DataFrame:
    """Return the geometric median (``x``, ``y``), ``mean_distance`` and ``point_count`` per non-null string ``key``.

    The mean distance is within a relative :data:`TOLERANCE` of the optimum. A group's points are never collected in
    one task. The input is scanned several times, so pass a table that is cheap to read.
    """
    means = [
        expr(f"least(greatest(avg({axis}), min({axis})), max({axis})) AS centre_{axis}")
        for axis in "xy"
    ]
    return union_all(
        _iterate_to_convergence(
            points, points.groupBy("key").agg(count("*").alias("point_count"), *means)
        )
    )


def _iterate_to_convergence(
    points: DataFrame, centres: DataFrame
) -> Iterator[DataFrame]:
    """Refine each group's centre until it is within tolerance, yielding groups as they converge.

    Each pass aggregates the points into a polar grid of fewer than 100,000 cells around the centre. Replacing a
    cell's points with their mean cannot increase the mean distance, so the median of the cells gives a lower bound
    on the true optimum. A centre close enough to that bound has converged; the rest move towards the cells' median.
    """
    sector_angle = 2 * math.pi / _SECTORS
    ring = floor(log(col("distance") + _RESOLUTION) / sector_angle)
    sector = floor(atan2("y", "x") / sector_angle)
    cell = expr("struct(avg(x) AS x, avg(y) AS y, double(count(*)) AS weight) AS cell")
    is_converged = (
        col("centre_distance") <= (1 + TOLERANCE) * col("lower_bound") + _RESOLUTION
    )
    for iteration in range(1, MAX_PASSES + 1):
        cells = (
            lookup_join(points, centres, "key", "inner")
            .selectExpr("* EXCEPT (x, y)", "x - centre_x AS x", "y - centre_y AS y")
            .withColumn("distance", expr("sqrt(x * x + y * y)"))
            .groupBy(*centres.columns, ring, sector)
            .agg(cell, F.sum("distance").alias("distance"))
            .groupBy(*centres.columns)
            .agg(
                collect_list("cell").alias("cloud"),
                expr("sum(distance) / point_count AS centre_distance"),
            )
        )
        result = ScratchTable(
            _solve_medians(cells), "centres", unproven=count_if(~is_converged)
        )
        yield result.rows.filter(is_converged).selectExpr(
            "key",
            "point_count",
            "centre_x AS x",
            "centre_y AS y",
            "centre_distance AS mean_distance",
        )
        if not result.measured["unproven"]:
            return
        # Decay the step size so that a centre does not oscillate between two clusters of equal weight.
        step_size = min(1.0, 2 / iteration)
        updated_coords = [
            (col(f"centre_{axis}") + step_size * col(axis)).alias(f"centre_{axis}")
            for axis in "xy"
        ]
        centres = result.rows.filter(~is_converged).select(
            "key", "point_count", *updated_coords
        )
    raise ArithmeticError(f"some centres were not proven within {MAX_PASSES} passes")


def _solve_medians(groups: DataFrame) -> DataFrame:
    """Replace each group's weighted point ``cloud`` with its median, mean distance and that distance's lower bound."""

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, weights = (
                column.to_numpy() for column in batch["cloud"].flatten().flatten()
            )
            sizes = batch["cloud"].value_lengths().to_numpy()
            centres, mean_distances, lower_bounds = weiszfeld(
                x + 1j * y, weights, sizes, _SOLVER_TOLERANCE
            )
            result_cols = {
                "x": centres.real,
                "y": centres.imag,
                "mean_distance": mean_distances,
                "lower_bound": lower_bounds,
            }
            yield pa.record_batch(
                {name: batch[name] for name in batch.schema.names if name != "cloud"}
                | result_cols
            )

    passthrough_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in groups.drop("cloud").dtypes
    )
    return groups.mapInArrow(
        solve_partition,
        f"{passthrough_schema}, x double, y double, mean_distance double, lower_bound double",
    )


def weiszfeld(
    points: np.ndarray, weights: np.ndarray, sizes: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return medians, mean distances and lower bounds for complex ``points`` in contiguous groups of given ``sizes``.

    Weiszfeld iterations are vectorised across groups, with distances smoothed so that a centre can coincide with a
    point. A group stops iterating once its mean distance is within ``tolerance`` of the lower bound: the dual
    objective evaluated at the unit vectors towards its points, adjusted so that their weighted sum is zero.
    """

    def sum_by_group(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(sizes) - sizes)

    centres = points[np.cumsum(sizes) - sizes]
    mean_distances = np.zeros(len(sizes))
    lower_bounds = np.zeros(len(sizes))
    active = np.arange(len(sizes))
    norm_weights = weights / sum_by_group(weights).repeat(sizes)
    offsets = points - centres.repeat(sizes)
    step = sum_by_group(norm_weights * offsets)
    for _ in range(_MAX_STEPS):
        centres[active] += step
        offsets -= step.repeat(sizes)
        distances = np.abs(offsets)
        mean_distances[active] = sum_by_group(norm_weights * distances)
        inv_dist_weights = norm_weights / (
            distances + (tolerance / 10 * mean_distances[active] + 1e-300).repeat(sizes)
        )
        neg_gradient = sum_by_group(inv_dist_weights * offsets)
        dual_correction = (
            neg_gradient.conj() * sum_by_group(norm_weights * offsets)
        ).real
        lower_bounds[active] = (
            sum_by_group(inv_dist_weights * distances * distances) - dual_correction
        ) / (1 + np.abs(neg_gradient))

        unconverged = mean_distances[active] > (1 + tolerance) * lower_bounds[active]
        if not unconverged.any():
            return centres, mean_distances, lower_bounds
        step = (neg_gradient / sum_by_group(inv_dist_weights))[unconverged]
        point_mask = unconverged.repeat(sizes)
        active, sizes, offsets, norm_weights = (
            active[unconverged],
            sizes[unconverged],
            offsets[point_mask],
            norm_weights[point_mask],
        )
    raise ArithmeticError(
        f"{len(active)} medians did not converge in {_MAX_STEPS} steps"
    )
