"""Ridge regression on two crossed factors, keeping both the observations and the effects distributed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, octet_length

from orderloom.operators.joins import broadcast_if_small, lookup_join
from orderloom.sources.scratch import ScratchTable

MAX_ITERATIONS = 1000

# Broadcast bytes per member for its numeric value and hash table slot, excluding the key string.
_ENTRY_BYTES = 64


def fit_two_way_effects(
    observations: DataFrame, penalty: float, tolerance: float = 1e-10
) -> DataFrame:
    """Fit ``y = mean + effect of a + effect of b`` by least squares, with an L2 ``penalty`` on the effects.

    Returns a row for every ``member`` of each ``factor`` ('a' or 'b'), with its ``observations`` count and its
    ``level`` (the mean plus its effect).

    The effects of a have a closed form given those of b. Substituting it leaves a positive definite system in b,
    solved by conjugate gradients to the relative residual ``tolerance``. No vector is collected to the driver.
    """
    system = _ReducedSystem(observations, penalty)
    effects_b = _solve_conjugate_gradient(system, tolerance)
    effects_a = (
        lookup_join(system.cells, effects_b, "b")
        .groupBy("a", "weight_a")
        .agg(
            F.sum("n").alias("observations"),
            expr("sum(y - n * effect) / weight_a AS effect"),
        )
    )
    return (
        effects_a.selectExpr("'a' AS factor", "a AS member", "observations", "effect")
        .union(effects_b.selectExpr("'b'", "b", "observations", "effect"))
        .select(
            "factor",
            "member",
            "observations",
            (system.mean + col("effect")).alias("level"),
        )
    )


class _ReducedSystem:
    """The normal equations for the effects of b, after eliminating those of a (the Schur complement).

    The matrix would pair all members of b that share a member of a, so it is never materialised. Products use
    ``cells``, which holds each observed pair's count ``n``, centred sum ``y``, and the penalised count of its a.
    """

    def __init__(self, observations: DataFrame, penalty: float):
        pair_totals = observations.groupBy("a", "b").agg(
            count("*").alias("n"), expr("sum(double(y)) AS y")
        )
        with ScratchTable(
            pair_totals, "pairs", mean=expr("coalesce(sum(y) / sum(n), 0)")
        ) as pairs:
            self.mean = pairs.measured["mean"]
            centred = pairs.rows.withColumn("y", col("y") - self.mean * col("n"))
            totals_a = centred.groupBy("a").agg(
                (F.sum("n") + penalty).alias("weight_a"),
                F.sum("y").alias("y_a"),
                count("*").alias("cells_a"),
            )
            cells = ScratchTable(
                lookup_join(centred, totals_a, "a"),
                "cells",
                size=F.sum(_entry_size("a") / col("cells_a")),
            )
        self.cells = cells.rows
        self._size_a = cells.measured["size"] or 0

        right_side = self.cells.groupBy("b").agg(
            F.sum("n").alias("observations"),
            (F.sum("n") + penalty).alias("weight_b"),
            expr("sum(y - n * y_a / weight_a) AS residual"),
        )
        right_side_table = ScratchTable(
            right_side, "right-side", size=F.sum(_entry_size("b"))
        )
        self.right_side = right_side_table.rows
        self._size_b = right_side_table.measured["size"] or 0

    def with_product(self, state: DataFrame) -> ScratchTable:
        """Materialise ``state`` with the ``product`` of the matrix and the preconditioned residual.

        As long as both vectors are small enough to broadcast, the cells are scanned without a shuffle.
        """
        vector_b = broadcast_if_small(
            state.selectExpr("b", "residual / weight_b AS value"), self._size_b
        )
        vector_a = (
            lookup_join(self.cells, vector_b, "b")
            .groupBy("a")
            .agg(expr("sum(n * value / weight_a) AS value"))
        )
        joined_cells = lookup_join(
            self.cells, broadcast_if_small(vector_a, self._size_a), "a"
        )
        product = (
            joined_cells.selectExpr("b", "-n * value AS product")
            .unionByName(
                state.selectExpr("*", "residual AS product"), allowMissingColumns=True
            )
            .groupBy("b")
            .agg(
                *(
                    expr(f"sum({name}) AS {name}")
                    for name in (*state.columns, "product")
                    if name != "b"
                )
            )
        )
        return ScratchTable(
            product,
            "gradients",
            norm=expr("coalesce(sum(residual * residual / weight_b), 0)"),
            curvature=expr("sum(product * residual / weight_b)"),
        )


def _solve_conjugate_gradient(system: _ReducedSystem, tolerance: float) -> DataFrame:
    """Solve with preconditioned Chronopoulos-Gear CG, which computes both inner products in one write per iteration."""
    state = system.with_product(
        system.right_side.selectExpr(
            "*", "0D AS effect", "0D AS direction", "0D AS image"
        )
    )
    initial_norm = state.measured["norm"]
    previous_norm = None
    alpha = None
    for _ in range(MAX_ITERATIONS):
        norm = state.measured["norm"]
        curvature = state.measured["curvature"]
        if norm <= tolerance**2 * initial_norm:
            return state.rows.select("b", "observations", "effect")
        beta = norm / previous_norm if previous_norm else 0.0
        previous_norm, alpha = norm, norm / (
            curvature - beta * norm / alpha if previous_norm else curvature
        )
        updated_df = state.rows.selectExpr(
            "* EXCEPT (direction, image, product)",
            f"residual / weight_b + {beta!r}D * direction AS direction",
            f"product + {beta!r}D * image AS image",
        ).selectExpr(
            "* EXCEPT (effect, residual)",
            f"effect + {alpha!r}D * direction AS effect",
            f"residual - {alpha!r}D * image AS residual",
        )
        previous_state = state
        state = system.with_product(updated_df)
        previous_state.discard()
    raise ArithmeticError(
        f"the effects did not converge in {MAX_ITERATIONS} iterations"
    )


def _entry_size(member_col: str) -> Column:
    return octet_length(member_col) + _ENTRY_BYTES
