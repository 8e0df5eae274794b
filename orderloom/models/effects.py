"""Regression models that estimate each factor's effect while controlling for the others."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, covar_pop, exp, lit

from orderloom.marts.freight import build_shipments
from orderloom.operators.joins import lookup_join
from orderloom.operators.two_way_effects import fit_two_way_effects
from orderloom.plans.entities import ORDER_ITEMS, PRODUCTS
from orderloom.plans.lines import addresses
from orderloom.plans.orders import with_delivery_status
from orderloom.plans.staging import staged_columns
from orderloom.sources.scratch import ScratchTable
from orderloom.tables import Tables

SHRINKAGE = 5.0


def freight_elasticity_model(staged: Tables) -> DataFrame:
    """Compare each item's freight with the least-squares fit ln(freight) = a + b ln(distance) + c ln(weight).

    The fit needs only means and covariances, which are collected while writing the scratch table. If ``b`` and ``c``
    are underdetermined, the minimum-norm solution is used.
    """
    product_weights = staged_columns(staged, PRODUCTS, "product_weight_g")
    item_cols = ["order_id", "order_item_id", "freight_value"]
    order_items = (
        lookup_join(build_shipments(staged), product_weights, "product_id")
        .filter("freight_value > 0 AND distance_km > 0 AND product_weight_g > 0")
        .selectExpr(
            *item_cols,
            "ln(freight_value) AS cost",
            "ln(distance_km) AS km",
            "ln(product_weight_g) AS grams",
        )
    )
    feature_cols = ("km", "grams")
    means = {name: avg(name) for name in (*feature_cols, "cost")}
    covariances = {f"{x}_{y}": covar_pop(x, y) for x in feature_cols for y in means}
    table = ScratchTable(order_items, "freight", **means, **covariances)
    moments = {name: value or 0.0 for name, value in table.measured.items()}

    covariance_matrix = [
        [moments[f"{x}_{y}"] for y in feature_cols] for x in feature_cols
    ]
    target_covariances = [moments[f"{name}_cost"] for name in feature_cols]
    distance_elasticity, weight_elasticity = np.linalg.lstsq(
        covariance_matrix, target_covariances, rcond=1e-12
    )[0].tolist()
    centred_log_distance, centred_log_weight = (
        col(name) - moments[name] for name in feature_cols
    )
    fitted_log_freight = (
        moments["cost"]
        + distance_elasticity * centred_log_distance
        + weight_elasticity * centred_log_weight
    )
    return table.rows.select(
        *item_cols,
        exp(fitted_log_freight).alias("expected_freight"),
        exp(col("cost") - fitted_log_freight).alias("freight_ratio"),
        lit(distance_elasticity).alias("distance_elasticity"),
        lit(weight_elasticity).alias("weight_elasticity"),
    )


def seller_destination_effects(
    staged: Tables, shrinkage: float = SHRINKAGE
) -> DataFrame:
    """Estimate delivery days per seller and per destination zip prefix, each adjusted for the other's effect.

    Each order counts once per seller. ``shrinkage`` regularises estimates based on few orders towards the global mean.
    """
    orders = lookup_join(
        with_delivery_status(staged["order_stg"]),
        addresses(staged, "customer"),
        "customer_id",
    )
    order_seller_pairs = (
        staged_columns(staged, ORDER_ITEMS, "seller_id")
        .select("order_id", "seller_id")
        .distinct()
    )
    observations = (
        lookup_join(order_seller_pairs, orders, "order_id", "inner")
        .selectExpr("seller_id AS a", "customer_zip AS b", "delivery_days_actual AS y")
        .dropna()
    )
    return fit_two_way_effects(observations, shrinkage).selectExpr(
        "if(factor = 'a', 'SELLER', 'ZIP') AS kind",
        "member AS member_id",
        "observations AS observation_count",
        "level AS adjusted_days",
    )
