"""Views of the staging tables at order line grain, shared by the star schema, the marts and the models."""

from pyspark.sql import DataFrame

from orderloom.operators.joins import lookup_join
from orderloom.plans.entities import CUSTOMERS, ORDER_ITEMS, SELLERS
from orderloom.plans.staging import staged_columns
from orderloom.tables import Tables

# Entities a line references besides its order. After a lookup, ``has_<party>`` is true for a match and null otherwise.
PARTIES = ("customer", "seller", "product")


def order_lines(
    staged: Tables,
    orders: DataFrame,
    with_states: bool = False,
    with_catalog: bool = False,
) -> DataFrame:
    """Return the lines of ``orders``, joined with the order columns and the customer and seller :func:`addresses`.

    Sellers and, optionally, the product :func:`catalog` are joined first, while the rows are still narrow.
    """
    items = staged_columns(staged, ORDER_ITEMS, *ORDER_ITEMS.attribute_names)
    if with_catalog:
        items = lookup_join(items, catalog(staged), "product_id")
    items = lookup_join(items, addresses(staged, "seller", with_states), "seller_id")
    return lookup_join(
        items,
        lookup_join(orders, addresses(staged, "customer", with_states), "customer_id"),
        "order_id",
        "inner",
    )


def addresses(staged: Tables, party: str, with_state: bool = False) -> DataFrame:
    """Return a lookup table from customer or seller ID to zip prefix and, optionally, state."""
    aliases = {"zip_code_prefix": f"{party}_zip"} | (
        {"state": f"{party}_state"} if with_state else {}
    )
    df = staged_columns(
        staged, {"customer": CUSTOMERS, "seller": SELLERS}[party], *aliases
    )
    return df.selectExpr(
        f"{party}_id",
        f"true AS has_{party}",
        *(f"{old} AS {new}" for old, new in aliases.items()),
    )


def catalog(staged: Tables) -> DataFrame:
    """Return a lookup table of product IDs."""
    return staged["product_stg"].selectExpr("product_id", "true AS has_product")


def with_centroids(lines: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the zip prefix centroids as ``customer_place`` and ``seller_place``, or null where there is no match."""
    for party in ("customer", "seller"):
        lookup_df = centroids.selectExpr(
            f"zip_code_prefix AS {party}_zip", f"(latitude, longitude) AS {party}_place"
        )
        lines = lookup_join(lines, lookup_df, f"{party}_zip")
    return lines
