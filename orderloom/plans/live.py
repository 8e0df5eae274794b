"""The star schema as SQL views over the published staging tables, so committed batches are visible immediately.

A view created from a DataFrame is pinned to the files it was built from, so these views are stored as SQL text instead.
They mirror :mod:`orderloom.plans.star`, and tests check that the two stay in sync. The joins run at query time.
"""

from datetime import date

from pyspark.sql import SparkSession

from orderloom.functions.geo import EARTH_RADIUS_KM
from orderloom.functions.keys import UNKNOWN, UNKNOWN_DATE_KEY
from orderloom.plans.entities import ENTITIES
from orderloom.plans.orders import (
    DELIVERED,
    FAILED_STATUSES,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)
from orderloom.plans.publish import publish_staging
from orderloom.plans.staging import UNASSIGNED
from orderloom.plans.star import CALENDAR_DAYS, CALENDAR_START, DATE_KEYS
from orderloom.sources.names import create_view, qualified_name
from orderloom.sources.zone import Zone

AS_OF_DATE_VIEW = "reading_day"


def _surrogate_key_sql(column: str) -> str:
    return f"md5(coalesce({column}, '{UNKNOWN}'))"


def _date_key_sql(column: str) -> str:
    return f"coalesce(year({column}) * 10000 + month({column}) * 100 + day({column}), {UNKNOWN_DATE_KEY})"


def _join_condition_sql(join_key: str, left: str, right: str) -> str:
    """Return the condition used by :func:`orderloom.operators.joins.lookup_join`, so Spark can split skewed keys."""
    return f"{left}.{join_key} = {right}.{join_key} AND hash({left}.{join_key}) = hash({right}.{join_key})"


def _geolocation_join_sql(party: str) -> str:
    return f"{{{party}_stg}} party LEFT JOIN {{geolocation_stg}} place ON {_join_condition_sql('zip_code_prefix', 'party', 'place')}"


def _party_location_sql(party: str) -> str:
    columns = f"{party}_id, latitude, longitude"
    return f"SELECT /*+ MERGE(place) */ {columns} FROM {_geolocation_join_sql(party)} AND place.zip_code_prefix <> '{UNKNOWN}'"


# Names in braces are placeholders for other published relations. All joins use sort-merge hints: size estimates based
# on a few compressed columns make even large tables look small, and Spark would broadcast them on every query.
STAR_VIEWS = {
    "dim_geography": f"""
        SELECT md5(zip_code_prefix) AS geography_key, * FROM (
            SELECT zip_code_prefix, latitude, longitude, city, state
            FROM {{geolocation_stg}} WHERE zip_code_prefix <> '{UNKNOWN}'
            UNION ALL SELECT '{UNKNOWN}', 0D, 0D, '{UNKNOWN}', '{UNKNOWN}')""",
    "dim_customer": f"""
        SELECT /*+ MERGE(place) */ md5(customer_id) AS customer_key, customer_id, customer_unique_id,
               {_surrogate_key_sql("place.zip_code_prefix")} AS geography_key
        FROM {_geolocation_join_sql("customer")}""",
    "dim_seller": f"""
        SELECT /*+ MERGE(place) */ md5(seller_id) AS seller_key, seller_id,
               {_surrogate_key_sql("place.zip_code_prefix")} AS geography_key
        FROM {_geolocation_join_sql("seller")}""",
    "dim_product": f"""
        SELECT md5(product_id) AS product_key, *,
               try_multiply(bigint(product_length_cm) * product_height_cm, product_width_cm) AS product_volume_cm3
        FROM (
            SELECT product_id, category_name_english,
                   product_weight_g, product_length_cm, product_height_cm, product_width_cm
            FROM {{product_stg}}
            UNION ALL SELECT '{UNKNOWN}', '{UNASSIGNED}', 0, 0, 0, 0)""",
    "dim_date": f"""
        SELECT {_date_key_sql("full_date")} AS date_key, full_date,
               year(full_date) AS year, quarter(full_date) AS quarter, month(full_date) AS month,
               monthname(full_date) AS month_name,
               dayofweek(full_date) - 1 AS day_of_week, weekday(full_date) >= 5 AS is_weekend
        FROM (SELECT DATE '{CALENDAR_START}' + int(id) AS full_date FROM range(0, {CALENDAR_DAYS}, 1, 1))""",
    "fact_order_items": f"""
        SELECT md5(order_id || order_item_id) AS order_item_key, order_id, order_item_id,
               {", ".join(f"{_surrogate_key_sql(f'{party}_id')} AS {party}_key" for party in ("customer", "seller", "product"))},
               {", ".join(f"{_date_key_sql(column)} AS {key}" for key, column in DATE_KEYS.items())},
               price, freight_value,
               datediff({DELIVERED}, {PURCHASED_AT}) AS delivery_days_actual,
               datediff({ESTIMATED_DELIVERY_AT}, {PURCHASED_AT}) AS delivery_days_estimated,
               CASE WHEN order_status IN {FAILED_STATUSES} THEN 1
                    WHEN coalesce({DELIVERED}, (SELECT as_of FROM {{{AS_OF_DATE_VIEW}}})) > {ESTIMATED_DELIVERY_AT} THEN 1
                    WHEN {DELIVERED} IS NOT NULL THEN 0 END AS is_late,
               if(travels, 2 * {EARTH_RADIUS_KM}D * atan2(sqrt(haversine), sqrt(abs(1 - haversine))), 0)
                   AS avg_distance_km
        FROM (
            SELECT /*+ MERGE(product, seller, head, customer) */
                   head.* EXCEPT (customer_id), order_item_id, price, freight_value,
                   customer.customer_id, seller.seller_id, product.product_id,
                   customer.customer_id IS NOT NULL AND seller.seller_id IS NOT NULL AS travels,
                   radians(coalesce(seller.latitude, 0)) AS north_from,
                   radians(coalesce(customer.latitude, 0)) AS north_to,
                   radians(coalesce(customer.longitude, 0) - coalesce(seller.longitude, 0)) AS eastward,
                   pow(sin((north_to - north_from) / 2), 2)
                       + cos(north_from) * cos(north_to) * pow(sin(eastward / 2), 2) AS haversine
            FROM {{order_item_stg}} item
            LEFT JOIN {{product_stg}} product ON {_join_condition_sql("product_id", "item", "product")}
            LEFT JOIN ({_party_location_sql("seller")}) seller ON {_join_condition_sql("seller_id", "item", "seller")}
            JOIN {{order_stg}} head ON item.order_id = head.order_id AND is_chronologically_valid
            LEFT JOIN ({_party_location_sql("customer")}) customer ON {_join_condition_sql("customer_id", "head", "customer")})""",
    "fact_payments": """
        SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM {payment_stg}""",
    "fact_reviews": f"""
        SELECT review_id, order_id, review_score, {_date_key_sql("review_creation_date")} AS review_date_key
        FROM {{review_stg}}""",
}


def publish_live_star(staging: Zone, database: str | None = None) -> list[str]:
    """Publish all eight views in this session or in ``database`` and return their names. They never need refreshing.

    Lateness is evaluated as of the query date; see :func:`set_as_of_date`.
    """
    publish_staging(staging, database)
    set_as_of_date(staging.spark, None, database)
    names = {
        name: qualified_name(database, name)
        for name in (AS_OF_DATE_VIEW, *(entity.table for entity in ENTITIES))
    }
    return [
        create_view(staging.spark, database, name, query.format_map(names))
        for name, query in STAR_VIEWS.items()
    ]


def set_as_of_date(
    spark: SparkSession, as_of_date: date | None, database: str | None = None
) -> None:
    """Make the live views evaluate lateness at the start of ``as_of_date``, or of each query's UTC date if None."""
    date_sql = (
        f"DATE '{as_of_date}'"
        if as_of_date
        else "date(convert_timezone('UTC', localtimestamp()))"
    )
    create_view(
        spark,
        database,
        AS_OF_DATE_VIEW,
        f"SELECT CAST({date_sql} AS timestamp_ntz) AS as_of",
    )
