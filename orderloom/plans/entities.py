"""Definitions of the eight staging tables: source column mappings, parsers and deduplication order."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import trim
from pyspark.sql.types import StructType

from orderloom.functions.parsing import (
    MONEY_TYPE,
    as_double,
    as_int,
    as_money,
    as_timestamp,
)
from orderloom.functions.text import clean_id, clean_label, clean_name

# Every written row records the batch that inserted it, the batch that last matched it, and when the latter ran.
AUDIT_COLUMNS = {
    "inserted_date": "date",
    "processed_date": "date",
    "processed_at": "timestamp_ntz",
}


@dataclass(frozen=True)
class FieldType:
    """A column's data type, its parser for raw values and, for strings, its declared width in code points."""

    data_type: str
    read: Callable[[Column], Column] | None = None
    width: int | None = None


ID = FieldType("string", clean_id, 32)
ZIP_PREFIX = FieldType("string", trim, 15)
CITY = FieldType("string", clean_label, 100)
STATE = FieldType("string", clean_label, 10)
CODE = FieldType("string", clean_label, 20)
NAME = FieldType("string", clean_name, 100)
INTEGER = FieldType("int", as_int)
MONEY = FieldType(MONEY_TYPE, as_money)
DEGREES = FieldType("double", as_double)
TIME = FieldType("timestamp_ntz", as_timestamp)
# Types of columns derived during staging rather than read from the entity's raw table.
TRANSLATED_NAME = FieldType("string", width=NAME.width)
FLAG = FieldType("boolean")


@dataclass(frozen=True)
class Field:
    """A staging column, read from the raw column of the same name unless ``renamed_from`` is set."""

    name: str
    kind: FieldType
    renamed_from: str | None = None

    @property
    def source(self) -> str:
        return self.renamed_from or self.name


@dataclass(frozen=True)
class Entity:
    """A staging table and its raw source table.

    Deduplication keeps the latest record per key, ordered by the ``newest_by`` timestamps (descending, nulls first).
    When a merge matches a key, it overwrites the ``updates`` columns, which default to all attributes.
    """

    table: str
    raw_table: str
    key: tuple[Field, ...]
    attributes: tuple[Field, ...]
    newest_by: tuple[str, ...] = ("loaded_at",)
    updates: tuple[str, ...] | None = None

    @property
    def fields(self) -> tuple[Field, ...]:
        return self.key + self.attributes

    @property
    def raw_fields(self) -> list[Field]:
        return [field for field in self.fields if field.kind.read]

    @property
    def text_fields(self) -> list[Field]:
        return [field for field in self.fields if field.kind.width]

    @property
    def key_names(self) -> list[str]:
        return [field.name for field in self.key]

    @property
    def attribute_names(self) -> list[str]:
        return [field.name for field in self.attributes]

    @property
    def updated_names(self) -> list[str]:
        return list(self.updates or self.attribute_names)

    def schema(self) -> StructType:
        """Return the staging table's schema, including the audit columns."""
        dtypes = {
            field.name: field.kind.data_type for field in self.fields
        } | AUDIT_COLUMNS
        return StructType.fromDDL(
            ", ".join(f"{name} {data_type}" for name, data_type in dtypes.items())
        )


def _address_fields(prefix: str) -> tuple[Field, ...]:
    field_types = {"zip_code_prefix": ZIP_PREFIX, "city": CITY, "state": STATE}
    return tuple(
        Field(name, field_type, f"{prefix}_{name}")
        for name, field_type in field_types.items()
    )


GEOLOCATION = Entity(
    "geolocation_stg",
    "geolocation_raw",
    key=(Field("zip_code_prefix", ZIP_PREFIX, "geolocation_zip_code_prefix"),),
    attributes=(
        Field("latitude", DEGREES, "geolocation_lat"),
        Field("longitude", DEGREES, "geolocation_lng"),
        Field("city", NAME, "geolocation_city"),
        Field("state", STATE, "geolocation_state"),
    ),
)
ORDERS = Entity(
    "order_stg",
    "order_raw",
    key=(Field("order_id", ID),),
    attributes=(
        Field("customer_id", ID),
        Field("order_status", CODE),
        Field("order_purchase_timestamp", TIME),
        Field("order_approved_at", TIME),
        Field("order_delivered_carrier_date", TIME),
        Field("order_delivered_customer_date", TIME),
        Field("order_estimated_delivery_date", TIME),
        Field("is_chronologically_valid", FLAG),
    ),
    newest_by=("order_purchase_timestamp", "loaded_at"),
    updates=("order_status", "order_delivered_customer_date"),
)
ORDER_ITEMS = Entity(
    "order_item_stg",
    "order_item_raw",
    key=(Field("order_id", ID), Field("order_item_id", INTEGER)),
    attributes=(
        Field("product_id", ID),
        Field("seller_id", ID),
        Field("price", MONEY),
        Field("freight_value", MONEY),
    ),
)
CUSTOMERS = Entity(
    "customer_stg",
    "customer_raw",
    key=(Field("customer_id", ID),),
    attributes=(Field("customer_unique_id", ID), *_address_fields("customer")),
)
SELLERS = Entity(
    "seller_stg",
    "seller_raw",
    key=(Field("seller_id", ID),),
    attributes=_address_fields("seller"),
)
PRODUCTS = Entity(
    "product_stg",
    "product_raw",
    key=(Field("product_id", ID),),
    attributes=(
        Field("category_name_english", TRANSLATED_NAME),
        Field("product_weight_g", INTEGER),
        Field("product_length_cm", INTEGER),
        Field("product_height_cm", INTEGER),
        Field("product_width_cm", INTEGER),
    ),
)
PAYMENTS = Entity(
    "payment_stg",
    "order_payment_raw",
    key=(Field("order_id", ID), Field("payment_sequential", INTEGER)),
    attributes=(
        Field("payment_type", CODE),
        Field("payment_installments", INTEGER),
        Field("payment_value", MONEY),
    ),
)
REVIEWS = Entity(
    "review_stg",
    "order_review_raw",
    key=(Field("review_id", ID), Field("order_id", ID)),
    attributes=(
        Field("review_score", INTEGER),
        Field("review_creation_date", TIME),
        Field("review_answer_timestamp", TIME),
    ),
    newest_by=("loaded_at", "review_answer_timestamp", "review_creation_date"),
)

ENTITIES = (
    GEOLOCATION,
    ORDERS,
    ORDER_ITEMS,
    CUSTOMERS,
    SELLERS,
    PRODUCTS,
    PAYMENTS,
    REVIEWS,
)

# The column joined to products from the category translation table.
ENGLISH_CATEGORY = Field("category_name_english", NAME, "product_category_name_english")
