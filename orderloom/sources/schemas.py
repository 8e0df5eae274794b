"""The schema contract: the files required in each drop, their columns and their target raw tables."""

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType


@dataclass(frozen=True)
class RawTable:
    """A raw table definition. All source columns are stored as strings so that malformed values cannot fail a load."""

    name: str
    file_name: str
    header: str

    @property
    def columns(self) -> list[str]:
        return self.header.split(",")

    @property
    def schema(self) -> StructType:
        """The source columns followed by the two lineage columns."""
        lineage_fields = [
            StructField("loaded_at", TimestampNTZType()),
            StructField("source_file", StringType()),
        ]
        return StructType(
            [StructField(name, StringType()) for name in self.columns] + lineage_fields
        )


# Lookup table for English product category names. This is the only raw table that is not staged.
TRANSLATIONS = "category_translation_raw"

# Column names match the source system, including the misspelling "lenght".
RAW_TABLES = {
    table.name: table
    for table in (
        RawTable(
            "order_raw",
            "orders.csv",
            "order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,"
            "order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date",
        ),
        RawTable(
            "order_item_raw",
            "order_items.csv",
            "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value",
        ),
        RawTable(
            "order_payment_raw",
            "order_payments.csv",
            "order_id,payment_sequential,payment_type,payment_installments,payment_value",
        ),
        RawTable(
            "order_review_raw",
            "order_reviews.csv",
            "review_id,order_id,review_score,review_comment_title,review_comment_message,"
            "review_creation_date,review_answer_timestamp",
        ),
        RawTable(
            "customer_raw",
            "customers.csv",
            "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state",
        ),
        RawTable(
            "seller_raw",
            "sellers.csv",
            "seller_id,seller_zip_code_prefix,seller_city,seller_state",
        ),
        RawTable(
            "product_raw",
            "products.csv",
            "product_id,product_category_name,product_name_lenght,product_description_lenght,product_photos_qty,"
            "product_weight_g,product_length_cm,product_height_cm,product_width_cm",
        ),
        RawTable(
            "geolocation_raw",
            "geolocation.csv",
            "geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,geolocation_city,geolocation_state",
        ),
        RawTable(
            TRANSLATIONS,
            "category_translation.csv",
            "product_category_name,product_category_name_english",
        ),
    )
}
