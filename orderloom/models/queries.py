"""Entry points for the models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.models import causal, effects, master_data, predictions
from orderloom.plans.orders import DEFAULT_AS_OF
from orderloom.plans.staging import open_staged
from orderloom.sources.raw import open_raw


def late_delivery_model(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Predict at checkout which orders will be late."""
    return predictions.late_delivery_model(open_staged(spark, data_dir), as_of)


def delivery_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict at checkout how many days a delivery will take."""
    return predictions.delivery_days_model(open_staged(spark, data_dir))


def low_review_model(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Predict from the delivery experience which orders will get a low review score."""
    return predictions.low_review_model(open_staged(spark, data_dir), as_of)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Predict from the first order which buyers will make a repeat purchase within 180 days."""
    return predictions.repeat_purchase_model(open_staged(spark, data_dir), as_of)


def freight_elasticity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the distance and weight elasticities of freight, and compare each order line with the fitted curve."""
    return effects.freight_elasticity_model(open_staged(spark, data_dir))


def seller_destination_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate additive effects of seller and destination on delivery time."""
    return effects.seller_destination_effects(open_staged(spark, data_dir))


def first_order_causal_effect(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the lifetime value lost to a late first delivery, controlling for region, category and cohort."""
    return causal.first_order_causal_effect(open_staged(spark, data_dir), as_of)


def buyer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the permanent buyer ids that are linked by account merges."""
    return master_data.buyer_identity_groups(open_raw(spark, data_dir)["customer_raw"])


def zip_robust_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a centre for each zip prefix that is robust to outlier coordinates."""
    return master_data.zip_robust_centres(open_raw(spark, data_dir)["geolocation_raw"])


def zip_fallback_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates for customer and seller zip prefixes."""
    return master_data.zip_fallback_places(open_staged(spark, data_dir))


def seller_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the seller addresses overwritten by the daily merge, each with its validity period."""
    return master_data.seller_address_history(open_raw(spark, data_dir)["seller_raw"])
