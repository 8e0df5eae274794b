"""Order-level and buyer-level prediction models, each using a time-based train/test split."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from orderloom.functions.times import timestamp_literal
from orderloom.marts.buyers import get_first_orders
from orderloom.models.features import (
    DELIVERY_FEATURES,
    REVIEW_FEATURES,
    CHECKOUT_FEATURES,
    BASKET_FEATURES,
    build_order_profiles,
    with_distance,
)
from orderloom.models.learning import (
    TEST,
    TRAIN,
    Features,
    predict_probability,
    predict_value,
)
from orderloom.plans.orders import DEFAULT_AS_OF, LOW_SCORE
from orderloom.tables import Tables

ORDER_TEST_START = datetime(2018, 6, 1)
BUYER_TEST_START = datetime(2018, 1, 1)
# Later buyers have not yet been observed for the full repeat purchase window.
BUYER_OBSERVATION_END = datetime(2018, 4, 1)
REPEAT_PURCHASE_DAYS = 180


def late_delivery_model(
    staged: Tables,
    as_of: datetime = DEFAULT_AS_OF,
    test_start: datetime = ORDER_TEST_START,
) -> DataFrame:
    """Predict the probability of late delivery from checkout features, for each order with a known outcome."""
    orders = build_order_profiles(staged, as_of).filter(
        "purchased_at IS NOT NULL AND is_late IS NOT NULL"
    )
    orders = _assign_train_test_split(with_distance(orders, staged), test_start)
    return predict_probability(
        orders, "order_id", "is_late", CHECKOUT_FEATURES, "late_probability"
    )


def delivery_days_model(
    staged: Tables, test_start: datetime = ORDER_TEST_START
) -> DataFrame:
    """Predict delivery time in days from checkout features, for each delivered order."""
    orders = build_order_profiles(staged).filter("delivery_days_actual IS NOT NULL")
    orders = _assign_train_test_split(with_distance(orders, staged), test_start)
    return predict_value(
        orders, "order_id", "delivery_days_actual", CHECKOUT_FEATURES, "predicted_days"
    )


def low_review_model(
    staged: Tables,
    as_of: datetime = DEFAULT_AS_OF,
    test_start: datetime = ORDER_TEST_START,
) -> DataFrame:
    """Predict the probability of a low score from basket, seller and delivery features, for each reviewed order."""
    orders = build_order_profiles(staged, as_of).filter(
        "purchased_at IS NOT NULL AND mean_score IS NOT NULL"
    )
    orders = orders.withColumn("is_low", (col("mean_score") <= LOW_SCORE).cast("int"))
    features = BASKET_FEATURES + DELIVERY_FEATURES + Features(categories=("seller_id",))
    return predict_probability(
        _assign_train_test_split(orders, test_start),
        "order_id",
        "is_low",
        features,
        "low_probability",
    )


def repeat_purchase_model(
    staged: Tables,
    as_of: datetime = DEFAULT_AS_OF,
    test_start: datetime = BUYER_TEST_START,
    observation_end: datetime = BUYER_OBSERVATION_END,
) -> DataFrame:
    """Predict each buyer's probability of reordering within :data:`REPEAT_PURCHASE_DAYS` from the first order only."""
    orders = build_order_profiles(staged, as_of).filter(
        "purchased_at IS NOT NULL AND buyer_id IS NOT NULL"
    )
    feature_cols = [
        "item_count",
        "order_value",
        "category",
        "order_status",
        "is_late",
        "delivery_days_actual",
        "delay_days",
    ]
    buyers = (
        get_first_orders(orders, *feature_cols, "mean_score")
        .filter(_purchased_before(observation_end))
        .withColumn(
            "came_back",
            when(col("days_to_second") <= REPEAT_PURCHASE_DAYS, 1).otherwise(0),
        )
    )
    features = BASKET_FEATURES + DELIVERY_FEATURES + REVIEW_FEATURES
    return predict_probability(
        _assign_train_test_split(buyers, test_start),
        "buyer_id",
        "came_back",
        features,
        "return_probability",
    )


def _assign_train_test_split(df: DataFrame, test_start: datetime) -> DataFrame:
    return df.withColumn(
        "data_split", when(_purchased_before(test_start), TRAIN).otherwise(TEST)
    )


def _purchased_before(cutoff: datetime) -> Column:
    return col("purchased_at") < timestamp_literal(cutoff)
