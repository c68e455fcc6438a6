"""Order cancellation and refund risk model."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, isnotnull, lit, log1p, lower, trim

from tallyhouse.labels import CANCELLED, PAYMENT_METHODS, REFUNDED, TIERS
from tallyhouse.measures.orders import distinct_lines_by_order, distinct_orders
from tallyhouse.models.regression import fit
from tallyhouse.operators.skew import find_hot_keys, lookup_join
from tallyhouse.sources.scratch import materialise


def predict_loss_risk(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Return the cancellation or refund ``risk`` and the outcome for each order after the cutoff.

    Uses only features available when the order is placed: payment method, gift flag, customer
    segment, and the basket's value, discount and product ratings.
    """
    segments = customers.select("customer_id", "customer_segment")
    segmented_orders = lookup_join(
        orders.dropna(subset=["order_date", "status"]), segments, "customer_id", "left"
    )
    features = {
        **_one_hot_encode("payment_method", PAYMENT_METHODS),
        **_one_hot_encode("customer_segment", TIERS),
        "gift": col("is_gift"),
        "log_value": log1p(greatest("value", lit(0))),
        "discount": col("discount"),
        "rated": isnotnull("stars"),
        "stars_above_three": col("stars") - 3,
    }
    examples = materialise(
        distinct_orders(segmented_orders)
        .join(_basket_features(items, products), "order_id", "left")
        .select(
            "order_id",
            (col("order_date") <= cutoff).alias("is_past"),
            col("status").isin(CANCELLED, REFUNDED).alias("is_lost"),
            *(value.cast("double").alias(name) for name, value in features.items()),
        )
        .fillna(0),
        "order-examples",
    )
    risk = fit(examples.filter("is_past"), list(features), col("is_lost"), "binomial")
    return examples.filter("NOT is_past").select(
        "order_id", risk.alias("risk"), "is_lost"
    )


def _basket_features(items: DataFrame, products: DataFrame) -> DataFrame:
    # Cast ratings to decimal so that their mean doesn't depend on row order.
    ratings = products.filter("rating BETWEEN 1 AND 5").selectExpr(
        "product_id", "CAST(rating AS DECIMAL(3, 2)) AS rating"
    )
    rated_lines = lookup_join(items, ratings, "product_id", "left")
    return (
        distinct_lines_by_order(rated_lines, find_hot_keys(items, "order_id"))
        .groupBy("order_id")
        .agg(
            F.sum("total_amount").alias("value"),
            avg("discount_percent").alias("discount"),
            avg("rating").alias("stars"),
        )
    )


def _one_hot_encode(column: str, labels: Sequence[str]) -> dict[str, Column]:
    """Return one indicator column per label, ignoring case and surrounding spaces."""
    normalised = lower(trim(column))
    return {
        f"{column}_{index}": normalised == label.lower()
        for index, label in enumerate(labels)
    }
