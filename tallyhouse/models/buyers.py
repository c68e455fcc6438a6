"""Repeat purchase and customer spend models.

Training examples are point-in-time snapshots of each customer's order history, labelled with their
activity in the following period. Every complete period before the cutoff is used.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    sequence,
    when,
)

from tallyhouse.functions.money import safe_divide, total, total_amount
from tallyhouse.measures.orders import distinct_orders, distinct_orders_with_totals
from tallyhouse.models.regression import fit
from tallyhouse.operators.skew import deal, task_count
from tallyhouse.sources.scratch import materialise

# Prior weight, in orders, for shrinking a customer's mean order value towards the global mean.
PRIOR_ORDERS = 5

_HISTORY_COLUMNS = (
    "idle_days",
    "tenure_days",
    "orders",
    "orders_last_period",
    "orders_last_year",
)
FEATURES = tuple(f"log_{name}" for name in _HISTORY_COLUMNS)


def predict_repeat_purchase(
    customers: DataFrame, orders: DataFrame, cutoff: date, end: date
) -> DataFrame:
    """Return each buyer's ``probability`` of ordering from the cutoff to ``end``, and the outcome."""
    unpriced_orders = distinct_orders(orders).withColumn("total_amount", lit(0))
    train_df, scoring_df = build_feature_snapshots(
        customers, unpriced_orders, cutoff, end
    )
    bought_again = col("next_orders") > 0
    probability = fit(train_df, FEATURES, bought_again, "binomial")
    return scoring_df.select(
        "customer_id",
        probability.alias("probability"),
        bought_again.alias("bought_again"),
    )


def forecast_spend(
    customers: DataFrame, orders: DataFrame, items: DataFrame, cutoff: date, end: date
) -> DataFrame:
    """Return each buyer's predicted and actual spend from the cutoff to ``end``.

    The prediction is the expected order count times the buyer's smoothed mean order value.
    """
    train_df, scoring_df = build_feature_snapshots(
        customers, distinct_orders_with_totals(orders, items), cutoff, end
    )
    expected_orders = fit(train_df, FEATURES, col("next_orders"), "poisson")
    global_mean = scoring_df.agg(safe_divide(F.sum("spent"), F.sum("orders"))).scalar()
    smoothed_order_value = safe_divide(
        col("spent") + global_mean * PRIOR_ORDERS, col("orders") + PRIOR_ORDERS
    )
    return scoring_df.select(
        "customer_id",
        greatest(expected_orders * smoothed_order_value, lit(0.0)).alias(
            "predicted_spend"
        ),
        col("next_spent").alias("actual_spend"),
    )


def build_feature_snapshots(
    customers: DataFrame, orders: DataFrame, cutoff: date, end: date
) -> tuple[DataFrame, DataFrame]:
    """Return buyer features and labels for training (before the cutoff) and scoring (at it)."""
    period_days = (end - cutoff).days
    if period_days < 1:
        raise ValueError("the period to predict must end after the cutoff")
    # An order contributes to the snapshot whose label period contains it, and all later snapshots.
    periods_back = floor(datediff(lit(end), "order_date") / period_days).cast("int")
    age = datediff("seen_on", "order_date")

    def value_in_window(column: str, min_age: int, max_age: int) -> Column:
        return when(age.between(min_age, max_age), col(column))

    daily_totals = (
        orders.filter(col("order_date") <= end)
        .groupBy("customer_id", "order_date")
        .agg(count("*").alias("n"), F.sum("total_amount").alias("amount"))
    )
    snapshots = (
        deal(daily_totals, task_count(orders), "customer_id")
        .withColumn("back", explode(sequence(lit(0), periods_back)))
        .withColumn("seen_on", date_sub(lit(cutoff), col("back") * period_days))
        .groupBy("customer_id", "seen_on")
        .agg(
            F.min(when(age >= 0, age)).alias("idle_days"),
            F.max(age).alias("tenure_days"),
            total(when(age >= 0, col("n"))).alias("orders"),
            total_amount(when(age >= 0, col("amount"))).alias("spent"),
            total(value_in_window("n", 0, period_days - 1)).alias("orders_last_period"),
            total(value_in_window("n", 0, 364)).alias("orders_last_year"),
            total(value_in_window("n", -period_days, -1)).alias("next_orders"),
            total_amount(value_in_window("amount", -period_days, -1)).alias(
                "next_spent"
            ),
        )
        .filter("orders > 0")
        .join(customers, "customer_id", "left_semi")
        .withColumns(
            {feature: log1p(name) for feature, name in zip(FEATURES, _HISTORY_COLUMNS)}
        )
    )
    staged = materialise(snapshots, "buyer-snapshots")
    is_training = col("seen_on") < cutoff
    return staged.filter(is_training), staged.filter(~is_training)
