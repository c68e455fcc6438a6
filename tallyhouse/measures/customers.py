"""Customer purchase metrics. Orders of every status are counted, including cancelled orders."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyhouse.functions.dates import days_since
from tallyhouse.functions.money import total_amount
from tallyhouse.operators.skew import aggregate_groups, find_hot_keys, task_count
from tallyhouse.sources.schemas import AMOUNT, DATE, LONG, schema_of

METRICS_SCHEMA = schema_of(
    customer_id=LONG,
    total_orders=LONG,
    total_spent=AMOUNT,
    first_order=DATE,
    last_order=DATE,
)

# Default recency for a customer with no dated order. It is ranked like any other number of days.
NEVER_ORDERED_DAYS = 999


def customer_metrics(orders: DataFrame) -> DataFrame:
    """Aggregate orders with totals into per-customer count, spend and first and last order date."""
    return (
        orders.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_orders"),
            total_amount("total_amount").alias("total_spent"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )


def with_metrics(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``customer_metrics`` to every customer; count and spend are 0 if there are no orders."""
    joined = customers.join(customer_metrics(orders), "customer_id", "left")
    return joined.fillna(0, ["total_orders", "total_spent"])


def recency(
    last_order: Column | str, as_of: date, default_days: int = NEVER_ORDERED_DAYS
) -> Column:
    """Return the days from the last order to ``as_of``, or ``default_days`` if there is none."""
    return coalesce(days_since(last_order, as_of), lit(default_days))


def with_lifetime(
    customers: DataFrame,
    orders: DataFrame,
    as_of: date,
    default_days: int = NEVER_ORDERED_DAYS,
) -> DataFrame:
    """Extend ``with_metrics`` with recency and customer age (since the first order, not signup)."""
    return with_metrics(customers, orders).withColumns(
        {
            "days_since_last_order": recency("last_order", as_of, default_days),
            "customer_age_days": coalesce(days_since("first_order", as_of), lit(0)),
        }
    )


def with_recency(customers: DataFrame, orders: DataFrame, as_of: date) -> DataFrame:
    """Add ``days_since_last_order`` to every customer without reading order lines."""
    order_dates = orders.select("customer_id", col("order_date").alias("last_order"))
    hot_keys = find_hot_keys(order_dates, "customer_id")
    last_orders = aggregate_groups(
        order_dates,
        ["customer_id"],
        {"last_order": F.max},
        task_count(orders),
        hot_keys,
    )
    joined = customers.join(last_orders, "customer_id", "left")
    return joined.withColumn("days_since_last_order", recency("last_order", as_of))
