"""Fact and dimension tables for the warehouse's star schema.

Numeric nulls are published as 0, so an order without a customer has ``customer_id`` 0. Null
strings and dates are preserved.
"""

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.money import profit
from tallyhouse.measures.customers import with_lifetime
from tallyhouse.measures.orders import enrich_order_lines
from tallyhouse.measures.products import with_profit
from tallyhouse.measures.segments import with_segments
from tallyhouse.operators.skew import lookup_join, task_count
from tallyhouse.sources.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_ORDERS, SCHEMAS


def fact_orders(orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Build one fact per row of ``orders``, which must include totals, appending ``extra_cols``."""
    return orders.select(*SCHEMAS[FACT_ORDERS].names, *extra_cols).fillna(
        0, ["customer_id"]
    )


def dim_customers(customers: DataFrame, orders: DataFrame, as_of: date) -> DataFrame:
    """Build the customer dimension (order count, spend, recency, segment) from orders with totals."""
    columns = SCHEMAS[DIM_CUSTOMERS].names
    lifetime = with_lifetime(customers, orders, as_of)
    projected = lifetime.select([name for name in lifetime.columns if name in columns])
    return with_segments(projected).select(columns)


def dim_products(products: DataFrame, items: DataFrame) -> DataFrame:
    """Build the product dimension with all-time revenue, units, profit and margin."""
    return with_profit(products, items).select(SCHEMAS[DIM_PRODUCTS].names).fillna(0)


def fact_order_lines(
    items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build deduplicated order line facts with dimension attributes. This table preserves nulls."""
    # Join segments to orders rather than lines to avoid an extra shuffle of the largest table.
    segments = customers.select("customer_id", "customer_segment")
    segmented_orders = lookup_join(
        orders, segments, "customer_id", "left", tasks=task_count(orders)
    )
    costs = products.select("product_id", "category", "cost")
    return enrich_order_lines(
        items, segmented_orders, costs, "left", keys_from=orders
    ).select(
        "order_item_id",
        "order_id",
        "product_id",
        "customer_id",
        "order_date",
        "status",
        "customer_segment",
        "category",
        "quantity",
        "total_amount",
        profit("total_amount", "quantity", "cost").alias("profit"),
    )
