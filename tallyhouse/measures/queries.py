"""Named queries that compute the core measures from a directory of source tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import AS_OF, KNOWN_AT
from tallyhouse.measures import arrivals, customers, orders
from tallyhouse.sources.shop import open_shop


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount, quantity and line count for each order with lines."""
    return orders.compute_order_totals(open_shop(spark, data_dir).items)


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order row with its amount, quantity and line count (null if it has no lines)."""
    shop = open_shop(spark, data_dir)
    return orders.enrich_orders(shop.orders, shop.items)


def orders_as_known_at(
    spark: SparkSession, data_dir: str, known_at: datetime = KNOWN_AT
) -> DataFrame:
    """Return point-in-time order facts as of ``known_at``, to reproduce a historical report."""
    return arrivals.get_facts_as_of(open_shop(spark, data_dir), known_at)


def price_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice each line at the current list price and compare with the charged amount."""
    shop = open_shop(spark, data_dir)
    return orders.price_lines(shop.items, shop.products)


def set_delivery_dates(
    spark: SparkSession, data_dir: str, days: int = orders.STANDARD_DELIVERY_DAYS
) -> DataFrame:
    """Return all orders, applying the standard delivery date to completed ones."""
    dated_orders = orders.with_delivery_dates(open_shop(spark, data_dir).orders, days)
    return dated_orders.select("order_id", "order_date", "status", "delivery_date")


def shipping_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-line address and a phone number of at most 15 characters for each order."""
    shop = open_shop(spark, data_dir)
    return orders.shipping_labels(shop.orders, shop.customers)


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, spend and first and last order per customer ID, registered or not."""
    return customers.customer_metrics(orders_enriched(spark, data_dir))


def customer_lifetime(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return order count, spend, first and last order, recency and age for every customer."""
    customer_ids = open_shop(spark, data_dir).customers.select("customer_id")
    return customers.with_lifetime(
        customer_ids, orders_enriched(spark, data_dir), as_of
    )
