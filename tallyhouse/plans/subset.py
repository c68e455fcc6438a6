"""A sampled subset of the shop tables that preserves foreign key relationships."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions.draws import DeterministicRandom
from tallyhouse.operators.ranking import rank_within
from tallyhouse.operators.skew import deduplicate_with_counts, lookup_join
from tallyhouse.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.stores import Store


def sample_customers(customers: DataFrame, one_in: int, seed: int) -> DataFrame:
    """Sample exactly one in ``one_in`` customers per tier, rounded up, ranked by a seeded hash."""
    sort_key = (
        DeterministicRandom(seed, "subset", "customer_id")
        .bits("ticket")
        .alias("ticket")
    )
    hashed = customers.select("customer_id", "customer_segment", sort_key)
    ranked = rank_within(hashed, ["customer_segment"], ["ticket", "customer_id"])
    sampled = ranked.filter((col("position") - 1) * one_in < col("group_size"))
    return customers.join(sampled, "customer_id", "left_semi")


def write_subset(
    shop: Shop, destination: Store, one_in: int, seed: int
) -> dict[str, DataFrame]:
    """Write the sampled customers and their related orders, order lines and products."""

    def publish_related(
        name: str, table: DataFrame, sampled: DataFrame, join_key: str
    ) -> DataFrame:
        related = lookup_join(
            table, sampled.select(join_key).distinct(), join_key, "left_semi"
        )
        return destination.publish(name, related.select(table.columns))

    destination.require_apart_from(shop.store)
    customers = destination.publish(
        CUSTOMERS, sample_customers(shop.customers, one_in, seed)
    )
    orders = publish_related(ORDERS, shop.orders, customers, "customer_id")
    items = publish_related(ORDER_ITEMS, shop.items, orders, "order_id")
    products = publish_related(PRODUCTS, shop.products, items, "product_id")
    return {
        CUSTOMERS: customers,
        PRODUCTS: products,
        ORDERS: orders,
        ORDER_ITEMS: items,
    }


def rows_per_customer(tables: dict[str, DataFrame]) -> DataFrame:
    """Return each customer's tier and row counts for orders and order lines."""
    line_counts = tables[ORDER_ITEMS].groupBy("order_id").agg(count("*").alias("lines"))
    row_counts = (
        deduplicate_with_counts(
            tables[ORDERS].select("order_id", "customer_id"), "order_id"
        )
        .join(line_counts, "order_id", "left")
        .groupBy("customer_id")
        .agg(F.sum("copies").alias("order_rows"), F.sum("lines").alias("line_rows"))
    )
    tiers = tables[CUSTOMERS].select("customer_id", "customer_segment")
    return tiers.join(row_counts, "customer_id", "left").fillna(0)
