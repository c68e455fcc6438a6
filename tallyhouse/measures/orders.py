"""Order and order line transformations.

The source contains exact duplicate rows. The warehouse counts rows as delivered, including
duplicates, as do ``compute_order_totals`` and ``with_totals``. Behavioural analyses deduplicate
orders and lines using the ``distinct_`` functions.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, first, isnotnull, lit, when

from tallyhouse.functions.money import amount, line_total, total, total_amount
from tallyhouse.functions.text import flatten_address, truncate_phone
from tallyhouse.labels import COMPLETED
from tallyhouse.operators.skew import (
    HotKeys,
    deduplicate_with_counts,
    deal,
    repartition_distinct,
    aggregate_groups,
    find_hot_keys,
    lookup_join,
    salted_join,
    task_count,
)

STANDARD_DELIVERY_DAYS = 5
# Maximum regular discount, expressed as a fraction like ``discount_percent``.
MAX_DISCOUNT = Decimal("0.30")

_NO_HOT_ORDERS = HotKeys(("order_id",))


def compute_order_totals(
    items: DataFrame, large: HotKeys = _NO_HOT_ORDERS
) -> DataFrame:
    """Aggregate amount, quantity and count of lines with a product for each order with lines.

    Uses the charged amount, which can't be recomputed because line discounts are stored rounded.
    If ``large`` contains hot order keys, those orders are partially aggregated first and the
    partition count scales with ``items``.
    """
    lines = items.withColumn("item_count", isnotnull("product_id").cast("long"))
    aggs = {"total_amount": total_amount, "quantity": total, "item_count": total}
    return aggregate_groups(
        lines, ["order_id"], aggs, task_count(items) if large else None, large
    )


def enrich_orders(
    orders: DataFrame,
    items: DataFrame,
    unique: bool = False,
    large: HotKeys = _NO_HOT_ORDERS,
) -> DataFrame:
    """Left join orders to ``compute_order_totals``. Totals are null for orders without lines.

    Set ``unique`` if ``orders`` is already deduplicated, to skip hot key detection.
    """
    hot_orders = _NO_HOT_ORDERS if unique else find_hot_keys(orders, "order_id")
    return salted_join(orders, compute_order_totals(items, large), hot_orders, "left")


def with_totals(
    orders: DataFrame,
    items: DataFrame,
    unique: bool = False,
    large: HotKeys = _NO_HOT_ORDERS,
) -> DataFrame:
    """Apply ``enrich_orders`` and fill totals with 0 for orders without lines."""
    enriched = enrich_orders(orders, items, unique, large)
    return enriched.fillna(0, ["total_amount", "quantity", "item_count"])


def filter_lines_by_order_id_range(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Keep lines whose order ID is between the minimum and maximum ID in ``orders``.

    IDs increase over time, so for one period's orders most unrelated lines are pruned at the scan.
    """
    min_id, max_id = orders.agg(F.min("order_id"), F.max("order_id")).first()
    return items.filter(col("order_id").between(min_id, max_id))


def distinct_orders(
    orders: DataFrame,
    num_partitions: int | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate orders. Filter first: non-key predicates can't be pushed below this step.

    If ``num_partitions`` is set, repartition first so that no task holds an entire file's orders.
    If ``orders`` is expensive to compute, pass its source as ``keys_from`` for hot key detection.
    """
    if not num_partitions:
        return orders.dropDuplicates(["order_id"])
    hot_orders = find_hot_keys(orders if keys_from is None else keys_from, "order_id")
    return repartition_distinct(orders, num_partitions, hot_orders)


def distinct_lines(items: DataFrame) -> DataFrame:
    """Deduplicate order lines by ``order_item_id``."""
    return items.dropDuplicates(["order_item_id"])


def distinct_lines_by_order(
    items: DataFrame, hot_orders: HotKeys | None = None
) -> DataFrame:
    """Deduplicate lines and count their ``copies``, ahead of an aggregation or join by order.

    Duplicates share an order ID, so both steps can reuse one shuffle. A hot order would skew that
    shuffle, so in that case the lines are shuffled separately.
    Each task holds all its lines in memory, so the partition count scales with ``items``.
    """
    hot_orders = find_hot_keys(items, "order_id") if hot_orders is None else hot_orders
    keys = ["order_item_id", "order_id"]
    num_partitions = task_count(items)
    if hot_orders and num_partitions:
        aggs = {name: first for name in items.columns if name not in keys} | {
            "copies": total
        }
        hot_lines = find_hot_keys(items, "order_item_id")
        return aggregate_groups(
            items.withColumn("copies", lit(1)), keys, aggs, num_partitions, hot_lines
        )
    return deduplicate_with_counts(
        items if hot_orders else deal(items, num_partitions, "order_id"), *keys
    )


def distinct_orders_copartitioned(
    orders: DataFrame, items: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Deduplicate orders, co-partitioned with the output of ``distinct_lines_by_order``."""
    return distinct_orders(orders, task_count(items), keys_from)


def distinct_orders_with_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Deduplicate orders and add totals computed from their deduplicated lines."""
    deduped_orders = distinct_orders_copartitioned(orders, items)
    hot_orders = find_hot_keys(items, "order_id")
    return with_totals(
        deduped_orders,
        distinct_lines_by_order(items, hot_orders),
        unique=True,
        large=hot_orders,
    )


def distinct_lines_with_orders(
    items: DataFrame,
    orders: DataFrame,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate lines, count their ``copies`` and join them to their orders.

    See ``distinct_orders`` for ``keys_from``.
    """
    hot_orders = find_hot_keys(items, "order_id")
    lines = distinct_lines_by_order(items, hot_orders)
    deduped_orders = distinct_orders_copartitioned(orders, items, keys_from)
    if hot_orders:
        return salted_join(lines, deduped_orders, hot_orders, how, task_count(items))
    return lines.join(deduped_orders, "order_id", how)


def enrich_order_lines(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate lines and join them to their orders and products."""
    lines = distinct_lines_with_orders(items, orders, how, keys_from)
    return lookup_join(
        lines, products, "product_id", how, keys_from=items, tasks=task_count(items)
    )


def price_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Reprice lines of known products at current list prices and compare with the charged amount."""
    prices = products.select("product_id", col("price").alias("list_price"))
    repriced_total = line_total("quantity", "list_price", "discount_percent")
    return lookup_join(items, prices, "product_id").select(
        "order_item_id",
        "order_id",
        "product_id",
        "list_price",
        repriced_total.alias("line_total"),
        amount(col("total_amount") - repriced_total).alias("difference"),
    )


def with_delivery_dates(
    orders: DataFrame, days: int = STANDARD_DELIVERY_DAYS
) -> DataFrame:
    """Set ``delivery_date`` to ``order_date`` plus ``days`` for completed orders only."""
    standard_date = when(col("status") == COMPLETED, date_add("order_date", days))
    return orders.withColumn(
        "delivery_date", standard_date.otherwise(col("delivery_date"))
    )


def shipping_labels(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each order's single-line address and customer phone truncated to the stored width."""
    phones = customers.select("customer_id", truncate_phone("phone").alias("phone"))
    return lookup_join(
        distinct_orders(orders), phones, "customer_id", "left", keys_from=orders
    ).select(
        "order_id", flatten_address("shipping_address").alias("address_line"), "phone"
    )
