"""Point-in-time facts and late-arriving data. Rows with no arrival time count as always present."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.functions.literals import timestamp_ntz_literal
from tallyhouse.measures.orders import distinct_orders, with_totals
from tallyhouse.measures.star import fact_orders
from tallyhouse.measures.updates import latest_updates
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.shop import Shop

_ORDER_HEADER_COLUMNS = ("customer_id", "order_date", "status", "payment_method")


def get_facts_as_of(shop: Shop, known_at: datetime) -> DataFrame:
    """Build order facts from the data received by ``known_at``, each with its ``update_id``."""
    is_after_cutoff = col("received_at") > timestamp_ntz_literal(known_at)
    latest = latest_updates(
        shop.updates.filter(~is_after_cutoff), "is_deleted", *_ORDER_HEADER_COLUMNS
    )
    unchanged = (
        distinct_orders(shop.orders.select("order_id", *_ORDER_HEADER_COLUMNS))
        .join(shop.order_arrivals.filter(is_after_cutoff), "order_id", "left_anti")
        .join(latest, "order_id", "left_anti")
    )
    orders = unchanged.unionByName(
        latest.filter("NOT is_deleted"), allowMissingColumns=True
    )
    lines = lookup_join(
        shop.items,
        shop.line_arrivals.filter(is_after_cutoff),
        "order_item_id",
        "left_anti",
    )
    return fact_orders(with_totals(orders, lines, unique=True), "update_id")


def with_lateness(shop: Shop) -> DataFrame:
    """Return every order line with ``received_at`` and ``is_late`` (arrived after its order)."""
    lines = lookup_join(shop.items, shop.line_arrivals, "order_item_id", "left")
    order_arrivals = shop.order_arrivals.withColumnRenamed("received_at", "ordered_at")
    is_late = expr(
        "received_at IS NOT NULL AND (received_at <= ordered_at) IS NOT TRUE"
    )
    joined = lookup_join(
        lines, order_arrivals, "order_id", "left", keys_from=shop.items
    )
    return joined.withColumn("is_late", is_late).drop("ordered_at")
