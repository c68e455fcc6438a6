"""Generate, write and back up a complete synthetic shop dataset."""

import logging
from collections import ChainMap
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tallyhouse.defaults import SEED
from tallyhouse.functions.money import total
from tallyhouse.plans.audit import row_counts
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RAW_TABLES,
)
from tallyhouse.sources.stores import Store
from tallyhouse.synthetic.tables import (
    generate_customers,
    generate_order_items,
    generate_orders,
    generate_products,
)

log = logging.getLogger(__name__)

# Each table's primary key, and the child table that references it as a foreign key.
_RELATIONSHIPS = {
    CUSTOMERS: ("customer_id", ORDERS),
    PRODUCTS: ("product_id", ORDER_ITEMS),
    ORDERS: ("order_id", ORDER_ITEMS),
    ORDER_ITEMS: ("order_item_id", None),
}


@dataclass(frozen=True)
class Sizes:
    """Number of rows to generate per table. Orders have three lines on average."""

    customers: int = 5000
    products: int = 10000
    orders: int = 5000


def generate_dataset(
    destination: Store,
    backup: Store | None = None,
    sizes: Sizes = Sizes(),
    seed: int = SEED,
    as_of: date | None = None,
) -> dict[str, DataFrame]:
    """Generate and overwrite the four raw tables, parents first, and return the stored tables."""
    spark, as_of = destination.spark, as_of or date.today()
    if backup is not None:
        backup.require_apart_from(destination)

    def back_up(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        if backup is not None:
            backup.publish_all(tables)
        return tables

    def publish_customers_and_orders() -> dict[str, DataFrame]:
        generated = generate_customers(spark, sizes.customers, seed, as_of)
        customers = destination.publish(CUSTOMERS, generated)
        orders = destination.publish(
            ORDERS, generate_orders(customers, sizes.orders, seed, as_of)
        )
        return back_up({CUSTOMERS: customers, ORDERS: orders})

    def publish_products_and_items() -> dict[str, DataFrame]:
        generated = generate_products(spark, sizes.products, seed, as_of)
        products = destination.publish(PRODUCTS, generated)
        items = destination.publish(
            ORDER_ITEMS, generate_order_items(sizes.orders, products, seed)
        )
        return back_up({PRODUCTS: products, ORDER_ITEMS: items})

    published = ChainMap(
        *run_concurrently(
            spark, publish_customers_and_orders, publish_products_and_items
        )
    )
    tables = {name: published[name] for name in RAW_TABLES}
    if log.isEnabledFor(logging.INFO):
        log.info("rows generated: %s", dict(row_counts(tables).collect()))
    return tables


def integrity_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row with table row counts, the order id range and integrity violation counts.

    All primary and foreign key values are unioned and checked in a single aggregation.
    """
    key_dfs = []
    for name, (key, child) in _RELATIONSHIPS.items():
        for source, is_primary_key in [(name, True)] + (
            [(child, False)] if child else []
        ):
            key_df = tables[source].select(lit(name), key, lit(is_primary_key))
            key_dfs.append(key_df.toDF("owner", "id", "is_own"))
    key_counts = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("owner", "id")
        .agg(
            count_if("is_own").alias("copies"),
            count_if(~col("is_own")).alias("children"),
        )
    )
    pk_table = col("owner")
    pk_count = col("copies")
    fk_count = col("children")
    is_order = (pk_table == ORDERS) & (pk_count > 0)
    size_columns = ("customer_rows", "product_rows", "order_rows", "line_rows")
    return key_counts.agg(
        *(
            total(when(pk_table == name, pk_count)).alias(c)
            for name, c in zip(_RELATIONSHIPS, size_columns)
        ),
        F.min(when(is_order, col("id"))).alias("first_order_id"),
        F.max(when(is_order, col("id"))).alias("last_order_id"),
        total(when(pk_count > 1, pk_count - 1)).alias("repeated_ids"),
        total(when(pk_count == 0, fk_count)).alias("orphan_rows"),
        count_if(is_order & (fk_count == 0)).alias("orders_without_lines"),
    )
