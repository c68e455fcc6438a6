"""Scheduled jobs exposed as named queries over a directory of source tables.

Each query writes to ``destination`` and returns a result read back from there. If no destination
is given, it writes to a scratch directory.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyhouse.defaults import AS_OF, REPORT_END, REPORT_START, REPORT_STATUSES, SEED
from tallyhouse.functions.money import total, total_amount
from tallyhouse.measures import arrivals, prices, star
from tallyhouse.plans import incremental, subset
from tallyhouse.plans.erasure import PII_COLUMNS, Erasure
from tallyhouse.plans.nightly import NightlyRefresh
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import (
    CUSTOMERS,
    DIM_CUSTOMERS,
    FACT_ORDER_LINES,
    FACT_ORDERS,
    ORDER_UPDATES,
    ORDERS,
    RAW_TABLES,
)
from tallyhouse.sources.scratch import materialise
from tallyhouse.sources.shop import open_shop
from tallyhouse.sources.stores import (
    CsvStore,
    ParquetStore,
    output_folder,
    output_store,
)

UNPREFIXED_NAMES = {name: name.removeprefix("shop_") for name in RAW_TABLES}


def build_fact_order_lines(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish every order line with its date, status, customer, tier, category and profit."""
    shop = open_shop(spark, data_dir)
    lines = star.fact_order_lines(
        shop.items, shop.orders, shop.products, shop.customers
    )
    return output_store(spark, destination).publish(FACT_ORDER_LINES, lines)


def price_history(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish each product's prices and costs with their validity periods."""
    history = prices.price_history(open_shop(spark, data_dir).price_changes)
    return output_store(spark, destination).publish("price_history", history)


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    as_of: date = AS_OF,
    stop_after: str = FACT_ORDERS,
) -> DataFrame:
    """Run the nightly refresh through ``stop_after``, resume it, and return RFM segment totals."""
    refresh = NightlyRefresh(
        ParquetStore(spark, data_dir), output_folder(spark, destination)
    )
    refresh.run(as_of, stop_after)
    refresh.resume()
    customers = refresh.warehouse.read(DIM_CUSTOMERS)
    return customers.groupBy("rfm_segment").agg(
        count("*").alias("customer_count"),
        total("total_orders").alias("total_orders"),
        total_amount("total_spent").alias("total_spent"),
    )


def merge_fact_orders(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the order facts and merge the change feed into them."""
    shop = open_shop(spark, data_dir)
    facts = incremental.OrderFacts(
        spark, f"{output_folder(spark, destination)}/{FACT_ORDERS}"
    )
    facts.start(shop.orders, shop.items)
    facts.merge(shop.updates)
    return facts.read()


def incremental_customer_metrics(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Initialise the customer totals, then apply the change feed in ``deliveries`` batches."""
    shop = open_shop(spark, data_dir)
    totals = incremental.CustomerTotals(spark, output_folder(spark, destination))
    totals.start(shop.customers, shop.orders, shop.items)
    for batch in incremental.split_by_arrival(shop.updates, deliveries):
        totals.merge(batch)
    return totals.read()


def sample_customer_subset(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    one_in: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Write a consistent subset from a deterministic sample of customers, stratified by tier."""
    store = output_store(spark, destination)
    tables = subset.write_subset(open_shop(spark, data_dir), store, one_in, seed)
    return subset.rows_per_customer(tables)
