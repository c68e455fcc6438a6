"""Convenience accessors for the shop's source tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import schemas
from tallyhouse.sources.stores import ParquetStore, Store


def _table(name: str) -> cached_property:
    return cached_property(lambda shop: shop.store.read(name))


class Shop:
    """The source tables in a store. Tables are loaded lazily, so unused ones need not exist."""

    customers = _table(schemas.CUSTOMERS)
    products = _table(schemas.PRODUCTS)
    orders = _table(schemas.ORDERS)
    items = _table(schemas.ORDER_ITEMS)
    updates = _table(schemas.ORDER_UPDATES)
    price_changes = _table(schemas.PRICE_CHANGES)
    csv_records = _table(schemas.ORDER_CSV_RECORDS)
    order_arrivals = _table(schemas.ORDER_ARRIVALS)
    line_arrivals = _table(schemas.LINE_ARRIVALS)

    def __init__(self, store: Store):
        self.store = store

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return the four raw tables, keyed by table name."""
        tables = (self.customers, self.products, self.orders, self.items)
        return dict(zip(schemas.RAW_TABLES, tables))


def open_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Return a ``Shop`` backed by the Parquet files or directories in ``data_dir``."""
    return Shop(ParquetStore(spark, data_dir))
