"""Generate tables that match the sizes of those in a data directory, with synthetic content."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import AS_OF, SEED
from tallyhouse.sources.shop import open_shop
from tallyhouse.sources.stores import CsvStore, ParquetStore, output_folder
from tallyhouse.synthetic import dataset, tables


def generate_customers(
    spark: SparkSession, data_dir: str, seed: int = SEED, as_of: date = AS_OF
) -> DataFrame:
    """Generate synthetic customers, matching the source table's row count."""
    count = open_shop(spark, data_dir).customers.count()
    return tables.generate_customers(spark, count, seed, as_of)


def generate_products(
    spark: SparkSession, data_dir: str, seed: int = SEED, as_of: date = AS_OF
) -> DataFrame:
    """Generate synthetic products, matching the source table's row count."""
    count = open_shop(spark, data_dir).products.count()
    return tables.generate_products(spark, count, seed, as_of)


def generate_orders(
    spark: SparkSession, data_dir: str, seed: int = SEED, as_of: date = AS_OF
) -> DataFrame:
    """Generate synthetic orders for the source customers, matching the source order row count."""
    shop = open_shop(spark, data_dir)
    return tables.generate_orders(shop.customers, shop.orders.count(), seed, as_of)


def generate_order_items(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate synthetic lines for the source orders, using the source products and prices."""
    shop = open_shop(spark, data_dir)
    return tables.generate_order_items(shop.orders, shop.products, seed)


def generate_dataset(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    seed: int = SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write a same-sized synthetic dataset with CSV backups and return its integrity summary."""
    shop = open_shop(spark, data_dir)
    output_dir = output_folder(spark, destination)
    sizes = dataset.Sizes(
        shop.customers.count(), shop.products.count(), shop.orders.count()
    )
    store = ParquetStore(spark, output_dir)
    backup = CsvStore(spark, f"{output_dir}/backup")
    store.require_apart_from(shop.store)
    return dataset.integrity_summary(
        dataset.generate_dataset(store, backup, sizes, seed, as_of)
    )
