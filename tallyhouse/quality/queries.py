"""Data quality checks exposed as named queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.quality import archive, cleaning, lines
from tallyhouse.quality.double_orders import find_duplicate_submissions
from tallyhouse.quality.reconciliation import reconcile_revenue
from tallyhouse.quality.rules import quality_report
from tallyhouse.sources.schemas import ORDERS, SCHEMAS
from tallyhouse.sources.shop import open_shop
from tallyhouse.sources.stores import output_store


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the checked and failed raw rows for each of the ten data quality rules."""
    shop = open_shop(spark, data_dir)
    return quality_report(shop.customers, shop.products, shop.orders, shop.items)


def clean_raw_tables(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write deduplicated raw tables with standardised labels, and return the corrections log."""
    source = open_shop(spark, data_dir).store
    store = output_store(spark, destination)
    return cleaning.clean_raw_tables(source, store)[cleaning.CORRECTIONS]


def validate_order_lines(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write accepted and quarantined lines separately; return the latter with failure reasons."""
    shop = open_shop(spark, data_dir)
    store = output_store(spark, destination)
    tables = lines.validate_lines(shop.items, shop.orders, shop.products, store)
    return tables[lines.QUARANTINED].select(
        "order_item_id", "order_id", "copies", "reason"
    )


def restore_orders_from_csv(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Restore archived orders and quarantine invalid records; return both with ``is_valid``."""
    records = open_shop(spark, data_dir).csv_records
    tables = archive.restore_orders(records, output_store(spark, destination))
    columns = SCHEMAS[ORDERS].names
    valid = tables[archive.RESTORED].selectExpr(
        "record_id", "true AS is_valid", *columns
    )
    invalid = tables[archive.QUARANTINED].selectExpr("record_id", "false AS is_valid")
    return valid.unionByName(invalid, allowMissingColumns=True)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue across lines, facts, customers and products, itemising the differences."""
    shop = open_shop(spark, data_dir)
    return reconcile_revenue(shop.customers, shop.products, shop.orders, shop.items)


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with the same customer, date and basket as an order with a lower id."""
    shop = open_shop(spark, data_dir)
    return find_duplicate_submissions(shop.orders, shop.items)
