"""Product price and cost history.

The change log is first deduplicated to one row per product and day, so window partitions are
bounded by the number of calendar days, however often a product was repriced.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, max_by, row_number, struct


def daily_prices(price_changes: DataFrame) -> DataFrame:
    """Return the latest price and cost by ``change_id`` for each product and effective date."""
    return price_changes.groupBy("product_id", "effective_date").agg(
        max_by("price", "change_id").alias("price"),
        max_by("cost", "change_id").alias("cost"),
    )


def price_history(price_changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per product and period of constant price and cost.

    ``valid_to`` is exclusive (the start of the next period) and null for the current version.
    """
    product_window = Window.partitionBy("product_id").orderBy("effective_date")
    tracked_values = struct("price", "cost")
    return (
        daily_prices(price_changes)
        .withColumn(
            "unchanged",
            tracked_values.eqNullSafe(lag(tracked_values).over(product_window)),
        )
        .filter("NOT unchanged")
        .select(
            "product_id",
            row_number().over(product_window).alias("version"),
            "price",
            "cost",
            col("effective_date").alias("valid_from"),
            lead("effective_date").over(product_window).alias("valid_to"),
        )
    )
