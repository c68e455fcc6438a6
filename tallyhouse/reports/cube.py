"""Dashboard KPIs for every filter combination, computed from mergeable partial aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    explode,
    when,
    zeroifnull,
)

from tallyhouse.functions.bitsets import count_ids, id_block, id_bitset_agg
from tallyhouse.functions.dates import truncate_to_month
from tallyhouse.functions.literals import array_literal
from tallyhouse.functions.money import safe_divide, total, total_amount
from tallyhouse.labels import COMPLETED

# Maps each dimension to the bit that is set in ``level`` when the dimension is rolled up.
DIMENSIONS = {"order_month": 4, "status": 2, "payment_method": 1}


def subtotals(facts: DataFrame, *dimensions: str) -> DataFrame:
    """Compute partial KPI aggregates by customer id block and the given dimensions."""
    return facts.groupBy(id_block("customer_id").alias("block"), *dimensions).agg(
        id_bitset_agg("customer_id").alias("buyers"),
        count("*").alias("orders"),
        total_amount("total_amount").alias("revenue"),
        count_if(col("status") == COMPLETED).alias("completed"),
    )


def figures_from_subtotals() -> list[Column]:
    """Return the five KPI expressions, which merge partial aggregates from distinct blocks."""
    return [
        count_ids("buyers").alias("total_customers"),
        total("orders").alias("total_orders"),
        total_amount("revenue").alias("total_revenue"),
        zeroifnull(safe_divide(F.sum("revenue"), F.sum("orders"))).alias(
            "avg_order_value"
        ),
        total("completed").alias("completed_orders"),
    ]


def dashboard_cube(facts: DataFrame) -> DataFrame:
    """Compute the KPIs by month, status and payment method, with all subtotals.

    ``level`` is a grouping id that distinguishes a subtotal from a null dimension value. Spark's
    ``cube`` would shuffle each order eight times to count distinct customers. Repartitioning by
    customer id block first lets the eight levels aggregate locally, so only totals are shuffled.
    """
    level = col("level")
    grouping_cols = [
        when(level.bitwiseAND(bit) == 0, col(name)).alias(name)
        for name, bit in DIMENSIONS.items()
    ]
    return (
        subtotals(
            facts.withColumn("order_month", truncate_to_month("order_date")),
            *DIMENSIONS,
        )
        .repartition("block")
        .withColumn("level", explode(array_literal(range(2 ** len(DIMENSIONS)), "int")))
        .groupBy("block", "level", *grouping_cols)
        .agg(
            bit_or("buyers").alias("buyers"),
            *(F.sum(name).alias(name) for name in ("orders", "revenue", "completed")),
        )
        .groupBy("level", *DIMENSIONS)
        .agg(*figures_from_subtotals())
    )
