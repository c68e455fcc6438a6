"""Approximate aggregations using bounded-size sketches with known error bounds."""

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    trunc,
)

DAILY_BUYERS = "daily_buyer_sketches"

# A HyperLogLog sketch of 2 ** 14 registers takes 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14
PERCENTILES = (25, 50, 75, 90, 99)
HEAVY_HITTER_SHARE = 0.005
MERGE_GROUPS = 1000


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct buyers for each day."""
    sketch = hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch")
    return (
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("order_date")
        .agg(sketch)
    )


def estimate_buyers_between(sketches: DataFrame, start: date, end: date) -> DataFrame:
    """Estimate distinct ``buyers`` from ``start`` to ``end``, inclusive."""
    return sketches.filter(col("order_date").between(start, end)).agg(
        _estimate_distinct_buyers()
    )


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``buyers`` at the day, month, year and all-time grains."""
    periods = [
        col("order_date").alias("day"),
        trunc("order_date", "month").alias("month"),
        trunc("order_date", "year").alias("year"),
        lit(None).cast("date").alias("all"),
    ]
    return (
        sketches.unpivot(["order_date", "sketch"], periods, "grain", "period")
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min("order_date")).alias("period_start"),
            _estimate_distinct_buyers(),
        )
        .drop("period")
    )


def estimate_order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2000
) -> DataFrame:
    """Estimate order amount percentiles per payment method, with rank error <= 1 / ``accuracy``."""
    quantiles = percentile_approx(
        "total_amount", [pct / 100 for pct in percentiles], accuracy
    )
    percentile_rows = explode(map_from_arrays(lit(list(percentiles)), "amounts"))
    return (
        orders.filter("payment_method IS NOT NULL")
        .groupBy("payment_method")
        .agg(count("*").alias("order_count"), quantiles.alias("amounts"))
        .select("*", percentile_rows.alias("percentile", "order_value"))
        .select("payment_method", "percentile", "order_count", "order_value")
    )


def find_heavy_hitter_products(
    items: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find all products on at least ``min_share`` of order lines, and none below 80% of that.

    Runs in a single pass with a frequent-items sketch, whose count error is at most
    3.5 / num_counters of all lines. The sketch is sized to keep that below a tenth of
    ``min_share``. Per-task sketches are merged in two stages so that no task receives them all.
    """
    threshold = 0.9 * min_share
    top_k = ceil(1 / threshold)
    num_counters = ceil(40 / min_share)
    return (
        items.select(
            "product_id", (spark_partition_id() % MERGE_GROUPS).alias("merger")
        )
        .dropna()
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {num_counters}) AS sketch"),
            count("*").alias("lines"),
        )
        # Spark fails to combine zero sketches. Group by a constant so empty input has no groups.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("lines").alias("total_lines"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_lines")
        .toDF("product_id", "line_count", "total_lines")
        .filter(col("line_count") >= col("total_lines") * threshold)
    )


def _estimate_distinct_buyers() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers")
