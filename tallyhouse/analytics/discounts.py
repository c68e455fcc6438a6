"""Discount cost and demand response. Order lines are deduplicated and orphan lines are included."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from tallyhouse.functions.money import profit, safe_divide, total, total_amount
from tallyhouse.measures.orders import MAX_DISCOUNT, distinct_lines
from tallyhouse.operators.skew import lookup_join

# Inclusive upper bound of each discount band. Larger discounts are labelled 'extreme'.
DISCOUNT_BANDS = {
    "none": Decimal("0.00"),
    "low": Decimal("0.10"),
    "medium": Decimal("0.20"),
    "high": MAX_DISCOUNT,
}


def compute_profit_by_band(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue, discount amount, profit and loss-making lines per category and band."""
    product_costs = products.select("product_id", "category", "cost").dropna()
    band_cases = [
        when(col("discount_percent") <= limit, band)
        for band, limit in DISCOUNT_BANDS.items()
    ]
    line_profit = profit("total_amount", "quantity", "cost")
    return (
        lookup_join(
            distinct_lines(items.dropna()), product_costs, "product_id", keys_from=items
        )
        .groupBy("category", coalesce(*band_cases, lit("extreme")).alias("band"))
        .agg(
            count("*").alias("line_count"),
            total("quantity").alias("units_sold"),
            total_amount("total_amount").alias("revenue"),
            total_amount(expr("quantity * unit_price - total_amount")).alias(
                "discount_given"
            ),
            total_amount(line_profit).alias("profit"),
            count_if(line_profit < 0).alias("loss_lines"),
        )
    )


def fit_discount_response(items: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least squares regression of quantity on discount per category and sub-category.

    Sums are pre-aggregated by product before the catalogue join. Discounts are converted to
    whole percentages, so the sums are integers and zero-variance groups are detected exactly.
    """
    valid_items = items.filter(
        (col("quantity") > 0) & col("discount_percent").between(0, MAX_DISCOUNT)
    )
    x = (col("discount_percent") * 100).cast("long")
    y = col("quantity").cast("long")
    terms = {"n": lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y}
    terms["yy"] = (y * y).cast("decimal(19,0)")
    group_cols = ["category", "sub_category"]
    sums = (
        distinct_lines(valid_items)
        .groupBy("product_id")
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        .join(products.select("product_id", *group_cols).dropna(), "product_id")
        .groupBy(group_cols)
        .agg(*(F.sum(col(name).cast("decimal(38,0)")).alias(name) for name in terms))
    )
    scaled_var_x = expr("n * xx - x * x")
    scaled_var_y = expr("n * yy - y * y")
    scaled_cov = expr("n * xy - x * y")
    return sums.select(
        *group_cols,
        col("n").cast("long").alias("line_count"),
        safe_divide(scaled_cov * 100, scaled_var_x).alias("slope"),
        safe_divide(expr("y * xx - x * xy"), scaled_var_x).alias("intercept"),
        (
            safe_divide(scaled_cov, scaled_var_x)
            * safe_divide(scaled_cov, scaled_var_y)
        ).alias("r_squared"),
    )
