"""Product, category and supplier performance metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    grouping,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import days_since, truncate_to_month
from tallyhouse.functions.money import (
    amount,
    percent,
    profit,
    profit_margin,
    safe_divide,
    total,
    total_amount,
)
from tallyhouse.labels import REFUNDED
from tallyhouse.measures.orders import distinct_lines_with_orders, enrich_order_lines
from tallyhouse.measures.products import product_sales, with_profit
from tallyhouse.operators.ranking import Ranking, top_within
from tallyhouse.operators.skew import aggregate_groups, find_hot_keys, task_count

# Upper bounds of classes A and B, as a cumulative percentage of revenue.
ABC_LIMITS = {"A": 80, "B": 95}
COVER_DAYS = 90


def compute_category_rollup(products: DataFrame, items: DataFrame) -> DataFrame:
    """Roll up sales and profit by sub-category (``level`` 0), category (1) and grand total (2)."""
    level = (grouping("category") + grouping("sub_category")).cast("int")
    rollup = (
        with_profit(products, items)
        .rollup("category", "sub_category")
        .agg(
            count("*").alias("product_count"),
            count_if(col("line_count") == 0).alias("unsold_products"),
            total_amount("revenue").alias("revenue"),
            total("units_sold").alias("units_sold"),
            total_amount("profit").alias("profit"),
            level.alias("level"),
        )
    )
    # Spark's rollup omits the grand total row when the input is empty.
    zero_count_row = products.agg(count("*").alias("product_count")).filter(
        "product_count = 0"
    )
    fallback_total = zero_count_row.withColumn("level", lit(2))
    rollup_with_total = rollup.unionByName(
        fallback_total, allowMissingColumns=True
    ).fillna(0)
    margin = profit_margin("profit", "revenue").alias("profit_margin")
    return rollup_with_total.select("level", *rollup.columns[:-1], margin)


def assign_abc_classes(products: DataFrame, items: DataFrame) -> DataFrame:
    """Rank products with positive revenue and classify each by the revenue share ranked above it."""
    product_revenue = (
        product_sales(items)
        .filter("revenue > 0")
        .join(products, "product_id", "left_semi")
        .select("product_id", "revenue")
    )
    ranking = Ranking(product_revenue, desc("revenue"), "product_id", weight="revenue")
    preceding_revenue = col("so_far") - col("revenue")
    classes = [
        when(preceding_revenue * 100 < ranking.total * limit, name)
        for name, limit in ABC_LIMITS.items()
    ]
    return ranking.with_running_total("so_far").select(
        "product_id",
        "revenue",
        "position",
        percent("so_far", lit(ranking.total)).alias("cumulative_pct"),
        coalesce(*classes, lit("C")).alias("abc_class"),
    )


def get_monthly_best_sellers(
    items: DataFrame, orders: DataFrame, products: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` products by revenue for each category and month."""
    lines = distinct_lines_with_orders(
        items, orders.filter("order_date IS NOT NULL")
    ).select(
        "product_id",
        truncate_to_month("order_date").alias("order_month"),
        col("total_amount").alias("revenue"),
        col("quantity").alias("units_sold"),
    )
    aggregations = {"revenue": total_amount, "units_sold": total}
    hot_keys = find_hot_keys(items, "product_id")
    sales = aggregate_groups(
        lines, ["product_id", "order_month"], aggregations, task_count(items), hot_keys
    )
    monthly_sales = sales.join(
        products.select("product_id", "category").dropna(), "product_id"
    )
    group_cols = ["order_month", "category"]
    top_products = top_within(
        monthly_sales, group_cols, [desc("revenue"), "product_id"], limit
    )
    return top_products.select(
        *group_cols, "position", "product_id", "revenue", "units_sold"
    )


def build_supplier_scorecard(
    products: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Summarise products, orders, revenue, profit, refund rate and review-weighted rating by supplier."""
    supplier_products = products.filter("supplier IS NOT NULL")
    rating_weight = expr(
        "if(rating BETWEEN 1 AND 5 AND review_count > 0, review_count, NULL)"
    )
    catalogue_stats = supplier_products.groupBy("supplier").agg(
        count("*").alias("product_count"),
        safe_divide(F.sum(col("rating") * rating_weight), F.sum(rating_weight)).alias(
            "avg_rating"
        ),
    )
    refund_flags = orders.select(
        "order_id", (col("status") == REFUNDED).alias("is_refunded")
    )
    sales_stats = (
        enrich_order_lines(
            items,
            refund_flags,
            supplier_products.select("product_id", "supplier", "cost"),
        )
        .groupBy("supplier", "order_id", "is_refunded")
        .agg(
            F.sum("total_amount").alias("revenue"),
            F.sum(profit("total_amount", "quantity", "cost")).alias("profit"),
        )
        .groupBy("supplier")
        .agg(
            count("*").alias("order_count"),
            total_amount("revenue").alias("revenue"),
            total_amount("profit").alias("profit"),
            percent(count_if("is_refunded"), count("*")).alias("refund_pct"),
        )
    )
    return (
        catalogue_stats.join(sales_stats, "supplier", "left")
        .fillna(0, ["order_count", "revenue", "profit"])
        .select("supplier", "product_count", *sales_stats.columns[1:], "avg_rating")
    )


def compute_stock_cover(
    products: DataFrame, items: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Compute each product's last sale date and days of cover at its trailing 90-day sales rate."""
    is_recent = days_since("order_date", as_of) < COVER_DAYS
    sales = (
        distinct_lines_with_orders(
            items.filter("quantity > 0"), orders.filter(col("order_date") <= as_of)
        )
        .groupBy("product_id")
        .agg(
            F.max("order_date").alias("last_sold"),
            F.sum(when(is_recent, col("quantity"))).alias("units"),
        )
    )
    on_hand = expr("bigint(if(stock_quantity < 0, 0, stock_quantity))")
    return products.join(sales, "product_id", "left").select(
        "product_id",
        "stock_quantity",
        "last_sold",
        zeroifnull("units").alias("units_90d"),
        safe_divide(on_hand * COVER_DAYS, "units").alias("days_of_cover"),
        amount(on_hand * col("cost")).alias("stock_value"),
    )
