"""Sales analysis using point-in-time prices and costs. Order lines are deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    greatest,
    isnull,
    lag,
    least,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from tallyhouse.functions.money import CENT, amount, percent, total, total_amount
from tallyhouse.measures.orders import distinct_lines_with_orders
from tallyhouse.measures.prices import daily_prices
from tallyhouse.operators.daily import as_of_join
from tallyhouse.operators.skew import deal, lookup_join, task_count
from tallyhouse.sources.scratch import materialise

IMPACT_DAYS = 28

_PRODUCT_DAY = ["product_id", "order_date"]


def compute_profit_at_historic_cost(
    items: DataFrame, orders: DataFrame, products: DataFrame, price_changes: DataFrame
) -> DataFrame:
    """Compute profit per sold product using the cost in effect on each order date.

    Lines with no historic cost fall back to the catalogue cost and count as ``fallback_lines``.
    If the catalogue cost is also missing, profit is null.
    """
    is_missing_cost = isnull("cost")
    per_product = (
        as_of_join(
            _aggregate_daily_sales(items, orders),
            _entries(price_changes),
            *_PRODUCT_DAY,
        )
        .groupBy("product_id")
        .agg(
            total_amount("revenue").alias("revenue"),
            total("units").alias("units_sold"),
            total(when(is_missing_cost, col("lines"))).alias("fallback_lines"),
            total(when(is_missing_cost, col("units"))).alias("fallback_units"),
            total_amount(col("units") * col("cost")).alias("known_cost"),
        )
    )
    profit = expr(
        "revenue - known_cost - if(fallback_lines = 0, 0, fallback_units * cost)"
    )
    return per_product.join(products.select("product_id", "cost"), "product_id").select(
        "product_id",
        "revenue",
        "units_sold",
        "fallback_lines",
        amount(profit).alias("profit"),
    )


def find_mispriced_lines(
    items: DataFrame, orders: DataFrame, price_changes: DataFrame
) -> DataFrame:
    """Find lines whose unit price differs from the list price in effect on the order date.

    ``overcharge`` is the price difference times quantity, before discount. Lines where either
    price is unknown are excluded.
    """
    order_lines = distinct_lines_with_orders(items, orders).select(
        "order_item_id", "order_id", *_PRODUCT_DAY, "quantity", "unit_price"
    )
    valid_lines = materialise(
        order_lines.dropna(subset=[*_PRODUCT_DAY, "unit_price"]), "dated-lines"
    )
    prices = _entries(price_changes).select(
        *_PRODUCT_DAY, col("price").alias("list_price")
    )
    effective_prices = as_of_join(
        valid_lines.select(_PRODUCT_DAY).distinct(), prices, *_PRODUCT_DAY
    )
    overcharge = amount(expr("quantity * (unit_price - list_price)"))
    return (
        lookup_join(
            valid_lines, effective_prices, _PRODUCT_DAY, tasks=task_count(valid_lines)
        )
        .filter("unit_price != list_price")
        .select(*valid_lines.columns, "list_price", overcharge.alias("overcharge"))
    )


def compute_price_change_impact(
    items: DataFrame,
    orders: DataFrame,
    price_changes: DataFrame,
    days: int = IMPACT_DAYS,
) -> DataFrame:
    """Compute units sold before and after each change between consecutive non-null prices.

    Each window spans ``days``, with the change date in the after window. ``days_before`` and
    ``days_after`` count the days covered by the order history; units are only comparable when
    the two are equal. Other price changes may fall within the same windows.
    """
    product_window = Window.partitionBy("product_id").orderBy(unix_date("order_date"))
    changes = (
        _entries(price_changes)
        .filter("price IS NOT NULL")
        .select(
            *_PRODUCT_DAY, lag("price").over(product_window).alias("old_price"), "price"
        )
        .filter("old_price != price")
    )
    date_bounds = orders.agg(struct(F.min("order_date"), F.max("order_date"))).scalar()
    min_offset, max_offset = (
        datediff(date_bounds[field], "order_date") for field in ("col1", "col2")
    )

    def sum_units(start: int, end: int) -> Column:
        return zeroifnull(F.sum("units").over(product_window.rangeBetween(start, end)))

    def count_observed_days(start: int, end: int) -> Column:
        overlap = least(max_offset, lit(end)) - greatest(min_offset, lit(start)) + 1
        return when(max_offset.isNotNull() & (overlap > 0), overlap).otherwise(0)

    periods = {"before": (-days, -1), "after": (0, days - 1)}
    timeline = changes.unionByName(
        _aggregate_daily_sales(items, orders).dropna(), allowMissingColumns=True
    )
    return (
        deal(timeline, task_count(timeline), "product_id")
        .withColumns(
            {
                f"units_{period}": sum_units(*bounds)
                for period, bounds in periods.items()
            }
        )
        .filter("price IS NOT NULL")
        .select(
            "product_id",
            col("order_date").alias("effective_date"),
            "old_price",
            col("price").alias("new_price"),
            percent(expr("price - old_price"), "old_price").alias("price_pct"),
            "units_before",
            "units_after",
            *(
                count_observed_days(*bounds).alias(f"days_{period}")
                for period, bounds in periods.items()
            ),
        )
    )


def compute_revenue_bridge(
    items: DataFrame, orders: DataFrame, products: DataFrame, year: int
) -> DataFrame:
    """Decompose each category's year-over-year revenue change into four additive effects.

    For products sold in both years, the volume effect is the change in units at the prior year's
    mean price, truncated to whole cents, and the price effect is the remainder. The revenue change
    of any other product is attributed to new or dropped products.
    """

    def sum_for_year(target_year: int, column: str) -> Column:
        return total(when(F.year("order_date") == target_year, col(column)))

    orders_in_range = orders.filter(
        col("order_date").between(f"{year - 1}-01-01", f"{year}-12-31")
    )
    per_product = (
        distinct_lines_with_orders(items, orders_in_range)
        .groupBy("product_id")
        .agg(
            sum_for_year(year - 1, "quantity").alias("old_units"),
            sum_for_year(year, "quantity").alias("new_units"),
            sum_for_year(year - 1, "total_amount").alias("old_revenue"),
            sum_for_year(year, "total_amount").alias("new_revenue"),
        )
    )
    sold_last_year = col("old_units") > 0
    sold_this_year = col("new_units") > 0
    revenue_change = expr("new_revenue - old_revenue")
    numerator_sql = "cast(new_units - old_units AS decimal(18)) * cast(old_revenue * 100 AS decimal(19))"
    volume_effect = amount(expr(f"{numerator_sql} div old_units") * CENT)
    return (
        per_product.join(
            products.select("product_id", "category").dropna(), "product_id"
        )
        .groupBy("category")
        .agg(
            total_amount("old_revenue").alias("revenue_before"),
            total_amount(when(sold_last_year & sold_this_year, volume_effect)).alias(
                "volume_effect"
            ),
            total_amount(
                when(sold_last_year & sold_this_year, revenue_change - volume_effect)
            ).alias("price_effect"),
            total_amount(when(~sold_last_year & sold_this_year, revenue_change)).alias(
                "new_products"
            ),
            total_amount(when(~sold_this_year, revenue_change)).alias(
                "dropped_products"
            ),
            total_amount("new_revenue").alias("revenue"),
        )
    )


def _aggregate_daily_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    return (
        distinct_lines_with_orders(items, orders)
        .groupBy(_PRODUCT_DAY)
        .agg(
            count("*").alias("lines"),
            total("quantity").alias("units"),
            total_amount("total_amount").alias("revenue"),
        )
    )


def _entries(price_changes: DataFrame) -> DataFrame:
    return daily_prices(price_changes).withColumnRenamed("effective_date", "order_date")
