"""Customer retention and repeat purchase metrics. Each order counts once, regardless of status.

Orders are aggregated to one row per customer and day, or month, before any window partitioned by
customer. This limits skew: even a guest account with a third of all orders has at most one row
per calendar day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    first,
    isnotnull,
    lead,
    least,
    lit,
    median,
    months_between,
    struct,
    when,
)

from tallyhouse.functions.dates import days_since, truncate_to_month
from tallyhouse.functions.money import percent, safe_divide, total, total_amount
from tallyhouse.measures.orders import distinct_orders_with_totals
from tallyhouse.operators.daily import explode_lags, days_spanned
from tallyhouse.operators.skew import aggregate_groups, find_hot_keys, task_count
from tallyhouse.sources.scratch import materialise


def compute_cohort_retention(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute retention, revenue and cumulative value by first-order month and month offset."""
    cohort_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    month_offset = (
        months_between("order_month", "cohort_month").cast("int").alias("month_offset")
    )
    cohort_activity = (
        _aggregate_customer_months(orders, items)
        .join(customers, "customer_id", "left_semi")
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", month_offset)
        .agg(
            count("*").alias("active_customers"),
            total_amount("revenue").alias("revenue"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    cohort_size = first("active_customers").over(cohort_window)
    return cohort_activity.select(
        "cohort_month",
        "month_offset",
        cohort_size.alias("cohort_size"),
        "active_customers",
        percent("active_customers", cohort_size).alias("retention_pct"),
        "revenue",
        safe_divide(F.sum("revenue").over(cohort_window), cohort_size).alias(
            "value_per_customer"
        ),
    )


def compute_new_vs_returning(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute monthly orders, buyers and revenue by buyer type: 'new', 'returning' or 'unknown'.

    Only a customer's first order counts as new; a second on the same day counts as returning.
    """
    first_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    customer_months = (
        _aggregate_customer_months(orders, items)
        .join(
            customers.selectExpr("customer_id", "true AS has_account"),
            "customer_id",
            "left",
        )
        .withColumn(
            "is_debut", isnotnull("has_account") & (col("order_month") == first_month)
        )
    )
    buyer_type_rows = expr("""stack(2,
            'new', bigint(is_debut), opening_amount,
            if(has_account, 'returning', 'unknown'),
            order_count - bigint(is_debut),
            CAST(revenue - if(is_debut, opening_amount, 0) AS DECIMAL(18, 2))
        ) AS (buyer_type, order_count, revenue)""")
    return (
        customer_months.select("order_month", buyer_type_rows)
        .filter("order_count > 0")
        .groupBy("order_month", "buyer_type")
        .agg(
            F.sum("order_count").alias("order_count"),
            count_if(col("buyer_type") != "unknown").alias("customer_count"),
            total_amount("revenue").alias("revenue"),
        )
    )


def compute_purchase_gaps(
    customers: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Compute statistics on the days between purchases for each repeat buyer.

    A buyer is overdue when the time since their last purchase exceeds their longest gap.
    """
    return (
        _get_purchase_days(orders)
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_days"),
            avg("gap").alias("mean_gap"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            (days_since(F.max("order_date"), as_of) > F.max("gap")).alias("is_overdue"),
        )
        .filter("purchase_days > 1")
        .join(customers, "customer_id", "left_semi")
    )


def count_rolling_buyers(
    orders: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count exact distinct buyers over each trailing window of days, for every calendar day.

    On any day, a buyer is counted by their latest purchase, which is valid until their next one.
    It is therefore enough to aggregate purchases by date and validity period; only that small
    table is exploded over the following days.
    """
    max_window = max(window_sizes)
    valid_days = least("gap", lit(max_window)).alias("stands")
    purchases = materialise(
        _get_purchase_days(orders).groupBy("order_date", valid_days).count(),
        "purchases",
    )
    buyer_counts = (
        explode_lags(purchases, "order_date", range(max_window))
        .filter("lag < stands")
        .groupBy("order_date")
        .agg(
            *(
                total(when(col("lag") < days, col("count"))).alias(f"buyers_{days}d")
                for days in window_sizes
            )
        )
    )
    return (
        days_spanned(purchases, "order_date")
        .join(buyer_counts, "order_date", "left")
        .fillna(0)
    )


def _get_purchase_days(orders: DataFrame) -> DataFrame:
    """Return each buyer's distinct order dates, with the ``gap`` in days to the next one."""
    next_order_date = lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    purchase_days = orders.select("customer_id", "order_date").dropna().distinct()
    return purchase_days.withColumn("gap", datediff(next_order_date, "order_date"))


def _aggregate_customer_months(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate order count, revenue and first order amount per customer and month."""
    dated_orders = orders.filter("order_date IS NOT NULL")
    purchases = distinct_orders_with_totals(dated_orders, items).select(
        "customer_id",
        truncate_to_month("order_date").alias("order_month"),
        lit(1).alias("order_count"),
        col("total_amount").alias("revenue"),
        struct("order_date", "order_id", "total_amount").alias("opening"),
    )
    aggregations = {"order_count": total, "revenue": total_amount, "opening": F.min}
    hot_keys = find_hot_keys(dated_orders, "customer_id")
    customer_months = aggregate_groups(
        purchases,
        ["customer_id", "order_month"],
        aggregations,
        task_count(items),
        hot_keys,
    )
    return customer_months.withColumn(
        "opening_amount", col("opening.total_amount")
    ).drop("opening")
