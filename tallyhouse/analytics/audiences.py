"""Customer analytics: segment migration, category mix, spend breakdowns and win-back audiences."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import days_since
from tallyhouse.functions.money import percent, total_amount
from tallyhouse.functions.rfm import quantile_bucket
from tallyhouse.measures.customers import customer_metrics, recency, with_metrics
from tallyhouse.measures.orders import (
    distinct_lines_with_orders,
    distinct_orders,
    enrich_order_lines,
)
from tallyhouse.measures.segments import segment_of
from tallyhouse.operators.ranking import Ranking, rank_within, ranked_median
from tallyhouse.operators.skew import (
    aggregate_groups,
    find_hot_keys,
    lookup_join,
    task_count,
)
from tallyhouse.sources.scratch import materialise

WINBACK_MIN_ORDERS = 2
WINBACK_IDLE_DAYS = 180


def compute_segment_migration(
    customers: DataFrame, orders: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Count customers per segment transition between consecutive ``dates``.

    Each snapshot uses only orders placed on or before its date. All snapshots are computed with
    a single scan of the orders and a single sort.
    """
    snapshots = {f"at_{day:%Y%m%d}": day for day in sorted(dates)}
    if len(snapshots) < 2:
        raise ValueError("a migration needs at least two dates")
    order_date = col("order_date")
    last_orders = orders.groupBy("customer_id").agg(
        *(
            F.max(when(order_date <= day, order_date)).alias(name)
            for name, day in snapshots.items()
        )
    )
    recency_cols = [recency(name, day).alias(name) for name, day in snapshots.items()]
    recency_by_snapshot = customers.join(last_orders, "customer_id", "left").unpivot(
        "customer_id", recency_cols, "snapshot", "days"
    )
    ranks = (
        rank_within(recency_by_snapshot, ["snapshot"], ["days", "customer_id"])
        .groupBy("customer_id", "group_size")
        .agg(
            *(
                F.max(when(col("snapshot") == name, col("position"))).alias(name)
                for name in snapshots
            )
        )
    )
    quartiles = {
        name: quantile_bucket(col(name), col("group_size")) for name in snapshots
    }
    transitions = [
        struct(
            lit(snapshots[after]).alias("as_of"),
            col(before).alias("before"),
            col(after).alias("after"),
        )
        for before, after in pairwise(snapshots)
    ]
    return (
        ranks.withColumns(quartiles)
        .select(inline(array(*transitions)))
        .groupBy("as_of", "before", "after")
        .count()
        .select(
            "as_of",
            segment_of("before").alias("from_segment"),
            segment_of("after").alias("to_segment"),
            col("count").alias("customer_count"),
        )
    )


def compute_category_mix(
    segments: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute buyer count, revenue and share of segment revenue per RFM segment and category."""
    lines = enrich_order_lines(items, orders, _get_product_categories(products))
    spend = aggregate_groups(
        lines.withColumnRenamed("total_amount", "spent"),
        ["customer_id", "category"],
        {"spent": total_amount},
        task_count(items),
        # Skew can come from a customer with many orders or from a single very large order.
        find_hot_keys(orders, "customer_id"),
        find_hot_keys(items, "order_id"),
    )
    segment_revenue = F.sum("revenue").over(Window.partitionBy("rfm_segment"))
    return (
        spend.join(segments, "customer_id")
        .groupBy("rfm_segment", "category")
        .agg(count("*").alias("buyers"), total_amount("spent").alias("revenue"))
        .withColumn("revenue_pct", percent("revenue", segment_revenue))
    )


def compute_spend_by_state_and_tier(
    customers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute customer count, buyer share, spend and exact median buyer spend by state and tier."""
    group_cols = ["state", "customer_segment"]
    customer_spend = with_metrics(
        customers.dropna(subset=group_cols), orders
    ).selectExpr(
        *group_cols,
        "total_orders > 0 AS is_buyer",
        "total_spent",
        "total_orders",
        "customer_id",
    )
    stats_by_buyer_flag = (
        rank_within(
            customer_spend, [*group_cols, "is_buyer"], ["total_spent", "customer_id"]
        )
        .groupBy(*group_cols, "is_buyer")
        .agg(
            count("*").alias("customers"),
            F.sum("total_orders").alias("orders"),
            F.sum("total_spent").alias("spent"),
            ranked_median("total_spent").alias("median"),
        )
    )

    def get_buyer_metric(column: str) -> Column:
        return F.max(when(col("is_buyer"), col(column)))

    return stats_by_buyer_flag.groupBy(group_cols).agg(
        F.sum("customers").alias("customer_count"),
        percent(zeroifnull(get_buyer_metric("customers")), F.sum("customers")).alias(
            "buyer_pct"
        ),
        F.sum("orders").alias("total_orders"),
        total_amount("spent").alias("total_spent"),
        get_buyer_metric("median").alias("median_spent"),
    )


def compute_spend_deciles(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Bucket buyers into deciles by descending spend and compute each decile's share of spend."""
    buyers = customer_metrics(orders).join(customers, "customer_id", "left_semi")
    ranking = Ranking(buyers, desc("total_spent"), "customer_id", weight="total_spent")
    decile = quantile_bucket(col("position"), ranking.size, buckets=10)
    return (
        ranking.with_running_total("so_far")
        .groupBy(decile.alias("decile"))
        .agg(
            count("*").alias("buyers"),
            F.min("total_spent").alias("min_spent"),
            total_amount("total_spent").alias("total_spent"),
            percent(F.sum("total_spent"), lit(ranking.total)).alias("pct"),
            percent(max_by("so_far", "position"), lit(ranking.total)).alias(
                "cumulative_pct"
            ),
        )
    )


def build_winback_audience(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    as_of: date,
    min_orders: int = WINBACK_MIN_ORDERS,
    idle_days: int = WINBACK_IDLE_DAYS,
) -> DataFrame:
    """Return lapsed repeat buyers with an active account and email, plus top category by spend."""
    days_since_last_order = days_since(F.max("order_date"), as_of).alias(
        "days_since_last_order"
    )
    lapsed_buyers = (
        distinct_orders(orders)
        .groupBy("customer_id")
        .agg(days_since_last_order, count("*").alias("total_orders"))
        .filter(
            (col("total_orders") >= min_orders)
            & (col("days_since_last_order") > idle_days)
        )
    )
    reachable_customers = customers.filter("is_active AND contains(email, '@')").select(
        "customer_id", "email"
    )
    audience = materialise(
        reachable_customers.join(lapsed_buyers, "customer_id"), "audience"
    )

    audience_orders = lookup_join(orders, audience, "customer_id", "left_semi")
    lines = distinct_lines_with_orders(items, audience_orders, keys_from=orders)
    category_sort_key = when(isnotnull("category"), struct(-col("spent"), "category"))
    num_tasks = task_count(items)
    spend = (
        lookup_join(
            lines,
            _get_product_categories(products),
            "product_id",
            "left",
            keys_from=items,
            tasks=num_tasks,
        )
        .groupBy("customer_id", "category")
        .agg(total_amount("total_amount").alias("spent"))
        .groupBy("customer_id")
        .agg(
            total_amount("spent").alias("total_spent"),
            F.min(category_sort_key)["category"].alias("top_category"),
        )
    )
    return audience.join(spend, "customer_id", "left").fillna(0, ["total_spent"])


def _get_product_categories(products: DataFrame) -> DataFrame:
    return products.select("product_id", "category").dropna()
