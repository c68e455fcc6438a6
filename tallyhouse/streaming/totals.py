"""Running aggregates over a stream joined with a static table.

The static table is written once, partitioned by id range, so a batch reads only the ranges it needs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from tallyhouse.functions.money import safe_divide, total, total_amount
from tallyhouse.measures.customers import METRICS_SCHEMA, customer_metrics
from tallyhouse.measures.orders import (
    distinct_lines_by_order,
    distinct_orders,
    compute_order_totals,
)
from tallyhouse.measures.products import catalogue_profit, product_sales
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.reports.panels import kpis
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.schemas import AMOUNT, DATE, DOUBLE, LONG, schema_of
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.stores import ParquetStore
from tallyhouse.streaming.runner import Job

KPIS = "kpis"
DAILY_SCHEMA = schema_of(
    order_date=DATE, line_count=LONG, units_sold=LONG, revenue=AMOUNT
)
PROFIT_SCHEMA = schema_of(
    product_id=LONG, revenue=AMOUNT, units_sold=LONG, profit=AMOUNT
)
KPI_SCHEMA = schema_of(
    total_customers=LONG,
    total_orders=LONG,
    total_revenue=AMOUNT,
    avg_order_value=DOUBLE,
    completed_orders=LONG,
)

_LINE = ("order_item_id", "quantity", "total_amount")


def keep_daily_revenue(
    items: DataFrame, orders: DataFrame, home: str, interval: str | None = None
) -> DataFrame:
    """Maintain line count, units and revenue per order date from a stream of order lines.

    Late-arriving lines update their date's totals. Each batch is aggregated by order before the
    join with order dates, so a very large order contributes one row and cannot skew the join.
    """
    job = Job(items.sparkSession, home, interval)
    daily_revenue = job.table("daily_revenue", DAILY_SCHEMA, "order_date")
    order_dates = _store_static_table(
        distinct_orders(orders.select("order_id", "order_date").dropna())
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        order_totals = batch_df.groupBy("order_id").agg(
            count("*").alias("line_count"),
            total("quantity").alias("units_sold"),
            total_amount("total_amount").alias("revenue"),
        )
        totals_with_date = order_totals.join(
            order_dates.read(near=batch_df), "order_id"
        )
        daily_revenue.upsert(
            daily_revenue.combined_with(
                totals_with_date, *_sums(*DAILY_SCHEMA.names[1:])
            ),
            batch_id,
        )

    job.run_without_copies(
        items.select("order_id", *_LINE), ["order_item_id"], upsert_batch
    )
    return daily_revenue.read()


def keep_product_profit(
    items: DataFrame, products: DataFrame, home: str, interval: str | None = None
) -> DataFrame:
    """Maintain revenue, units and profit per known product from a stream of order lines.

    Costs are joined after aggregation, so a best seller contributes one row to the join.
    """
    job = Job(items.sparkSession, home, interval)
    profits = job.table("product_profit", PROFIT_SCHEMA, "product_id")
    costs = _store_static_table(products.select("product_id", "cost"))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales = profits.combined_with(
            product_sales(batch_df), *_sums("revenue", "units_sold")
        )
        sales_with_cost = sales.join(costs.read(near=batch_df), "product_id")
        profits.upsert(
            sales_with_cost.withColumn("profit", catalogue_profit()), batch_id
        )

    job.run_without_copies(
        items.select("product_id", *_LINE), ["order_item_id"], upsert_batch
    )
    return profits.read()


def keep_customer_metrics(
    orders: DataFrame, items: DataFrame, home: str, interval: str | None = None
) -> DataFrame:
    """Maintain each customer's order count, spend and first/last order date from an order stream."""
    job = Job(orders.sparkSession, home, interval)
    metrics = job.table("customer_metrics", METRICS_SCHEMA, "customer_id")
    with_order_totals = _make_order_pricer(items)
    date_aggs = [
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
    ]

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_metrics = customer_metrics(with_order_totals(batch_df))
        sum_aggs = _sums("total_orders", "total_spent")
        metrics.upsert(
            metrics.combined_with(batch_metrics, *sum_aggs, *date_aggs), batch_id
        )

    order_stream = orders.select("order_id", "customer_id", "order_date")
    job.run_without_copies(order_stream, ["order_id"], upsert_batch)
    return metrics.read()


def keep_kpis(
    orders: DataFrame, items: DataFrame, home: str, interval: str | None = None
) -> DataFrame:
    """Maintain the five KPIs from an order stream and publish them after each batch.

    Distinct counts are not additive, so customer ids are stored and each batch counts only new ones.
    """
    job = Job(orders.sparkSession, home, interval)
    buyers = job.table("buyers", schema_of(customer_id=LONG), "customer_id")
    running_kpis = job.table("running_kpis", KPI_SCHEMA)
    with_order_totals = _make_order_pricer(items)

    def merge_kpis(partial_kpis: DataFrame) -> DataFrame:
        avg_order_value = zeroifnull(safe_divide("total_revenue", "total_orders"))
        totals = partial_kpis.agg(*_sums(*KPI_SCHEMA.names))
        return totals.withColumn("avg_order_value", avg_order_value).to(KPI_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        known_buyers = buyers.read(near=batch_df)
        new_buyers = (
            batch_df.select("customer_id")
            .distinct()
            .join(known_buyers, "customer_id", "left_anti")
        )
        new_buyer_count = new_buyers.agg(count("*")).scalar()
        batch_kpis = kpis(with_order_totals(batch_df)).withColumn(
            "total_customers", new_buyer_count
        )
        running_kpis.replace(
            merge_kpis(batch_kpis.unionByName(running_kpis.read())), batch_id
        )
        buyers.upsert(new_buyers, batch_id)
        ParquetStore(orders.sparkSession, home).write(KPIS, running_kpis.read())

    order_stream = orders.select("order_id", "customer_id", "status").fillna(
        0, ["customer_id"]
    )
    job.run_without_copies(order_stream, ["order_id"], process_batch)
    return merge_kpis(running_kpis.read())


def _sums(*columns: str) -> list[Column]:
    return [total(column).alias(column) for column in columns]


def _store_static_table(df: DataFrame) -> KeyedTable:
    """Store ``df`` range-partitioned on its first column, which must be unique."""
    spark = df.sparkSession
    table = KeyedTable(
        spark, scratch_path(spark, "fixed-side"), df.schema, df.columns[:1]
    )
    table.replace(df)
    return table


def _make_order_pricer(items: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that left-joins distinct orders to the totals of their deduplicated lines."""
    hot_keys = find_hot_keys(items, "order_id")
    totals = compute_order_totals(distinct_lines_by_order(items, hot_keys), hot_keys)
    totals_table = _store_static_table(totals.select("order_id", "total_amount"))
    return lambda orders: orders.join(
        totals_table.read(near=orders), "order_id", "left"
    )
