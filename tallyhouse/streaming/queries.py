"""Named queries that replay stored tables through the streaming jobs from the beginning.

Each job writes its checkpoint and tables to a scratch directory and returns its final table.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.schemas import ORDER_ITEMS, ORDER_UPDATES, ORDERS
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.shop import Shop, open_shop
from tallyhouse.streaming import alerts, changes, facts, ingest, totals
from tallyhouse.streaming.inbox import replay


def stream_ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate streamed orders, quarantining incomplete ones."""
    return _replay_job(open_shop(spark, data_dir), [ORDERS], ingest.ingest_orders)


def stream_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build order facts from streams of orders and order lines, regardless of arrival order."""
    return _replay_job(
        open_shop(spark, data_dir), [ORDERS, ORDER_ITEMS], facts.keep_fact_orders
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, units and revenue per day from a stream of order lines."""
    shop = open_shop(spark, data_dir)
    return _replay_job(
        shop, [ORDER_ITEMS], totals.keep_daily_revenue, orders=shop.orders
    )


def stream_product_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, units and profit per product from a stream of order lines."""
    shop = open_shop(spark, data_dir)
    return _replay_job(
        shop, [ORDER_ITEMS], totals.keep_product_profit, products=shop.products
    )


def stream_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, spend and first and last order per customer from an order stream."""
    shop = open_shop(spark, data_dir)
    return _replay_job(shop, [ORDERS], totals.keep_customer_metrics, items=shop.items)


def stream_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five KPIs incrementally from a stream of orders."""
    shop = open_shop(spark, data_dir)
    return _replay_job(shop, [ORDERS], totals.keep_kpis, items=shop.items)


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each updated order from an out-of-order change stream."""
    return _replay_job(
        open_shop(spark, data_dir), [ORDER_UPDATES], changes.keep_order_state
    )


def stream_status_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count updates, distinct orders and late updates per hour and status."""
    return _replay_job(
        open_shop(spark, data_dir), [ORDER_UPDATES], changes.keep_status_windows
    )


def stream_stalled_orders(
    spark: SparkSession, data_dir: str, hours: float = alerts.STALLED_HOURS
) -> DataFrame:
    """Detect orders stuck in processing, retracting alerts that late updates invalidate."""
    shop = open_shop(spark, data_dir)
    return _replay_job(shop, [ORDER_UPDATES], alerts.keep_stalled_orders, hours=hours)


def _replay_job(
    shop: Shop, table_names: Sequence[str], job: Callable[..., DataFrame], **job_kwargs
) -> DataFrame:
    folder = scratch_path(shop.store.spark, "replay")
    return replay(
        shop.store,
        table_names,
        folder,
        partial(job, home=f"{folder}/job", **job_kwargs),
    )
