"""Individual dashboard panels exposed as named queries over a directory of source tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import AS_OF, REPORT_END, REPORT_START, REPORT_STATUSES
from tallyhouse.measures.customers import with_lifetime
from tallyhouse.measures.orders import filter_lines_by_order_id_range, with_totals
from tallyhouse.measures.star import dim_products, fact_orders
from tallyhouse.reports import cube
from tallyhouse.sources.scratch import materialise
from tallyhouse.sources.shop import open_shop


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs by month, status and payment method, with all subtotals."""
    shop = open_shop(spark, data_dir)
    return cube.dashboard_cube(fact_orders(with_totals(shop.orders, shop.items)))
