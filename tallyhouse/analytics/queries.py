"""Named analytics queries that run against a directory of source tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    audiences,
    baskets,
    catalogue,
    discounts,
    fulfilment,
    identity,
    pricing,
    retention,
    revenue,
    sketches,
)
from tallyhouse.defaults import AS_OF, QUARTER_ENDS
from tallyhouse.measures.orders import with_totals
from tallyhouse.sources.shop import open_shop
from tallyhouse.sources.stores import output_store


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar day, with moving averages and a year-to-date total."""
    return revenue.compute_revenue_trend(_load_orders_with_totals(spark, data_dir))


def revenue_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue, flagging anomalies against the baseline for that day of the week."""
    return revenue.flag_revenue_anomalies(_load_orders_with_totals(spark, data_dir))


def monthly_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue net of cancellations and refunds, with MoM and YoY growth."""
    return revenue.compute_monthly_net_revenue(
        _load_orders_with_totals(spark, data_dir)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and cumulative revenue per buyer, by month of first order."""
    shop = open_shop(spark, data_dir)
    return retention.compute_cohort_retention(shop.customers, shop.orders, shop.items)


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's first purchases, repeat purchases and those without a known buyer."""
    shop = open_shop(spark, data_dir)
    return retention.compute_new_vs_returning(shop.customers, shop.orders, shop.items)


def purchase_gaps(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each repeat buyer's days between purchases and whether the next one is overdue."""
    shop = open_shop(spark, data_dir)
    return retention.compute_purchase_gaps(shop.customers, shop.orders, as_of)


def rolling_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct buyer counts per day and over trailing 7- and 30-day windows."""
    return retention.count_rolling_buyers(open_shop(spark, data_dir).orders)


def rfm_migration(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = QUARTER_ENDS
) -> DataFrame:
    """Count customers per RFM segment transition between consecutive quarter ends."""
    shop = open_shop(spark, data_dir)
    return audiences.compute_segment_migration(shop.customers, shop.orders, dates)


def revenue_by_state_and_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, buyer share, and total and median spend by state and tier."""
    customers = open_shop(spark, data_dir).customers
    return audiences.compute_spend_by_state_and_tier(
        customers, _load_orders_with_totals(spark, data_dir)
    )


def winback_audience(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    min_orders: int = audiences.WINBACK_MIN_ORDERS,
    idle_days: int = audiences.WINBACK_IDLE_DAYS,
) -> DataFrame:
    """Return contactable lapsed repeat buyers with their top category by spend."""
    shop = open_shop(spark, data_dir)
    return audiences.build_winback_audience(
        shop.customers,
        shop.orders,
        shop.items,
        shop.products,
        as_of,
        min_orders,
        idle_days,
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by a shared email or phone."""
    return identity.resolve_identities(open_shop(spark, data_dir).customers)


def buyer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each buyer's RFM metrics, score and segment across their linked accounts."""
    customers = open_shop(spark, data_dir).customers
    return identity.compute_buyer_rfm_scores(
        customers, _load_orders_with_totals(spark, data_dir), as_of
    )


def customer_spend_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer decile's share of total spend, where decile 1 spends the most."""
    customers = open_shop(spark, data_dir).customers
    return audiences.compute_spend_deciles(
        customers, _load_orders_with_totals(spark, data_dir)
    )


def category_profit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, units, profit and margin by sub-category, category and grand total."""
    shop = open_shop(spark, data_dir)
    return catalogue.compute_category_rollup(shop.products, shop.items)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative share."""
    shop = open_shop(spark, data_dir)
    return catalogue.assign_abc_classes(shop.products, shop.items)


def top_products_per_category(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top products by revenue for each category and month."""
    shop = open_shop(spark, data_dir)
    return catalogue.get_monthly_best_sellers(
        shop.items, shop.orders, shop.products, limit
    )


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare suppliers on revenue, profit, refund rate and customer rating."""
    shop = open_shop(spark, data_dir)
    return catalogue.build_supplier_scorecard(shop.products, shop.items, shop.orders)


def stock_cover(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each product's stock value and days of cover at its recent sales rate."""
    shop = open_shop(spark, data_dir)
    return catalogue.compute_stock_cover(shop.products, shop.items, shop.orders, as_of)


def profit_at_historic_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit per product using the cost in effect on each order date."""
    shop = open_shop(spark, data_dir)
    return pricing.compute_profit_at_historic_cost(
        shop.items, shop.orders, shop.products, shop.price_changes
    )


def mispriced_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose unit price differs from the list price on the order date."""
    shop = open_shop(spark, data_dir)
    return pricing.find_mispriced_lines(shop.items, shop.orders, shop.price_changes)


def price_change_impact(
    spark: SparkSession, data_dir: str, days: int = pricing.IMPACT_DAYS
) -> DataFrame:
    """Return each list price change with the units sold in the four weeks before and after."""
    shop = open_shop(spark, data_dir)
    return pricing.compute_price_change_impact(
        shop.items, shop.orders, shop.price_changes, days
    )


def category_revenue_bridge(
    spark: SparkSession, data_dir: str, year: int = AS_OF.year
) -> DataFrame:
    """Break down each category's YoY revenue change by volume, price, new and dropped products."""
    shop = open_shop(spark, data_dir)
    return pricing.compute_revenue_bridge(shop.items, shop.orders, shop.products, year)


def discount_band_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discount amount, profit and loss-making lines per category and discount band."""
    shop = open_shop(spark, data_dir)
    return discounts.compute_profit_by_band(shop.items, shop.products)


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress order line quantity on discount for each sub-category."""
    shop = open_shop(spark, data_dir)
    return discounts.fit_discount_response(shop.items, shop.products)


def product_pair_rules(
    spark: SparkSession, data_dir: str, min_orders: int = baskets.MIN_RULE_ORDERS
) -> DataFrame:
    """Return association rules for product pairs, with confidence and lift."""
    return baskets.compute_association_rules(
        baskets.build_order_baskets(open_shop(spark, data_dir).items), min_orders
    )


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = baskets.MIN_BUNDLE_ORDERS,
    max_size: int = baskets.MAX_BUNDLE_SIZE,
) -> DataFrame:
    """Find frequent itemsets as candidates for product bundles."""
    items = open_shop(spark, data_dir).items
    return baskets.find_frequent_itemsets(
        baskets.build_order_baskets(items), min_orders, max_size
    )


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return baskets.compute_centrality(
        baskets.build_order_baskets(open_shop(spark, data_dir).items)
    )


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of co-purchased products, regardless of category."""
    return baskets.detect_product_communities(
        baskets.build_order_baskets(open_shop(spark, data_dir).items)
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order status transition counts and the time spent in the previous status."""
    return fulfilment.compute_status_transitions(open_shop(spark, data_dir).updates)


def delivery_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery lead times by customer state and month against the five-day standard."""
    shop = open_shop(spark, data_dir)
    return fulfilment.compute_lead_times(shop.orders, shop.customers)


def approx_buyer_counts(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Store daily buyer sketches and use only those to estimate buyers over longer periods."""
    daily_sketches = sketches.daily_buyer_sketches(open_shop(spark, data_dir).orders)
    stored_sketches = output_store(spark, destination).publish(
        sketches.DAILY_BUYERS, daily_sketches
    )
    return sketches.estimate_buyers_by_period(stored_sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of order value per payment method."""
    return sketches.estimate_order_value_quantiles(
        _load_orders_with_totals(spark, data_dir)
    )


def approx_heavy_products(
    spark: SparkSession, data_dir: str, share: float = sketches.HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find heavy-hitter products in the order lines without counting every product."""
    return sketches.find_heavy_hitter_products(open_shop(spark, data_dir).items, share)


def _load_orders_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = open_shop(spark, data_dir)
    return with_totals(shop.orders, shop.items)
