"""Named queries that run the models on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import (
    AS_OF,
    FOUR_WEEK_CUTOFF,
    HALF_YEAR_CUTOFF,
    QUARTER_CUTOFF,
    SEED,
)
from tallyhouse.models import buyers, clusters, demand, loss_risk, recommendations
from tallyhouse.sources.shop import open_shop


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    groups: int = 4,
    seed: int = SEED,
) -> DataFrame:
    """Cluster buyers by recency, frequency and monetary value (RFM)."""
    shop = open_shop(spark, data_dir)
    return clusters.customer_clusters(
        shop.customers, shop.orders, shop.items, as_of, groups, seed
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = QUARTER_CUTOFF, end: date = AS_OF
) -> DataFrame:
    """Return each buyer's repeat purchase probability and actual outcome for the next quarter."""
    shop = open_shop(spark, data_dir)
    return buyers.predict_repeat_purchase(shop.customers, shop.orders, cutoff, end)


def customer_spend_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = QUARTER_CUTOFF, end: date = AS_OF
) -> DataFrame:
    """Return each buyer's predicted and actual spend for the next quarter."""
    shop = open_shop(spark, data_dir)
    return buyers.forecast_spend(shop.customers, shop.orders, shop.items, cutoff, end)


def order_loss_risk(
    spark: SparkSession, data_dir: str, cutoff: date = HALF_YEAR_CUTOFF
) -> DataFrame:
    """Return the cancellation or refund risk and the outcome for each order after the cutoff."""
    shop = open_shop(spark, data_dir)
    return loss_risk.predict_loss_risk(
        shop.orders, shop.items, shop.customers, shop.products, cutoff
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = QUARTER_CUTOFF,
    limit: int = 10,
    min_support: int = recommendations.MIN_SUPPORT,
    min_lift: float = recommendations.MIN_LIFT,
) -> DataFrame:
    """Recommend the top unpurchased products for each buyer, based on all buyers' purchases."""
    shop = open_shop(spark, data_dir)
    return recommendations.recommend(
        shop.customers,
        shop.orders,
        shop.items,
        shop.products,
        cutoff,
        limit,
        min_support,
        min_lift,
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FOUR_WEEK_CUTOFF, days: int = 28
) -> DataFrame:
    """Return forecast and actual daily units per category for the next four weeks."""
    shop = open_shop(spark, data_dir)
    return demand.forecast_demand(shop.items, shop.orders, shop.products, cutoff, days)
