"""Market basket analysis. A basket is the set of distinct products in an order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, size

from tallyhouse.functions.money import safe_divide
from tallyhouse.operators.graphs import communities, page_rank
from tallyhouse.operators.itemsets import Baskets
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import materialise

# Minimum support, in baskets, for an association rule, a bundle and a graph edge.
MIN_RULE_ORDERS = 3
MIN_BUNDLE_ORDERS = 10
MIN_EDGE_ORDERS = 2
MAX_BUNDLE_SIZE = 4


def build_order_baskets(items: DataFrame) -> Baskets:
    return Baskets(items, "order_id", "product_id")


def compute_association_rules(
    baskets: Baskets, min_orders: int = MIN_RULE_ORDERS
) -> DataFrame:
    """Compute confidence in both directions and lift for each frequent product pair."""
    pairs = materialise(baskets.pair_counts(min_orders), "product-pairs")
    product_counts = materialise(baskets.item_counts(), "product-counts")
    rules = pairs
    for side in ("a", "b"):
        rules = lookup_join(
            rules, product_counts.toDF(side, f"with_{side}"), side, keys_from=pairs
        )
    return rules.select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        col("baskets").alias("pair_orders"),
        safe_divide("baskets", "with_a").alias("confidence_ab"),
        safe_divide("baskets", "with_b").alias("confidence_ba"),
        safe_divide(safe_divide("baskets", "with_a") * baskets.count(), "with_b").alias(
            "lift"
        ),
    )


def find_frequent_itemsets(
    baskets: Baskets,
    min_orders: int = MIN_BUNDLE_ORDERS,
    max_size: int = MAX_BUNDLE_SIZE,
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` products that occur in at least ``min_orders`` orders."""
    return baskets.frequent_sets(min_orders, max_size).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("order_count"),
    )


def build_product_graph(
    baskets: Baskets, min_orders: int = MIN_EDGE_ORDERS
) -> DataFrame:
    """Build co-purchase edges between products ``a`` and ``b``, weighted by shared basket count."""
    return baskets.pair_counts(min_orders).withColumnRenamed("baskets", "weight")


def compute_centrality(baskets: Baskets) -> DataFrame:
    """Compute each product's degree and PageRank in the co-purchase graph."""
    return page_rank(build_product_graph(baskets)).withColumnRenamed(
        "node", "product_id"
    )


def detect_product_communities(baskets: Baskets) -> DataFrame:
    """Assign each product to a community in the co-purchase graph, regardless of category."""
    return communities(build_product_graph(baskets)).selectExpr(
        "node AS product_id",
        "neighbours",
        "community AS community_id",
        "size AS community_size",
    )
