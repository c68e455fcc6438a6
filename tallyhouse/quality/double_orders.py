"""Detect duplicate orders submitted under different ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, xxhash64

from tallyhouse.measures.orders import (
    distinct_lines,
    distinct_lines_by_order,
    distinct_orders_copartitioned,
)
from tallyhouse.operators.skew import lookup_join, task_count
from tallyhouse.sources.scratch import materialise

_SUBMISSION_KEY = ["customer_id", "order_date", "line_count", "basket"]


def find_duplicate_submissions(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders that duplicate an earlier customer, date and basket, with the original's id.

    A basket is the multiset of an order's (product, quantity) pairs. Candidates are matched on line
    count and a sum of line hashes, which aggregates in any order and across tasks, so no basket is
    ever collected. They are then verified line by line to rule out hash collisions, and those that
    fail are compared again among themselves.
    """
    line = struct("product_id", "quantity").alias("line")
    fingerprint = F.sum(xxhash64(line).cast("decimal(28,0)")).alias("basket")
    by_order = distinct_lines_by_order(items).groupBy("order_id")
    baskets = by_order.agg(count("*").alias("line_count"), fingerprint)
    headers = orders.select("order_id", "customer_id", "order_date").dropna()
    submissions = distinct_orders_copartitioned(headers, items).join(
        baskets, "order_id"
    )
    candidates = _with_first_submission(materialise(submissions, "orders"))
    candidate_items = lookup_join(
        items, candidates, "order_id", "left_semi", tasks=task_count(items)
    )
    line_counts = materialise(
        distinct_lines(candidate_items).groupBy("order_id", line).count(),
        "suspect-lines",
    )

    confirmed = candidates.limit(0)
    while not candidates.isEmpty():
        candidate_lines = lookup_join(
            line_counts, candidates.select("order_id", "original_order_id"), "order_id"
        )
        original_lines = line_counts.withColumnRenamed("order_id", "original_order_id")
        unmatched_lines = lookup_join(
            candidate_lines, original_lines, original_lines.columns, "left_anti"
        )
        unmatched_ids = materialise(
            unmatched_lines.select("order_id").distinct(), "refuted"
        )
        confirmed = confirmed.unionByName(
            candidates.join(unmatched_ids, "order_id", "left_anti")
        )
        candidates = _with_first_submission(
            candidates.drop("original_order_id").join(unmatched_ids, "order_id")
        )
    return confirmed.filter("order_id > original_order_id").select(
        "order_id", "original_order_id", "customer_id", "order_date", "line_count"
    )


def _with_first_submission(submissions: DataFrame) -> DataFrame:
    """Return submissions that share a key, with the group's lowest id as ``original_order_id``."""
    duplicate_keys = (
        submissions.groupBy(_SUBMISSION_KEY)
        .agg(F.min("order_id").alias("original_order_id"), count("*").alias("times"))
        .filter("times > 1")
    )
    return materialise(
        lookup_join(submissions, duplicate_keys.drop("times"), _SUBMISSION_KEY),
        "suspects",
    )
