"""Customer groups learned from recency, frequency and spend together."""

import logging
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tallyhouse.functions.dates import days_since
from tallyhouse.functions.literals import array_literal
from tallyhouse.measures.customers import customer_metrics
from tallyhouse.measures.orders import distinct_orders_with_totals
from tallyhouse.sources.scratch import materialise

log = logging.getLogger(__name__)

MEASURES = ("recency_days", "total_orders", "total_spent")
MAX_ITERATIONS = 500
# Iteration stops once no centre moves by more than this many standard deviations.
TOLERANCE = 0.01
POINTS_PER_TASK = 1_000_000


def customer_clusters(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    as_of: date,
    groups: int,
    seed: int,
) -> DataFrame:
    """Each buyer's measures and k-means ``cluster``, numbered from 0 by ascending mean spend.

    The measures are logged, so that a few huge accounts don't get a cluster each, and then
    standardised, so that none outweighs the others.
    """
    dated = distinct_orders_with_totals(orders.filter("order_date IS NOT NULL"), items)
    buyers = materialise(
        customer_metrics(dated)
        .join(customers, "customer_id", "left_semi")
        .withColumn("recency_days", days_since("last_order", as_of))
        .select("customer_id", *MEASURES),
        "buyers",
    )
    count, point = _standardise_features(buyers)
    if not count:
        return buyers.withColumn("cluster", lit(0))

    # Starting centres are drawn partition by partition. A layout that follows from the rows
    # alone therefore gives the same clusters on any cluster of machines.
    points = buyers.withColumn("features", point)
    laid_out = points.repartition(count // POINTS_PER_TASK + 4, "customer_id")
    k_means = KMeans(k=groups, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE)
    model = k_means.fit(laid_out.sortWithinPartitions("customer_id"))
    if model.summary.numIter >= MAX_ITERATIONS:
        log.warning("the clusters had not settled after %d rounds", MAX_ITERATIONS)
    assigned = model.transform(points)

    means = (
        assigned.groupBy("prediction").agg(avg("total_spent").alias("spend")).collect()
    )
    by_spend = [
        row.prediction for row in sorted(means, key=lambda r: (r.spend, r.prediction))
    ]
    cluster = array_position(array_literal(by_spend, "int"), col("prediction")) - 1
    return assigned.select(*buyers.columns, cluster.cast("int").alias("cluster"))


def _standardise_features(buyers: DataFrame) -> tuple[int, Column]:
    """The number of buyers, and the expression for a buyer's point."""
    logs = [log1p(greatest(name, lit(0))) for name in MEASURES]
    moments = [array(F.round(avg(log), 9), F.round(stddev_pop(log), 9)) for log in logs]
    count, *found = buyers.agg(F.count("*"), *moments).first()
    scaled = [
        (log - mean) / sd if sd else lit(0.0) for log, (mean, sd) in zip(logs, found)
    ]
    return count, array_to_vector(array(*scaled))
