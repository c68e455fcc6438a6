"""Order fulfilment metrics: status transition times and delivery lead times."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, when

from tallyhouse.functions.dates import truncate_to_month, seconds_between
from tallyhouse.functions.money import safe_divide, total
from tallyhouse.labels import COMPLETED
from tallyhouse.measures.orders import STANDARD_DELIVERY_DAYS, distinct_orders
from tallyhouse.measures.updates import VERSION_COLUMNS
from tallyhouse.operators.ranking import rank_within, ranked_median
from tallyhouse.operators.sequences import with_lag
from tallyhouse.operators.skew import find_hot_keys, lookup_join

SECONDS_PER_HOUR = 3600


def compute_status_transitions(updates: DataFrame) -> DataFrame:
    """Count each status transition and compute the mean and median hours in the previous status.

    Consecutive updates with the same status are collapsed, so duplicates don't affect the result.
    """
    statuses = updates.filter("NOT is_deleted AND status IS NOT NULL").select(
        "order_id", *VERSION_COLUMNS, col("status").alias("to_status")
    )
    hot_keys = find_hot_keys(statuses, "order_id")
    if hot_keys:
        # Duplicate updates share a sort key, so they would all land in one range partition.
        statuses = statuses.distinct()
    status_changes = with_lag(
        statuses, hot_keys, VERSION_COLUMNS, "to_status", "from_status"
    ).filter("NOT from_status <=> to_status")
    transition_cols = ["from_status", "to_status"]
    elapsed_seconds = seconds_between(col("since"), col("changed_at")).alias("seconds")
    durations = (
        with_lag(status_changes, hot_keys, VERSION_COLUMNS, "changed_at", "since")
        .filter("from_status IS NOT NULL")
        .select(*transition_cols, elapsed_seconds, "update_id")
    )
    return (
        rank_within(durations, transition_cols, ["seconds", "update_id"])
        .groupBy(transition_cols)
        .agg(
            count("*").alias("transitions"),
            safe_divide(F.sum("seconds"), count("*") * SECONDS_PER_HOUR).alias(
                "mean_hours"
            ),
            (ranked_median("seconds") / SECONDS_PER_HOUR).alias("median_hours"),
        )
    )


def compute_lead_times(
    orders: DataFrame, customers: DataFrame, standard_days: int = STANDARD_DELIVERY_DAYS
) -> DataFrame:
    """Compute lead times and late deliveries for completed orders by customer state and month.

    Lead times are whole days, so a histogram gives exact percentiles without sorting orders.
    """
    delivered = orders.filter(
        (col("status") == COMPLETED) & expr("delivery_date >= order_date")
    )
    states = customers.select("customer_id", "state").dropna()
    window = Window.partitionBy("state", "order_month")
    histogram = (
        lookup_join(
            distinct_orders(delivered), states, "customer_id", keys_from=delivered
        )
        .groupBy(
            "state",
            truncate_to_month("order_date").alias("order_month"),
            datediff("delivery_date", "order_date").alias("days"),
        )
        .agg(count("*").alias("n"))
        .withColumns(
            {
                "upto": F.sum("n").over(window.orderBy("days")),
                "all": F.sum("n").over(window),
            }
        )
    )

    def compute_percentile(pct: int) -> Column:
        reaches_percentile = col("upto") * 100 >= col("all") * pct
        return F.min(when(reaches_percentile, col("days"))).alias(f"p{pct}_days")

    return histogram.groupBy("state", "order_month").agg(
        F.sum("n").alias("deliveries"),
        safe_divide(F.sum(col("days") * col("n")), F.sum("n")).alias("mean_days"),
        compute_percentile(50),
        compute_percentile(95),
        total(when(col("days") > standard_days, col("n"))).alias("late_deliveries"),
    )
