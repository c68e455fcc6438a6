"""Streaming jobs for the order change feed, whose events can be late, duplicated or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from tallyhouse.functions.dates import truncate_to_hour, seconds_between
from tallyhouse.measures.updates import latest_updates
from tallyhouse.sources.schemas import LONG, TIMESTAMP_NTZ, STRING, schema_of
from tallyhouse.sources.scratch import briefly_staged
from tallyhouse.streaming.runner import Job

LATE_SECONDS = 300
WINDOW_SCHEMA = schema_of(
    window_start=TIMESTAMP_NTZ,
    status=STRING,
    update_count=LONG,
    order_count=LONG,
    late_updates=LONG,
)

_STATE_COLUMNS = (
    "is_deleted",
    "customer_id",
    "order_date",
    "status",
    "payment_method",
    "delivery_date",
)


def keep_order_state(
    updates: DataFrame, home: str, interval: str | None = None
) -> DataFrame:
    """Maintain the latest state of each order.

    Deletes are kept as tombstones, so an older update cannot restore a deleted order.
    """
    job = Job(updates.sparkSession, home, interval)
    state_df = latest_updates(updates, *_STATE_COLUMNS).select(
        "order_id", "update_id", "changed_at", *_STATE_COLUMNS
    )
    table = job.table("order_state", state_df.schema, "order_id")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with briefly_staged(batch_df, "changed-orders") as changed_df:
            table.upsert(changed_df, batch_id)

    job.run(state_df, upsert_batch)
    return table.read()


def keep_status_windows(
    updates: DataFrame,
    home: str,
    interval: str | None = None,
    late_seconds: int = LATE_SECONDS,
) -> DataFrame:
    """Maintain counts of updates, distinct orders and late updates per status and event-time hour.

    Each update is expanded into two rows, one keyed by update id and one by order id. After a
    single deduplication, plain counts give both the distinct updates and the distinct orders.
    """
    job = Job(updates.sparkSession, home, interval)
    group_keys = ["window_start", "status"]
    table = job.table("status_windows", WINDOW_SCHEMA, *group_keys)
    delay = seconds_between(col("changed_at"), col("received_at"))
    stacked_df = (
        updates.filter("NOT is_deleted AND status IS NOT NULL")
        .withColumn("is_late", delay > late_seconds)
        .select(
            expr("stack(2, update_id, false, is_late, order_id, true, false)").alias(
                "id", "is_order", "is_late"
            ),
            truncate_to_hour("changed_at").alias("window_start"),
            "status",
        )
    )

    def upsert_counts(deduplicated_df: DataFrame, batch_id: int) -> None:
        counts_df = deduplicated_df.groupBy(group_keys).agg(
            count_if(~col("is_order")).alias("update_count"),
            count_if("is_order").alias("order_count"),
            count_if("is_late").alias("late_updates"),
        )
        sums = [
            F.sum(name).alias(name)
            for name in counts_df.columns
            if name not in group_keys
        ]
        table.upsert(table.combined_with(counts_df, *sums), batch_id)

    job.run_without_copies(stacked_df, ["id", "is_order", *group_keys], upsert_counts)
    return table.read()
