"""Alerts for orders that are stuck in processing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from tallyhouse.functions.dates import to_epoch_micros
from tallyhouse.labels import PROCESSING
from tallyhouse.measures.updates import VERSION_COLUMNS, version
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.schemas import LONG, TIMESTAMP_NTZ, schema_of
from tallyhouse.sources.scratch import briefly_staged
from tallyhouse.streaming.runner import Job

STALLED_HOURS = 48
ALERT_SCHEMA = schema_of(
    order_id=LONG, processing_since=TIMESTAMP_NTZ, resolved_at=TIMESTAMP_NTZ
)

_DEADLINES = schema_of(deadline=LONG, order_id=LONG)


def keep_stalled_orders(
    updates: DataFrame,
    home: str,
    interval: str | None = None,
    hours: float = STALLED_HOURS,
) -> DataFrame:
    """Maintain alerts for orders that are, or were, in processing for more than ``hours``.

    The current time is the maximum event time seen. A late update can move either end of a
    processing interval, so changes that may still affect it are stored by order, and open intervals
    by deadline. Each batch re-evaluates only the orders it contains and those whose deadline it
    passes.
    """
    job = Job(updates.sparkSession, home, interval)
    timeout_micros = round(hours * 3600e6)
    # Null for changes with no status information, which only advance event time.
    in_processing = ~col("is_deleted") & (col("status") == PROCESSING)
    changes_df = updates.select(
        "order_id", *VERSION_COLUMNS, in_processing.alias("in_processing")
    )
    history = job.table("status_changes", changes_df.schema, "order_id", "update_id")
    deadlines = job.table("deadlines", _DEADLINES, *_DEADLINES.names)
    event_clock = job.table("clock", schema_of(changed_at=TIMESTAMP_NTZ))
    alerts = job.table("stalled_orders", ALERT_SCHEMA, "order_id")

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        previous_time = _latest(event_clock.read())
        times_df = batch_df.select("changed_at").union(event_clock.read())
        event_clock.replace(
            times_df.agg(F.max("changed_at").alias("changed_at")).dropna(), batch_id
        )
        now = _latest(event_clock.read())
        if now is None:
            return
        expired_df = deadlines.between(
            now if previous_time is None else previous_time, now
        ).select("order_id")
        history_df = history.matching(batch_df.select("order_id").union(expired_df))
        with briefly_staged(batch_df.dropna().distinct(), "new-changes") as new_df:
            intervals_df = processing_intervals(new_df.union(history_df))
            intervals_df = intervals_df.withColumn(
                "deadline", to_epoch_micros("processing_since") + timeout_micros
            )
            on_time = coalesce(to_epoch_micros("resolved_at"), lit(now)) <= col(
                "deadline"
            )
            with briefly_staged(intervals_df, "stays") as intervals_df:
                joined_df = lookup_join(new_df, intervals_df, "order_id", "left")
                history.upsert(joined_df.filter(_may_affect_interval()), batch_id)
                deadlines.upsert(
                    intervals_df.filter(on_time & isnull("resolved_at")), batch_id
                )
                alerts.upsert(intervals_df, batch_id, delete_when=on_time)

    job.run(changes_df, update_alerts)
    return alerts.read()


def processing_intervals(changes_df: DataFrame) -> DataFrame:
    """For each order that entered processing, return its first entry and next exit times."""
    entries_df = (
        changes_df.filter("in_processing")
        .groupBy("order_id")
        .agg(F.min(version()).alias("entered"))
    )
    # Every entry matches at least its own change record, so an inner join keeps unresolved orders.
    exit_time = when(
        ~col("in_processing") & (version() > col("entered")), col("changed_at")
    )
    return (
        lookup_join(changes_df, entries_df, "order_id")
        .groupBy("order_id", col("entered.changed_at").alias("processing_since"))
        .agg(F.min(exit_time).alias("resolved_at"))
    )


def _may_affect_interval() -> Column:
    """Return a predicate for changes that could still affect a processing interval.

    Both bounds only ever move earlier, so an entry or exit after its bound can be ignored.
    """
    bound = expr("if(in_processing, processing_since, resolved_at)")
    return coalesce(col("changed_at") <= bound, lit(True))


def _latest(clock_df: DataFrame) -> int | None:
    return max(
        (ts for (ts,) in clock_df.select(to_epoch_micros("changed_at")).take(1)),
        default=None,
    )
