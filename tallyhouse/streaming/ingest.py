"""Streaming ingestion of raw orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.sources.schemas import ORDERS
from tallyhouse.sources.stores import ParquetStore
from tallyhouse.streaming.runner import BatchLog, Job

QUARANTINED = "quarantined_orders"

_INCOMPLETE = "customer_id IS NULL OR order_date IS NULL OR status IS NULL"


def ingest_orders(
    orders: DataFrame, home: str, interval: str | None = None
) -> DataFrame:
    """Deduplicate orders and append them to the raw table, or to quarantine if incomplete.

    Returns the rows of both tables with a ``destination`` column.
    """
    spark = orders.sparkSession
    store = ParquetStore(spark, home)
    accepted = BatchLog(spark, store.path(ORDERS), orders.schema)
    quarantine = BatchLog(spark, store.path(QUARANTINED), orders.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted.append(batch_df.filter(f"NOT ({_INCOMPLETE})"), batch_id)
        quarantine.append(batch_df.filter(_INCOMPLETE), batch_id)

    Job(spark, home, interval).run_without_copies(orders, ["order_id"], write_batch)
    return (
        accepted.read()
        .withColumn("destination", lit("accepted"))
        .union(quarantine.read().withColumn("destination", lit("quarantine")))
        .drop("batch")
    )
