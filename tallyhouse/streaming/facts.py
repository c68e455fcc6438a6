"""Build the order fact table from the order and order item streams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from tallyhouse.plans.incremental import OrderFacts
from tallyhouse.sources.schemas import FACT_ORDERS
from tallyhouse.streaming.runner import Job


def keep_fact_orders(
    orders: DataFrame, items: DataFrame, home: str, interval: str | None = None
) -> DataFrame:
    """Maintain one fact row per order, whether its lines arrive before or long after its header.

    The streams are unioned because a stream-stream join would keep every row of both sides in
    state. Each batch is aggregated by order and merged into the stored rows for those orders.
    """
    job = Job(orders.sparkSession, home, interval)
    facts = OrderFacts(orders.sparkSession, f"{home}/{FACT_ORDERS}")
    headers_df = orders.select(
        "order_id", "customer_id", "order_date", "status", "payment_method"
    )
    lines_df = items.select(
        "order_id", "order_item_id", "product_id", "quantity", "total_amount"
    )
    is_header = isnull("order_item_id")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        facts.table.undo(batch_id)
        facts.add(batch_df.filter(is_header), batch_df.filter(~is_header), batch_id)

    combined_df = headers_df.unionByName(lines_df, allowMissingColumns=True)
    job.run_without_copies(combined_df, ["order_item_id"], merge_batch)
    return facts.read()
