"""Order change data capture (CDC) feed. Each row is a full after-image and may arrive late."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

# Sort key that orders changes by event time, regardless of arrival order.
VERSION_COLUMNS = ("changed_at", "update_id")


def version() -> Column:
    """Return a sortable version struct that is greater for later changes."""
    return struct(*VERSION_COLUMNS)


def latest_updates(updates: DataFrame, *columns: str) -> DataFrame:
    """Return the version and ``columns`` of each order's latest update. Supports streaming input."""
    latest = F.max(struct(*VERSION_COLUMNS, *columns)).alias("latest")
    return updates.groupBy("order_id").agg(latest).select("order_id", "latest.*")
