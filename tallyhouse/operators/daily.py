"""Daily time series operators. Series length depends on the date range, not on order volume."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    date_add,
    explode,
    isnull,
    last,
    sequence,
    struct,
)

from tallyhouse.functions.literals import array_literal
from tallyhouse.operators.skew import deal, task_count
from tallyhouse.sources.scratch import materialise


def days_spanned(df: DataFrame, date_col: str) -> DataFrame:
    """Build a date spine from the minimum to the maximum of ``date_col``, inclusive."""
    date_range = df.agg(sequence(F.min(date_col), F.max(date_col)).alias("days"))
    return date_range.select(explode("days").alias(date_col))


def fill_calendar(daily: DataFrame, date_col: str) -> DataFrame:
    """Return one row per date, filling gaps in the series with zeros."""
    daily = materialise(daily, "daily")
    return days_spanned(daily, date_col).join(daily, date_col, "left").fillna(0)


def explode_lags(daily: DataFrame, date_col: str, lags: Iterable[int]) -> DataFrame:
    """Replicate each row for each ``lag`` in ``lags``, shifting its date forward that many days.

    Grouping the result by ``date_col`` gives trailing aggregates without an unpartitioned window.
    """
    lagged = daily.withColumn("lag", explode(array_literal(lags, "int")))
    return lagged.withColumn(date_col, date_add(date_col, "lag"))


def as_of_join(left: DataFrame, right: DataFrame, key: str, date_col: str) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row with the same key on or before its date.

    Both inputs must be unique on ``key`` and ``date_col``, so the date range bounds rows per key.
    They are unioned and forward-filled, which avoids a per-key cross join. The added columns are
    null before a key's first ``right`` row and for rows with a null date.
    """
    # Wrap the values in a struct so that ``ignorenulls`` doesn't replace nulls with older values.
    payload = struct(
        *(name for name in right.columns if name not in (key, date_col))
    ).alias("_entry")
    window = (
        Window.partitionBy(key)
        .orderBy(asc_nulls_first(date_col), isnull("_entry"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    combined = left.unionByName(
        right.select(key, date_col, payload), allowMissingColumns=True
    )
    return (
        deal(combined, task_count(combined), key)
        .withColumn("_latest", last("_entry", ignorenulls=True).over(window))
        .filter("_entry IS NULL")
        .select(*left.columns, "_latest.*")
    )
