"""Lag and row repetition for sequences that may be too long for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, explode, floor, lag, least, lit, sequence

from tallyhouse.operators.ranking import Ranking
from tallyhouse.operators.skew import HotKeys

BLOCK_ROWS = 10_000


def with_lag(
    table: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add the previous row's ``value_col`` as ``output_col``, partitioned by ``hot_keys.columns``.

    Ordinary keys use a plain window. Rows with hot keys are numbered and split into blocks,
    and each block gets a temporary copy of the previous block's last row.
    """

    def lag_within(*block_cols: str) -> Column:
        return lag(value_col).over(
            Window.partitionBy(*hot_keys.columns, *block_cols).orderBy(*order_by)
        )

    if not hot_keys:
        return table.withColumn(output_col, lag_within())

    ranking = Ranking(table.filter(hot_keys.match()), *hot_keys.columns, *order_by)
    row_block = floor((ranking.position - 1) / block_rows)
    next_row_block = floor(ranking.position / block_rows)
    blocked = ranking.select(
        "*",
        row_block.alias("_own"),
        explode(sequence(row_block, next_row_block)).alias("_block"),
    )
    hot_rows = blocked.withColumn(output_col, lag_within("_block")).filter(
        "_block = _own"
    )
    ordinary_rows = table.filter(~hot_keys.match()).withColumn(output_col, lag_within())
    return ordinary_rows.unionByName(hot_rows.drop("_own", "_block"))


def repeat_rows(
    table: DataFrame, count_col: str, output_col: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Repeat each row with ``output_col`` from 1 to ``count_col``, in blocks spread over tasks."""
    repeat_count = col(count_col).cast("long")
    block_starts = sequence(lit(1), repeat_count, lit(block_rows))
    numbers = sequence("_start", least(col("_start") + (block_rows - 1), repeat_count))
    blocks = table.filter(repeat_count > 0).withColumn("_start", explode(block_starts))
    return (
        blocks.repartition(*blocks.columns)
        .withColumn(output_col, explode(numbers))
        .drop("_start")
    )
