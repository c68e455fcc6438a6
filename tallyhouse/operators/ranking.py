"""Exact row numbers, running totals and medians over tables and groups of any size.

A window over a whole table, or over one large group, runs in a single task. Here the rows are
range-partitioned instead. Each partition is numbered independently and offset by the row count of
the preceding partitions. Range boundaries come from a sample, so the sorted table is materialised:
counting and numbering must see the same partitions.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.functions.literals import array_literal
from tallyhouse.functions.money import safe_divide
from tallyhouse.operators.skew import is_small, lookup_join
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialise

_RANGE = "_range"
_INDEX = "_index"
# The lower 33 bits of ``monotonically_increasing_id`` are the 0-based row index in a partition.
_INDEX_MASK = 2**33 - 1


def _sort_into_ranges(table: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    partitioned = table.repartitionByRange(
        shuffle_partitions(table.sparkSession), *order_by
    )
    index = monotonically_increasing_id().bitwiseAND(_INDEX_MASK)
    position_cols = {_RANGE: spark_partition_id(), _INDEX: index}
    return materialise(
        partitioned.sortWithinPartitions(*order_by).withColumns(position_cols), "sorted"
    )


class Ranking:
    """A globally sorted table, whose last sort key should be unique.

    ``select`` takes the table's own columns and ``position``. ``size`` is the number of rows, and
    ``total`` the sum of ``weight``, a numeric column without nulls. Only one summary row per
    partition is collected to the driver.
    """

    def __init__(
        self, table: DataFrame, *order_by: Column | str, weight: str | None = None
    ):
        self._rows = _sort_into_ranges(table, order_by)
        self._weight = col(weight) if weight else lit(0)
        summary = self._rows.groupBy(_RANGE).agg(
            F.count("*"), F.sum(self._weight).alias("total")
        )
        self._total_type = summary.schema["total"].dataType.simpleString()
        stats_by_id = {
            range_id: (size, total) for range_id, size, total in summary.collect()
        }
        range_stats = [
            stats_by_id.get(range_id, (0, 0))
            for range_id in range(max(stats_by_id, default=0) + 1)
        ]
        *self._rows_before, self.size = accumulate(
            (size for size, _ in range_stats), initial=0
        )
        *self._total_before, self.total = accumulate(
            (total for _, total in range_stats), initial=0
        )

    @property
    def position(self) -> Column:
        """The 1-based global row number."""
        return get(array_literal(self._rows_before, "bigint"), _RANGE) + col(_INDEX) + 1

    def select(self, *columns: Column | str) -> DataFrame:
        return self._rows.select(*columns).drop(_RANGE, _INDEX)

    def with_running_total(self, output_col: str) -> DataFrame:
        """Add ``position``, and the inclusive running total of the weight as ``output_col``."""
        running_window = (
            Window.partitionBy(_RANGE)
            .orderBy(_INDEX)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        offset = get(array_literal(self._total_before, self._total_type), _RANGE)
        new_cols = {
            "position": self.position,
            output_col: offset + F.sum(self._weight).over(running_window),
        }
        # One task per range; hash partitioning so few ids would put several ranges in some tasks.
        by_range = self._rows.repartitionById(
            shuffle_partitions(self._rows.sparkSession), _RANGE
        )
        return by_range.withColumns(new_cols).drop(_RANGE, _INDEX)


class Histogram:
    """Finds the rows at a few sorted positions from bucket counts, avoiding a full sort.

    Rows are ordered by ``value``, a low-cardinality column without nulls, and then by the unique
    integer ``key``. ``size`` is the number of rows.
    """

    def __init__(self, table: DataFrame, value: str, key: str):
        self._rows = table.select(col(value).alias("value"), col(key).alias("key"))
        self._cells = self._count(self._rows, lit(None))
        self.size = sum(count for *_, count in self._cells)

    def at(self, position: int) -> tuple:
        """Return the value and key at a 1-based position. Each pass resolves 16 more key bits."""
        buckets = self._cells
        while True:
            cumulative_counts = list(accumulate(count for *_, count in buckets))
            index = bisect_left(cumulative_counts, position)
            value, low, high, count = buckets[index]
            if position == cumulative_counts[index]:
                return value, high
            position -= cumulative_counts[index] - count
            bucket_rows = self._rows.filter(
                (col("value") == value) & col("key").between(low, high)
            )
            buckets = self._count(
                bucket_rows, shiftright("key", max((high - low).bit_length() - 16, 0))
            )

    @staticmethod
    def _count(df: DataFrame, bucket: Column) -> list[tuple]:
        grouped = df.groupBy("value", bucket.alias("part"))
        return sorted(
            grouped.agg(F.min("key"), F.max("key"), F.count("*")).drop("part").collect()
        )


def rank_within(
    table: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    Null is a group value like any other. A large group spans many ranges, and so many tasks.
    """
    sorted_rows = _sort_into_ranges(table, [*group_by, *order_by])
    group_window = Window.partitionBy(*group_by)
    cumulative_count = F.sum("_rows").over(group_window.orderBy(_RANGE))
    run_key = struct(_RANGE, *group_by).alias("_run")
    run_offsets = (
        sorted_rows.groupBy(_RANGE, *group_by)
        .agg(F.count("*").alias("_rows"), F.max(_INDEX).alias("_last"))
        .select(
            run_key,
            (cumulative_count - col("_last")).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    if not is_small(run_offsets):
        # Spark's size estimate ignores the aggregation. The actual size usually allows a broadcast.
        run_offsets = materialise(run_offsets, "runs")
    with_offsets = lookup_join(
        sorted_rows.select(_INDEX, *table.columns, run_key), run_offsets, "_run"
    )
    position = (col(_INDEX) + col("_shift")).alias("position")
    return with_offsets.select(*table.columns, position, "group_size")


def top_within(
    table: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``position``.

    Spark applies the group limit before the shuffle, so large groups do not cause skew.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return table.withColumn("position", position).filter(col("position") <= limit)


def ranked_median(value: str) -> Column:
    """Return an exact median aggregate for rows that ``rank_within`` ordered by ``value``.

    Spark's own ``median`` keeps every distinct value of a group in the memory of one task.
    """
    offset = col("position") * 2 - col("group_size")
    middle = when(offset.between(0, 2), col(value))
    return safe_divide(F.sum(middle), F.count(middle))
