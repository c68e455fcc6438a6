"""Test that task counts for in-memory steps scale with the number of order items."""

import re

import pytest

from tallyhouse.operators.skew import TASK_BYTES, task_count
from tallyhouse.sources.schemas import ORDER_ITEMS, ORDERS
from tests.support import (
    session,
)

FIXED_SHUFFLE_PATTERN = re.compile(
    r"hashpartitioning\((\w+)#.*, (\d+)\), REPARTITION_BY_NUM"
)
SHUFFLE_PATTERN = re.compile(r"Exchange hashpartitioning\((.*), (\d+)\), [A-Z]")


def test_task_count_scales_with_largest_source_of_known_size(spark):
    isolated_spark = session(spark, {TASK_BYTES: "8000"})
    cores = spark.sparkContext.defaultParallelism
    small_df = isolated_spark.range(10)
    large_df = isolated_spark.range(5000 * cores)
    assert task_count(small_df) is None
    assert (
        task_count(large_df)
        == task_count(large_df.join(small_df, "id"))
        == 5 * cores + 1
    )
    assert (
        task_count(isolated_spark.createDataFrame(small_df.rdd, small_df.schema))
        is None
    )
