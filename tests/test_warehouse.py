"""Test the warehouse and its reports against manually calculated results."""

import pytest

from tallyhouse.measures import queries as measures
from tallyhouse.sources.schemas import RAW_TABLES, SCHEMAS
from tallyhouse.sources.stores import ParquetStore
from tests.support import (
    rows_of,
)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    return ParquetStore(spark, tmp_path_factory.mktemp("warehouse"))


def test_order_without_items_is_enriched_with_nulls(spark, pocket):
    totals = rows_of(
        measures.orders_enriched(spark, pocket), "total_amount", "item_count"
    )
    assert totals == [(None, None), (0, 1), (45, 1), (100, 1), (194, 2)]
