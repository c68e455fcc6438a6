from datetime import date

import pytest

from tallyhouse.sources import schemas
from tallyhouse.sources.shop import open_shop
from tallyhouse.sources.stores import CsvStore, ParquetStore
from tallyhouse.synthetic import tables
from tallyhouse.synthetic.dataset import Sizes, generate_dataset, integrity_summary
from tests.support import get_executed_plan, make_records, rows_of, session

LEAP_DAY = date(2024, 2, 29)


def test_dataset_is_deterministic_regardless_of_partitioning(
    spark, shuffling, tmp_path, monkeypatch
):
    sizes = Sizes(50, 30, 200)
    backup = CsvStore(spark, tmp_path / "backup")
    first = generate_dataset(ParquetStore(spark, tmp_path), backup, sizes, 1, LEAP_DAY)
    first = {name: rows_of(df) for name, df in first.items()}
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 13)
    second = generate_dataset(
        ParquetStore(shuffling, tmp_path), None, sizes, 1, LEAP_DAY
    )
    for name in schemas.RAW_TABLES:
        assert rows_of(second[name]) == rows_of(backup.read(name)) == first[name]


def test_different_seeds_generate_different_rows(spark):
    first_rows, second_rows = (
        rows_of(tables.generate_products(spark, 20, seed, LEAP_DAY)) for seed in (1, 2)
    )
    assert not set(first_rows) & set(second_rows)


@pytest.mark.parametrize("prices, sizes", [([None], set()), ([9, None, 4], {1, 2})])
def test_items_per_order_are_capped_by_priced_product_count(
    spark, table, prices, sizes
):
    products_df = table(
        schemas.PRODUCTS, make_records("product_id price", *enumerate(prices))
    )
    items_df = tables.generate_order_items(
        spark.range(50).toDF("order_id"), products_df, seed=1
    )
    products_per_order_df = (
        items_df.select("order_id", "product_id").distinct().groupBy("order_id").count()
    )
    counts = [count for _, count in products_per_order_df.collect()]
    assert set(counts) == sizes and sum(counts) == items_df.count()


@pytest.mark.parametrize("count", [0, 1, 203])
def test_order_count_and_order_ids_generate_same_items(spark, count):
    products_df = tables.generate_products(spark, 20, 1, LEAP_DAY)
    ids_df = spark.range(tables.FIRST_ORDER_ID, tables.FIRST_ORDER_ID + count).toDF(
        "order_id"
    )
    from_count_df, from_ids_df = (
        tables.generate_order_items(orders, products_df, 1)
        for orders in (count, ids_df)
    )
    assert rows_of(from_count_df) == rows_of(from_ids_df)


@pytest.mark.parametrize(
    "threshold, join", [("10m", "BuildRight"), ("4k", "SortMergeJoin")]
)
def test_generated_items_are_never_broadcast(spark, threshold, join):
    isolated_spark = session(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold})
    products_df = tables.generate_products(isolated_spark, 2000, 1, LEAP_DAY)
    plan = get_executed_plan(tables.generate_order_items(100_000, products_df, 1))
    assert join in plan and "BuildLeft" not in plan


def test_generate_orders_requires_at_least_one_customer(table):
    with pytest.raises(ValueError, match="at least one customer"):
        tables.generate_orders(table(schemas.CUSTOMERS, []), 5, 1, LEAP_DAY)


def test_integrity_summary_counts_violations(spark, pocket):
    shop = open_shop(spark, pocket)
    invalid_tables = shop.raw_tables() | {
        schemas.CUSTOMERS: shop.customers.filter("customer_id != 1"),
        schemas.PRODUCTS: shop.products.union(shop.products.limit(3)),
    }
    assert integrity_summary(invalid_tables).first() == (5, 7, 5, 5, 101, 105, 3, 2, 1)
