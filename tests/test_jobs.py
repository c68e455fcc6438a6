"""Tests for scheduled job output after reruns, failures, and late or duplicate input."""

from datetime import date
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc

from tallyhouse.measures import star
from tallyhouse.measures.orders import with_totals
from tallyhouse.plans import incremental, subset
from tallyhouse.plans.erasure import Erasure
from tallyhouse.quality import archive, cleaning, lines
from tallyhouse.sources import schemas
from tallyhouse.sources.shop import open_shop
from tallyhouse.sources.stores import CsvStore, ParquetStore
from tallyhouse.synthetic.queries import generate_dataset
from tests.shops import CSV_RECORDS
from tests.support import (
    data_dir,
    opened_rows,
    planned_scans,
    make_records,
    rows_of,
    write_shop,
)

UPDATE_COLUMNS = (
    "update_id changed_at is_deleted order_id customer_id order_date status"
)

# Three update batches for the small shop. Once all are merged, order 101 belongs to customer 5,
# 102 is deleted, 103 is reinserted after a delete, and 106 is new. Order 999 never existed.
UPDATE_BATCHES = [
    [
        (1, "2024-02-01", False, 101, 2, "2024-01-30", "Shipped"),
        (2, "2024-02-03", True, 102, None, None, None),
    ],
    [
        (3, "2024-02-02", False, 102, 6, "2024-01-01", "Shipped"),
        (4, "2024-02-02", True, 103, None, None, None),
        (5, "2024-02-02", True, 999, None, None, None),
    ],
    [
        (6, "2024-02-01", False, 101, 5, "2023-05-05", None),
        (7, "2024-02-04", False, 103, 2, "2024-01-29", "Completed"),
        (8, "2024-02-04", False, 106, None, "2024-02-04", "Processing"),
    ],
]


@pytest.mark.parametrize("order", list(permutations(range(3)))[::5])
def test_fact_merge_is_order_independent_and_idempotent(
    spark, table, pocket, tmp_path, order
):
    shop = open_shop(spark, pocket)
    facts = incremental.OrderFacts(spark, tmp_path)
    facts.start(shop.orders, shop.items)
    for batch_index in (*order, order[0]):
        updates = table(
            schemas.ORDER_UPDATES,
            make_records(UPDATE_COLUMNS, *UPDATE_BATCHES[batch_index]),
        )
        facts.merge(updates)
    assert rows_of(
        facts.read(), "order_id", "customer_id", "status", "total_amount"
    ) == [
        (101, 5, None, 194),
        (103, 2, "Completed", 45),
        (104, 3, "Completed", 0),
        (105, 4, "Refunded", 0),
        (106, 0, "Processing", 0),
    ]


def test_customer_totals_recover_from_partially_applied_batch(
    spark, table, pocket, tmp_path
):
    shop = open_shop(spark, pocket)
    totals = incremental.CustomerTotals(spark, tmp_path)
    totals.start(shop.customers, shop.orders, shop.items)

    def merge_batch(batch_index: int) -> None:
        updates = table(
            schemas.ORDER_UPDATES,
            make_records(UPDATE_COLUMNS, *UPDATE_BATCHES[batch_index]),
        )
        totals.merge(updates)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(totals.table, "upsert", lambda *_: 1 / 0)
        merge_batch(1)
    for batch_index in (2, 0, 1):
        merge_batch(batch_index)
    assert rows_of(
        totals.read(), "customer_id", "total_orders", "total_spent", "last_order"
    ) == [
        (1, 0, 0, None),
        (2, 1, 45, date(2024, 1, 29)),
        (3, 1, 0, date(2024, 1, 15)),
        (4, 1, 0, date(2021, 1, 31)),
        (5, 1, 194, date(2023, 5, 5)),
        (6, 0, 0, None),
    ]


def test_single_update_reads_few_stored_rows_and_no_order_items(
    ranged, table, long, tmp_path
):
    shop = open_shop(ranged, long)
    totals = incremental.CustomerTotals(ranged, tmp_path)
    totals.start(shop.customers, shop.orders, shop.items)
    update_rows = make_records(
        UPDATE_COLUMNS, (1, "2026-01-01", False, 5, 1500, "2024-01-01", "Shipped")
    )
    with opened_rows() as row_counts:
        totals.merge(table(schemas.ORDER_UPDATES, update_rows))
    assert sum(row_counts.values()) < 6000 / 10
    assert rows_of(totals.read().filter("total_orders != 1")) == [
        (5, 0, 0, None, None),
        (1500, 2, 10, date(2024, 1, 1), date(2025, 1, 1)),
    ]


def test_late_lines_are_counted_exactly_once_after_failure_and_replay(
    spark, pocket, tmp_path
):
    shop = open_shop(spark, pocket)
    totals = incremental.SalesTotals(spark, tmp_path)
    totals.start(shop.orders, shop.products, shop.items.filter("order_item_id = 1"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(totals.counted, "upsert", lambda *_: 1 / 0)
        totals.merge(shop.items.filter("order_item_id = 5"))
    totals.merge(shop.items.filter("order_item_id < 4"))
    totals.merge(shop.items)
    rebuilt_tables = [
        star.fact_orders(with_totals(shop.orders, shop.items)),
        star.dim_products(shop.products, shop.items),
    ]
    assert list(map(rows_of, totals.read().values())) == list(
        map(rows_of, rebuilt_tables)
    )


@pytest.fixture
def late_shop(tmp_path):
    """Write two batches of late-arriving order items with duplicates, nulls and orphaned keys."""
    return write_shop(
        tmp_path / "source",
        shop_orders=make_records("order_id", (10,), (10,), (11,), (12,)),
        shop_products=make_records("product_id cost", (7, 1), (8, None)),
        shop_order_items=make_records(
            "order_item_id order_id product_id quantity total_amount",
            *[(1, 10, 7, 1, 5), (2, 10, 7, 2, 3)] * 2,
            (3, 11, None, None, None),
            (4, 99, 8, 1, 4),
            (None, 10, 7, 1, 1),
        ),
        order_arrivals=make_records(
            "order_id received_at", (10, "2025-01-01"), (11, None)
        ),
        line_arrivals=make_records(
            "order_item_id received_at",
            (2, "2025-01-02"),
            (3, "2025-01-08"),
            (4, "2025-01-09"),
        ),
    )


@pytest.mark.parametrize("kind", [ParquetStore, CsvStore])
def test_erasure_rewrites_each_table_once_and_leaves_no_copy(
    shuffling, pocket, tmp_path, kind
):
    store = kind(shuffling, tmp_path)
    table_names = [schemas.CUSTOMERS, schemas.ORDERS]
    store.publish_all(ParquetStore(shuffling, pocket).read_all(table_names))
    erasure = Erasure(shuffling.range(1, 3).toDF("customer_id"), {store: table_names})
    with planned_scans() as scans:
        erasure.apply()
    # Orders may contain duplicates, so they are scanned a second time to detect hot keys.
    assert [scans.of(name) for name in table_names] == [1, 2]
    reader = shuffling.read.format(kind.EXTENSION).option("header", True)
    assert all(
        reader.load(f"{store.path(name)}.spare").isEmpty() for name in table_names
    )


def test_erasure_preserves_edge_case_rows_and_is_idempotent(shuffling, tmp_path):
    # The cities and addresses are synthetic.
    source = write_shop(
        tmp_path / "source",
        shop_customers=make_records(
            "customer_id city", (1, "A"), (1, "B"), (2, ""), (None, "C")
        ),
        shop_orders=make_records(
            "order_id customer_id shipping_address",
            *[(11, 2, "D Road")] * 2,
            (12, None, ""),
            (13, 1, None),
            (None, 1, "E Road"),
        ),
        order_updates=make_records(
            "update_id order_id customer_id", (1, 11, 1), (2, 12, None)
        ),
    )
    store = ParquetStore(shuffling, tmp_path / "stored")
    table_names = [schemas.CUSTOMERS, schemas.ORDERS, schemas.ORDER_UPDATES]
    store.publish_all(ParquetStore(shuffling, source).read_all(table_names))
    accounts = shuffling.sql("VALUES (1), (1), (NULL), (99)").toDF("customer_id")
    Erasure(accounts, {store: [schemas.CUSTOMERS]}).apply()
    erasure = Erasure(accounts, {store: table_names})
    for _ in range(2):
        erasure.apply()
        assert rows_of(erasure.audit(store)) == [
            (schemas.ORDER_UPDATES, 1, 1, True, 0),
            (schemas.ORDER_UPDATES, 2, 1, False, 0),
            (schemas.CUSTOMERS, None, 1, False, 1),
            (schemas.CUSTOMERS, 1, 2, True, 0),
            (schemas.CUSTOMERS, 2, 1, False, 1),
            (schemas.ORDERS, None, 1, False, 1),
            (schemas.ORDERS, 11, 2, True, 0),
            (schemas.ORDERS, 12, 1, False, 1),
            (schemas.ORDERS, 13, 1, True, 0),
        ]


def test_cleaning_applies_only_logged_corrections_and_is_idempotent(
    spark, awkward, tmp_path
):
    source = ParquetStore(spark, awkward)
    cleaned_store = ParquetStore(spark, tmp_path / "once")
    correction_log = cleaning.clean_raw_tables(source, cleaned_store)[
        cleaning.CORRECTIONS
    ].filter("column_name != '*'")
    corrections = {tuple(row[:3]): row.new_value for row in correction_log.collect()}
    for name, df in source.read_all(schemas.RAW_TABLES).items():
        expected = {
            tuple(
                corrections.get((name, row[0], column), row[column])
                for column in df.columns
            )
            for row in df.distinct().collect()
        }
        assert sorted(map(str, rows_of(cleaned_store.read(name)))) == sorted(
            map(str, expected)
        )
    second_run = cleaning.clean_raw_tables(
        cleaned_store, ParquetStore(spark, tmp_path / "twice")
    )
    assert second_run[cleaning.CORRECTIONS].isEmpty()


def test_subset_is_deterministic_and_includes_referenced_products(spark, tmp_path):
    shop = open_shop(spark, data_dir("sf0.001"))
    tables = subset.write_subset(shop, ParquetStore(spark, tmp_path), one_in=10, seed=1)
    assert all(df.schema == schemas.SCHEMAS[name] for name, df in tables.items())
    referenced_products = shop.products.join(
        tables[schemas.ORDER_ITEMS], "product_id", "left_semi"
    )
    assert rows_of(tables[schemas.PRODUCTS]) == rows_of(referenced_products)
    shuffled = shop.customers.repartition(5).sortWithinPartitions(desc("email"))
    sampled_customers = rows_of(tables[schemas.CUSTOMERS])
    assert sampled_customers == rows_of(subset.sample_customers(shuffled, 10, seed=1))
    assert sampled_customers != rows_of(subset.sample_customers(shuffled, 10, seed=2))


def test_every_line_is_accepted_or_quarantined_exactly_once_after_rerun(
    spark, tmp_path
):
    shop = open_shop(spark, data_dir("sf0.001"))
    store = ParquetStore(spark, tmp_path)
    for _ in range(2):
        outputs = lines.validate_lines(shop.items, shop.orders, shop.products, store)
    all_lines = outputs[lines.ACCEPTED].union(
        outputs[lines.QUARANTINED].select(shop.items.columns)
    )
    assert rows_of(all_lines) == rows_of(shop.items.distinct())


def test_malformed_records_are_quarantined_with_raw_text(spark, awkward, tmp_path):
    source = open_shop(spark, awkward).csv_records
    store = ParquetStore(spark, tmp_path)
    for _ in range(2):
        outputs = archive.restore_orders(source, store)
    malformed = [
        ("orders.csv", text) for text, is_valid in CSV_RECORDS.items() if not is_valid
    ]
    assert rows_of(outputs[archive.QUARANTINED], "file_name", "record_text") == sorted(
        malformed * 2
    )
    restored = (
        outputs[archive.RESTORED].drop("record_id").filter("order_id < 4").distinct()
    )
    assert rows_of(restored) == [
        (-7, None, None, None, 'say "hi"', None, None, True),
        (
            1,
            2,
            date(2022, 1, 31),
            "Completed",
            "1 Road, Town",
            "UPI",
            date(2022, 2, 5),
            False,
        ),
        (3, None, date(2024, 2, 29), " Shipped ", "back\\slash\\", '"', None, True),
    ]
