"""Edge case tests for the analytics, using inputs that can be verified by hand."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, expr, length, lit

from tallyhouse.analytics import (
    catalogue,
    discounts,
    fulfilment,
    pricing,
    queries,
    revenue,
    sketches,
)
from tallyhouse.quality.double_orders import find_duplicate_submissions
from tallyhouse.sources.schemas import (
    FACT_ORDERS,
    ORDER_ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PRICE_CHANGES,
    PRODUCTS,
)
from tallyhouse.sources.shop import open_shop
from tests.shops import SMALL_SHOP_AS_OF
from tests.support import make_records, rewrite_shop, rows_of, write_shop

ORDER_ITEM_COLUMNS = "order_item_id order_id product_id quantity total_amount"


def test_abc_classes_at_exact_revenue_share_thresholds(table):
    product_revenue = [(1, 80), (2, 15), (3, 5), (4, 0), (5, -9)]
    items = table(
        ORDER_ITEMS, make_records("product_id total_amount", *product_revenue)
    )
    products = table(
        PRODUCTS, [dict(product_id=product_id) for product_id, _ in product_revenue]
    )
    assert rows_of(catalogue.assign_abc_classes(products, items)) == [
        (1, 80, 1, 80.0, "A"),
        (2, 15, 2, 95.0, "B"),
        (3, 5, 3, 100.0, "C"),
    ]


def test_revenue_is_flagged_only_above_double_or_below_half_baseline(table):
    amounts = [100] * 56 + ["200.00", "200.01", "50.00", "49.99"]
    daily_revenue = [
        (date(2025, 1, 1) + timedelta(offset), amount)
        for offset, amount in enumerate(amounts)
    ]
    flagged = revenue.flag_revenue_anomalies(
        table(FACT_ORDERS, make_records("order_date total_amount", *daily_revenue))
    )
    assert [row[-1] for row in rows_of(flagged)] == ["normal", "high", "normal", "low"]


def test_historic_cost_applies_from_effective_date_without_skipping_nulls(table):
    order_dates = ["2025-01-01", "2025-02-01", "2025-03-05", None]
    orders = table(ORDERS, make_records("order_id order_date", *enumerate(order_dates)))
    items = table(
        ORDER_ITEMS,
        make_records(ORDER_ITEM_COLUMNS, *((n, n, 1, 10**n, 50_000) for n in range(4))),
    )
    change_rows = [
        (1, 1, "2025-02-01", 3),
        (2, 1, "2025-02-01", 2),
        (3, 1, "2025-03-01", None),
    ]
    changes = table(
        PRICE_CHANGES,
        make_records("change_id product_id effective_date cost", *change_rows),
    )
    products = table(PRODUCTS, [dict(product_id=1, cost=7)])
    result = pricing.compute_profit_at_historic_cost(items, orders, products, changes)
    assert rows_of(result) == [(1, 200_000, 1111, 3, 200_000 - 7727)]


def test_price_change_impact_skips_null_prices_and_counts_observed_days(table):
    order_dates = ["2025-01-01", "2025-01-10", "2025-01-11", "2025-02-20"]
    orders = table(ORDERS, make_records("order_id order_date", *enumerate(order_dates)))
    items = table(
        ORDER_ITEMS,
        make_records(ORDER_ITEM_COLUMNS, *((n, n, 1, 10**n, 0) for n in range(4))),
    )
    prices = [
        ("2024-01-01", 10),
        ("2024-06-01", None),
        ("2025-01-11", 12),
        ("2025-03-01", 9),
    ]
    change_rows = [(change_id, 1, *entry) for change_id, entry in enumerate(prices)]
    changes = table(
        PRICE_CHANGES,
        make_records("change_id product_id effective_date price", *change_rows),
    )
    assert rows_of(pricing.compute_price_change_impact(items, orders, changes)) == [
        (1, date(2025, 1, 11), 10, 12, 20.0, 11, 100, 10, 28),
        (1, date(2025, 3, 1), 12, 9, -25.0, 1000, 0, 20, 0),
    ]


def test_mispriced_lines_use_list_price_as_of_order_date(table):
    order_dates = ["2024-12-31", "2025-01-31", "2025-02-01"]
    orders = table(ORDERS, make_records("order_id order_date", *enumerate(order_dates)))
    item_rows = [(n, n, 1, 3, 30, 10) for n in range(3)]
    items = table(
        ORDER_ITEMS, make_records(f"{ORDER_ITEM_COLUMNS} unit_price", *item_rows)
    )
    change_rows = [(1, 1, "2025-01-01", 10), (2, 1, "2025-02-01", 8)]
    changes = table(
        PRICE_CHANGES,
        make_records("change_id product_id effective_date price", *change_rows),
    )
    result = pricing.find_mispriced_lines(items, orders, changes)
    assert rows_of(result, "order_item_id", "list_price", "overcharge") == [(2, 8, 6)]


def test_revenue_bridge_effects_reconcile_to_the_cent(table):
    orders = table(
        ORDERS,
        make_records("order_id order_date", (0, "2024-05-05"), (1, "2025-05-05")),
    )
    item_rows = [(0, 1, 3, 10), (1, 1, 4, 20), (0, 2, 1, 7), (1, 3, 1, 5)]
    items = table(
        ORDER_ITEMS,
        make_records(
            ORDER_ITEM_COLUMNS, *((n, *row) for n, row in enumerate(item_rows))
        ),
    )
    products = table(PRODUCTS, [dict(product_id=n, category="Toys") for n in (1, 2, 3)])
    assert rows_of(pricing.compute_revenue_bridge(items, orders, products, 2025)) == [
        ("Toys", 17, Decimal("3.33"), Decimal("6.67"), 5, -7, 25)
    ]


def test_category_rollup_returns_grand_total_for_empty_input(table):
    rollup = catalogue.compute_category_rollup(
        table(PRODUCTS, []), table(ORDER_ITEMS, [])
    )
    assert rows_of(rollup) == [(2, None, None, 0, 0, 0, 0, 0, 0.0)]


def test_baskets_match_as_multisets_and_preserve_null_positions(table):
    baskets = {
        1: [(7, 1), (7, 1), (8, 2)],
        2: [(8, 2), (7, 1), (7, 1)],
        3: [(7, 1), (8, 2), (8, 2)],
        4: [(7, 2), (7, 1), (8, 1)],
        5: [(None, 3)],
        6: [(3, None)],
        7: [(None, 3)],
        8: [(3, None)],
    }
    item_rows = [
        (order_id, *item, None)
        for order_id, basket in baskets.items()
        for item in basket
    ]
    items = table(
        ORDER_ITEMS,
        make_records(
            ORDER_ITEM_COLUMNS, *((n, *row) for n, row in enumerate(item_rows))
        ),
    )
    order_rows = [
        dict(order_id=order_id, customer_id=1, order_date="2025-01-01")
        for order_id in baskets
    ]
    duplicates = find_duplicate_submissions(table(ORDERS, order_rows), items)
    assert rows_of(duplicates, "order_id", "original_order_id") == [
        (2, 1),
        (7, 5),
        (8, 6),
    ]


def test_discount_regression_handles_zero_variance(table):
    sales = [
        (1, "0.1", 1),
        (1, "0.1", 3),
        (2, "0.1", 2),
        (2, "0.3", 2),
        (3, 0, 1),
        (3, "0.2", 2),
    ]
    columns = "order_item_id product_id discount_percent quantity"
    items = table(
        ORDER_ITEMS,
        make_records(columns, *((n, *sale) for n, sale in enumerate(sales))),
    )
    product_rows = [
        dict(product_id=n, category="Toys", sub_category=str(n)) for n in (1, 2, 3)
    ]
    fits = discounts.fit_discount_response(items, table(PRODUCTS, product_rows))
    assert [row[3:] for row in rows_of(fits)] == [
        (None, None, None),
        (0, 2, None),
        (5, 1, 1),
    ]


def test_status_duration_starts_at_first_update_in_that_status(table):
    updates = make_records(
        "update_id order_id changed_at is_deleted status",
        (1, 1, "2026-01-01 00:00", False, "Processing"),
        (2, 1, "2026-01-01 01:00", False, "Processing"),
        (3, 1, "2026-01-01 02:00", True, None),
        (5, 1, "2026-01-01 03:30", False, "Completed"),
        (4, 1, "2026-01-01 03:30", False, "Shipped"),
    )
    assert rows_of(
        fulfilment.compute_status_transitions(table(ORDER_UPDATES, updates * 2))
    ) == [
        ("Processing", "Shipped", 1, 3.5, 3.5),
        ("Shipped", "Completed", 1, 0.0, 0.0),
    ]


def test_daily_sketches_estimate_buyers_for_any_date_range(spark):
    order_date = date_add(lit(date(2025, 1, 1)), expr("int(id div 50000)")).alias(
        "order_date"
    )
    orders = spark.range(500_000).select(
        expr("id % 120000").alias("customer_id"), order_date
    )
    daily_sketches = sketches.daily_buyer_sketches(orders)
    assert daily_sketches.agg(F.max(length("sketch"))).first()[0] < 17_000
    for last_day, exact_count in [(1, 0), (3, 100_000), (9, 120_000)]:
        estimate = sketches.estimate_buyers_between(
            daily_sketches, date(2025, 1, 2), date(2025, 1, last_day)
        ).first()
        assert abs(estimate.buyers - exact_count) <= 0.03 * exact_count


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = (
        "CASE WHEN id % 1000 < 5 THEN -1 WHEN id % 1000 < 8 THEN -2 ELSE id END"
    )
    items = spark.range(1_000_000).selectExpr(f"{product_expr} AS product_id")
    ((product_id, estimated_lines, total_lines),) = sketches.find_heavy_hitter_products(
        items
    ).collect()
    assert (product_id, total_lines) == (-1, 1_000_000) and abs(
        estimated_lines - 5000
    ) <= 500


def test_no_heavy_hitters_when_all_product_ids_are_null(spark, tmp_path):
    shop = write_shop(tmp_path, shop_order_items=[dict(order_item_id=1, order_id=1)])
    assert (
        sketches.find_heavy_hitter_products(open_shop(spark, shop).items).collect()
        == []
    )


def test_four_buyers_fall_into_four_deciles_by_spend(spark, pocket):
    deciles = rows_of(queries.customer_spend_deciles(spark, pocket))
    assert [row[:3] for row in deciles] == [
        (1, 1, 294),
        (4, 1, 45),
        (7, 1, 0),
        (10, 1, 0),
    ]
    assert [row[-1] for row in deciles] == [29400 / 339, 100, 100, 100]


def test_linked_accounts_are_scored_as_one_buyer(spark, pocket, tmp_path):
    email_expr = "if(customer_id IN (2, 4), 'made-up@shop.test', NULL) AS email"
    customers_sql = f"SELECT * REPLACE ({email_expr}) FROM shop_customers"
    shop = rewrite_shop(pocket, tmp_path, shop_customers=customers_sql)
    assert rows_of(
        queries.buyer_rfm_scores(spark, shop, SMALL_SHOP_AS_OF).drop("rfm_segment")
    ) == [
        (1, 1, 1, 2, 294, 434),
        (2, 2, 1, 2, 45, 443),
        (3, 1, 16, 1, 0, 321),
        (5, 1, 999, 0, 0, 211),
        (6, 1, 999, 0, 0, 112),
    ]
