"""Test models for data leakage past the cutoff. Accuracy is tested with the other queries."""

import random
from datetime import date, timedelta

import pytest

from tallyhouse.models import buyers, queries, recommendations
from tallyhouse.operators.skew import tiled_join
from tallyhouse.sources.schemas import CUSTOMERS, FACT_ORDERS
from tests import properties
from tests.support import (
    assert_rows_equal,
    data_dir,
    connect_duckdb,
    rewrite_shop,
    rows_of,
    write_shop,
)

REASSIGN_CUSTOMERS_SQL = "if({later}, order_id % 50, customer_id) AS customer_id"
SHIFT_ORDER_DATES_SQL = "if({later}, order_date + 9, order_date) AS order_date"
CHANGE_OUTCOMES_SQL = "if({later} AND status IS NOT NULL, 'Refunded', status) AS status, NULL::DATE AS delivery_date"


@pytest.mark.parametrize(
    "query, cutoff, change, outcome",
    [
        (
            queries.repeat_purchase_model,
            "2025-09-30",
            REASSIGN_CUSTOMERS_SQL,
            "bought_again",
        ),
        (
            queries.customer_spend_forecast,
            "2025-09-30",
            REASSIGN_CUSTOMERS_SQL,
            "actual_spend",
        ),
        (queries.product_recommendations, "2025-09-30", REASSIGN_CUSTOMERS_SQL, ""),
        (queries.order_loss_risk, "2025-06-30", CHANGE_OUTCOMES_SQL, "is_lost"),
        (
            queries.category_demand_forecast,
            "2025-12-03",
            SHIFT_ORDER_DATES_SQL,
            "actual_units",
        ),
    ],
    ids=["repeat purchase", "spend", "recommendations", "loss risk", "demand"],
)
def test_predictions_ignore_post_cutoff_changes_and_row_order(
    spark, tmp_path, query, cutoff, change, outcome
):
    source_dir = data_dir("sf0.001")
    replace_expr = change.format(later=f"order_date > '{cutoff}'")
    modified_dir = rewrite_shop(
        source_dir,
        tmp_path,
        shop_orders=f"SELECT * REPLACE ({replace_expr}) FROM shop_orders ORDER BY hash(order_id)",
        shop_order_items="FROM shop_order_items ORDER BY hash(order_item_id)",
    )
    before, after = (
        rows_of(query(spark, folder).drop(outcome))
        for folder in (source_dir, modified_dir)
    )
    assert before
    assert_rows_equal(after, before)


def test_clusters_do_not_depend_on_partitioning(spark, shuffling):
    default_clusters, shuffled_clusters = (
        queries.customer_clusters(s, data_dir("sf0.001")) for s in (spark, shuffling)
    )
    assert rows_of(default_clusters) == rows_of(shuffled_clusters)


def test_demand_forecast_beats_mean_baseline_given_enough_demand(spark):
    rows = queries.category_demand_forecast(spark, data_dir("sf0.1")).collect()
    assert sum(row.actual_units for row in rows) >= 10_000
    properties.category_demand_forecast(
        rows, connect_duckdb(data_dir("sf0.1")), patterned=True
    )


def test_predicts_zero_probability_without_past_repeat_purchases(spark, pocket):
    probabilities = rows_of(queries.repeat_purchase_model(spark, pocket), "probability")
    assert probabilities == [(0.0,)] * 4


def test_every_complete_period_produces_training_examples(table):
    cutoff = date(2025, 1, 1)
    first_order_date = date(2025, 1, 1) - timedelta(125)
    order_rows = [
        dict(customer_id=1, order_date=first_order_date + timedelta(offset))
        for offset in (0, 6, 7, 126, 136)
    ]
    customers = table(CUSTOMERS, [dict(customer_id=1)])
    orders = table(FACT_ORDERS, order_rows)
    training_df, scoring_df = buyers.build_feature_snapshots(
        customers, orders, cutoff, cutoff + timedelta(10)
    )
    assert [count for _, count in rows_of(training_df, "seen_on", "next_orders")] == [
        2
    ] + [0] * 11
    assert rows_of(scoring_df, "orders", "next_orders") == [(3, 1)]


def test_recommendations_include_all_tied_co_purchased_products(spark, tmp_path):
    # Product 0 is bought with each of 1 to 60. Products 100 and up are more popular but sell alone.
    baskets = [[0, related_id] for related_id in range(1, 61)] * 3 + [
        [n] for n in range(100, 200)
    ] * 4
    item_rows = [
        (order_id, product_id)
        for order_id, basket in enumerate([[0], *baskets])
        for product_id in basket
    ]
    shop = write_shop(
        tmp_path,
        shop_customers=[dict(customer_id=0), dict(customer_id=1)],
        shop_products=[dict(product_id=product_id) for product_id in range(200)],
        shop_orders=[
            dict(
                order_id=order_id, customer_id=min(order_id, 1), order_date="2025-01-01"
            )
            for order_id in range(len(baskets) + 1)
        ],
        shop_order_items=[
            dict(order_item_id=item_id, order_id=order_id, product_id=product_id)
            for item_id, (order_id, product_id) in enumerate(item_rows)
        ],
    )
    recommended = queries.product_recommendations(spark, shop, limit=60).filter(
        "customer_id = 0"
    )
    assert rows_of(recommended, "product_id") == [
        (related_id,) for related_id in range(1, 61)
    ]


def write_basket_shop(folder, baskets: list[tuple[int, list[int]]]) -> str:
    """Write a shop dataset with one order per (customer ID, product IDs) pair."""
    item_rows = [
        (order_id, product_id)
        for order_id, (_, basket) in enumerate(baskets)
        for product_id in basket
    ]
    return write_shop(
        folder,
        shop_customers=[
            dict(customer_id=customer_id)
            for customer_id in {customer_id for customer_id, _ in baskets}
        ],
        shop_products=[
            dict(product_id=product_id)
            for product_id in {product_id for _, product_id in item_rows}
        ],
        shop_orders=[
            dict(order_id=order_id, customer_id=customer_id, order_date="2025-01-01")
            for order_id, (customer_id, _) in enumerate(baskets)
        ],
        shop_order_items=[
            dict(order_item_id=item_id, order_id=order_id, product_id=product_id)
            for item_id, (order_id, product_id) in enumerate(item_rows)
        ],
    )


def test_recommendations_limit_join_fan_out_for_best_seller(
    spark, tmp_path, monkeypatch
):
    # Each of 400 customers buys product 0 with a unique product; the first twelve do so more often.
    baskets = [(n, [0, n]) for n in range(1, 401) for _ in range(20 if n <= 12 else 3)]
    join_row_counts = []

    def join_and_count(*args):
        joined = tiled_join(*args)
        candidates = (
            joined.selectExpr("explode(offers)")
            if "offers" in joined.columns
            else joined
        )
        join_row_counts.append(candidates.count())
        return joined

    monkeypatch.setattr(recommendations, "tiled_join", join_and_count)
    recommended = queries.product_recommendations(
        spark, write_basket_shop(tmp_path, baskets), min_lift=1
    )
    assert rows_of(recommended.filter("customer_id = 400"), "product_id") == [
        (n,) for n in range(1, 11)
    ]
    assert sum(join_row_counts) < 400 * 400 / 10


def test_recommendations_do_not_depend_on_page_size(spark, tmp_path, monkeypatch):
    rng = random.Random(2)
    baskets = [
        (rng.randrange(250), rng.sample(range(40), rng.randint(1, 4)))
        for _ in range(400)
    ]
    shop = write_basket_shop(tmp_path, baskets)
    results = []
    for page_size, slice_size in ((40, 10**6), (1, 4)):
        monkeypatch.setattr(recommendations, "PAGE_ROWS", page_size)
        monkeypatch.setattr(recommendations, "OFFERS_PER_SLICE", slice_size)
        recommended = queries.product_recommendations(
            spark, shop, limit=3, min_support=2, min_lift=1
        )
        results.append(rows_of(recommended))
    assert results[0] and results[0] == results[1]
