"""Property checks for queries with no single correct result: sketches, samples and models.

Each check is named after its query. It takes that query's rows and a DuckDB connection to the
same shop dataset, from which it computes exact reference values by brute force. Model accuracy
is only checked on datasets that contain real patterns (`patterned`).
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from statistics import fmean

import numpy as np
import pandas as pd

from tallyhouse.labels import CATEGORIES, SUB_CATEGORIES

YEAR_END = date(2025, 12, 31)

PRICED_ORDERS_SQL = """(
    SELECT o.*, coalesce(amount, 0) AS amount
    FROM (SELECT {0} * FROM shop_orders) o
    LEFT JOIN (SELECT order_id, sum(total_amount) AS amount
               FROM (SELECT {0} * FROM shop_order_items) GROUP BY order_id) USING (order_id)
)"""
ORDER_ROWS = PRICED_ORDERS_SQL.format("")
SINGLE_ORDERS = PRICED_ORDERS_SQL.format("DISTINCT")


def columns(rows, *names: str) -> list[tuple]:
    return sorted(tuple(row[name] for name in names) for row in rows)


def run_sql(conn, sql: str) -> list[tuple]:
    return sorted(conn.sql(sql).fetchall())


def assert_shares(values: list, shares: dict) -> None:
    """Assert that only the given values occur, each within five standard errors of its share."""
    counts, size = Counter(values), len(values)
    assert set(counts) <= set(shares)
    for value, share in shares.items():
        assert abs(counts[value] - size * share) <= 5 * math.sqrt(
            size * share * (1 - share)
        ), value


def assert_equal_shares(values: list, choices) -> None:
    assert_shares(values, dict.fromkeys(choices, 1 / len(choices)))


def assert_uniform(values: list, low, high) -> None:
    """Assert that values are in range, with a mean within five standard errors of the midpoint."""
    assert all(low <= value <= high for value in values)
    if values:
        normalized = [float((value - low) / (high - low)) for value in values]
        assert abs(fmean(normalized) - 0.5) <= 5 / math.sqrt(12 * len(values))


def area_under_roc(scores: list[float], labels: list[bool]) -> float:
    ranks = pd.Series(scores).rank()[labels]
    n_positive = sum(labels)
    return (ranks.sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(labels) - n_positive)
    )


def approx_buyer_counts(rows, conn, patterned):
    exact_counts = {}
    for grain in ("day", "month", "year", "all"):
        start = (
            "min(order_date)"
            if grain == "all"
            else f"date_trunc('{grain}', order_date)::DATE"
        )
        counts_sql = f"""SELECT {start}, count(DISTINCT customer_id) AS buyers FROM shop_orders
            WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
            GROUP BY ALL HAVING buyers > 0"""
        exact_counts |= {
            (grain, day): buyers for day, buyers in run_sql(conn, counts_sql)
        }
    assert columns(rows, "grain", "period_start") == sorted(exact_counts)
    for grain, day, buyers in rows:
        assert abs(buyers - exact_counts[grain, day]) <= max(
            2, 0.05 * exact_counts[grain, day]
        )


def approx_heavy_products(rows, conn, patterned):
    counts_sql = (
        "SELECT product_id, count(*) FROM shop_order_items WHERE product_id IS NOT NULL"
    )
    exact_counts = dict(run_sql(conn, f"{counts_sql} GROUP BY ALL"))
    total = sum(exact_counts.values())
    assert {p for p, lines in exact_counts.items() if lines >= 0.005 * total} <= {
        row[0] for row in rows
    }
    for product, lines, total_lines in rows:
        assert (
            exact_counts[product] >= 0.004 * total
            and abs(lines - exact_counts[product]) <= 0.001 * total
        )
        assert total_lines == total


def approx_order_value_quantiles(rows, conn, patterned):
    amounts_sql = f"""SELECT payment_method, list_sort(list(amount)) FROM {ORDER_ROWS}
        WHERE payment_method IS NOT NULL GROUP BY ALL"""
    amounts = dict(run_sql(conn, amounts_sql))
    expected_keys = [
        (method, percentile)
        for method in amounts
        for percentile in (25, 50, 75, 90, 99)
    ]
    assert columns(rows, "payment_method", "percentile") == expected_keys
    for method, percentile, count, value in rows:
        min_rank = bisect_left(amounts[method], value) + 1
        max_rank = bisect_right(amounts[method], value)
        tolerance = 0.005 * count + 1
        assert count == len(amounts[method]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def approx_rfm_scores(rows, conn, patterned):
    measures = ("days_since_last_order", "total_orders", "total_spent")
    expected_sql = f"""SELECT customer_id, coalesce(DATE '{YEAR_END}' - max(order_date), 999),
            count(order_id), coalesce(sum(amount), 0)
        FROM shop_customers LEFT JOIN {ORDER_ROWS} USING (customer_id) GROUP BY ALL"""
    assert columns(rows, "customer_id", *measures) == run_sql(conn, expected_sql)
    assert all(
        row.rfm_score == 100 * row.r_score + 10 * row.f_score + row.m_score
        for row in rows
    )
    quartile_columns = zip(
        *((5 - row.r_score, row.f_score, row.m_score) for row in rows)
    )
    for measure, quartiles in zip(measures, quartile_columns):
        values = [row[measure] for row in rows]
        sorted_values = sorted(values)
        tolerance = 0.01 * len(rows) + 1
        for boundary in (1, 2, 3):
            cutoff = max(
                value
                for value, quartile in zip(values, quartiles)
                if quartile <= boundary
            )
            assert [value > cutoff for value in values] == [
                q > boundary for q in quartiles
            ]
            min_rank = bisect_left(sorted_values, cutoff) + 1
            max_rank = bisect_right(sorted_values, cutoff)
            assert (
                min_rank - tolerance <= boundary * len(rows) / 4 <= max_rank + tolerance
            )


def sample_customer_subset(rows, conn, patterned):
    population = conn.sql("""SELECT customer_id, customer_segment,
               (SELECT count(*) FROM shop_orders o WHERE o.customer_id = c.customer_id),
               (SELECT count(*) FROM shop_order_items
                JOIN (SELECT DISTINCT * FROM shop_orders) o USING (order_id)
                WHERE o.customer_id = c.customer_id)
           FROM shop_customers c""").fetchall()
    assert len(set(rows)) == len(rows) and set(rows) <= set(population)
    sample_sizes = {
        segment: -(-size // 10)
        for segment, size in Counter(row[1] for row in population).items()
    }
    assert Counter(row.customer_segment for row in rows) == sample_sizes
    ranks = {row[0]: rank for rank, row in enumerate(sorted(population))}
    assert_equal_shares(
        [4 * ranks[row.customer_id] // len(ranks) for row in rows], range(4)
    )


def generate_customers(rows, conn, patterned):
    ((n_customers,),) = run_sql(conn, "SELECT count(*) FROM shop_customers")
    assert sorted(row.customer_id for row in rows) == list(range(1, n_customers + 1))
    for row in rows:
        assert None not in row and row.first_name and row.last_name and row.city
        assert (
            re.fullmatch(r"[^@]+@example\.(com|net|org)", row.email)
            and len(row.phone) <= 15
        )
        assert re.fullmatch("[A-Z]{2} [0-9]{5}", f"{row.state} {row.zip_code}")
    assert len({row.last_name for row in rows}) >= n_customers / 2
    assert_uniform([row.signup_date for row in rows], date(2022, 12, 31), YEAR_END)
    segments = {"Premium": 0.1, "Gold": 0.2, "Silver": 0.3, "Bronze": 0.4}
    flags = {True: 0.8, False: 0.2}
    joint_shares = {
        (segment, flag): segments[segment] * flags[flag]
        for segment in segments
        for flag in flags
    }
    assert_shares([(row.customer_segment, row.is_active) for row in rows], joint_shares)


def generate_products(rows, conn, patterned):
    ((n_products,),) = run_sql(conn, "SELECT count(*) FROM shop_products")
    assert sorted(row.product_id for row in rows) == list(range(1, n_products + 1))
    assert all(None not in row and row.product_name and row.supplier for row in rows)
    assert_equal_shares([row.category for row in rows], CATEGORIES)
    assert_equal_shares([row.sub_category for row in rows], SUB_CATEGORIES)
    assert_uniform([float(row.cost / row.price) for row in rows], 0.399, 0.801)
    ranges = dict(
        price=(5, 5000),
        stock_quantity=(0, 999),
        rating=(1, 5),
        review_count=(0, 499),
        created_at=(date(2023, 12, 31), YEAR_END),
    )
    for name, bounds in ranges.items():
        assert_uniform([row[name] for row in rows], *bounds)


def generate_orders(rows, conn, patterned):
    ((n_orders,),) = run_sql(conn, "SELECT count(*) FROM shop_orders")
    assert sorted(row.order_id for row in rows) == list(
        range(100000, 100000 + n_orders)
    )
    for row in rows:
        expected_delivery = (
            row.order_date + timedelta(5) if row.status == "Completed" else None
        )
        assert row.delivery_date == expected_delivery
        assert ", " in row.shipping_address and "\n" not in row.shipping_address
    quartiles_sql = (
        "SELECT customer_id, ntile(4) OVER (ORDER BY customer_id) FROM shop_customers"
    )
    quartiles = dict(run_sql(conn, quartiles_sql))
    assert_equal_shares([quartiles[row.customer_id] for row in rows], range(1, 5))
    assert_uniform([row.order_date for row in rows], date(2024, 12, 31), YEAR_END)
    statuses = dict(
        Completed=0.6, Shipped=0.2, Processing=0.1, Cancelled=0.05, Refunded=0.05
    )
    methods = {
        "Credit Card": 0.3,
        "Debit Card": 0.25,
        "UPI": 0.2,
        "Net Banking": 0.15,
        "COD": 0.1,
    }
    assert_shares([row.status for row in rows], statuses)
    assert_shares([row.payment_method for row in rows], methods)
    assert_shares([row.is_gift for row in rows], {True: 0.05, False: 0.95})


def generate_order_items(rows, conn, patterned):
    prices = dict(
        run_sql(
            conn, "SELECT product_id, price FROM shop_products WHERE price IS NOT NULL"
        )
    )
    rows = sorted(rows)
    assert [row.order_item_id for row in rows] == list(range(1, len(rows) + 1))
    assert [row.order_id for row in rows] == sorted(row.order_id for row in rows)
    assert len({(row.order_id, row.product_id) for row in rows}) == len(rows)
    items_per_order = Counter((row.order_id,) for row in rows)
    assert sorted(items_per_order) == run_sql(
        conn, "SELECT DISTINCT order_id FROM shop_orders"
    )
    for row in rows:
        unrounded_amount = row.quantity * row.unit_price * (1 - row.discount_percent)
        assert row.total_amount == unrounded_amount.quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        assert row.unit_price == prices[row.product_id]
    assert_equal_shares(list(items_per_order.values()), range(1, 6))
    assert_equal_shares([row.quantity for row in rows], range(1, 4))
    assert_uniform([row.discount_percent for row in rows], 0, Decimal("0.30"))
    if prices:
        assert_equal_shares([row.product_id for row in rows], prices)


def generate_dataset(rows, conn, patterned):
    tables = ("shop_customers", "shop_products", "shop_orders")
    row_counts = [
        run_sql(conn, f"SELECT count(*) FROM {name}")[0][0] for name in tables
    ]
    (summary,) = rows
    assert list(summary[:3]) == row_counts and summary[6:] == (0, 0, 0)
    assert abs(summary.line_rows - 3 * row_counts[2]) <= 5 * math.sqrt(
        2 * row_counts[2]
    )
    assert summary[4:6] == (
        (100000, 99999 + row_counts[2]) if row_counts[2] else (None, None)
    )


def product_communities(rows, conn, patterned):
    edges = run_sql(
        conn,
        """WITH baskets AS (SELECT DISTINCT order_id, product_id FROM shop_order_items)
           SELECT a.product_id, b.product_id, count(*) AS weight FROM baskets a JOIN baskets b
           ON a.order_id = b.order_id AND a.product_id <> b.product_id
           GROUP BY ALL HAVING weight >= 2""",
    )
    degrees = Counter(node for node, _, _ in edges)
    assert columns(rows, "product_id", "neighbours") == sorted(degrees.items())
    community_ids = {row.product_id: row.community_id for row in rows}
    members = defaultdict(list)
    for product, community in community_ids.items():
        members[community].append(product)
    for row in rows:
        assert row[2:] == (
            min(members[row.community_id]),
            len(members[row.community_id]),
        )
    if patterned:
        volumes, internal_weight = Counter(), 0
        for node, neighbour, weight in edges:
            volumes[community_ids[node]] += weight
            internal_weight += weight * (
                community_ids[node] == community_ids[neighbour]
            )
        total_weight = volumes.total()
        assert (
            internal_weight / total_weight
            - sum((volume / total_weight) ** 2 for volume in volumes.values())
            >= 0.3
        )


def customer_clusters(rows, conn, patterned):
    measures = ["recency_days", "total_orders", "total_spent"]
    expected_sql = f"""SELECT customer_id, DATE '{YEAR_END}' - max(order_date), count(*), sum(amount)
        FROM shop_customers JOIN {SINGLE_ORDERS} USING (customer_id)
        WHERE order_date IS NOT NULL GROUP BY ALL"""
    assert columns(rows, "customer_id", *measures) == run_sql(conn, expected_sql)
    if not rows:
        return
    features = np.array([[float(row[name]) for name in measures] for row in rows])
    log_features = np.log1p(features.clip(0))
    labels = np.array([row.cluster for row in rows])
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    assert set(labels) == set(range(4))
    mean_spends = [features[labels == cluster, 2].mean() for cluster in range(4)]
    assert mean_spends == sorted(mean_spends)
    centroids = np.array([points[labels == cluster].mean(0) for cluster in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == labels).mean() >= 0.95
    if patterned:
        assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (points**2).sum()


def _query_next_quarter_outcomes(conn, outcome_expr: str) -> list[tuple]:
    return run_sql(
        conn,
        f"""SELECT customer_id, {outcome_expr}
            FROM (SELECT *, order_date BETWEEN '2025-10-01' AND '{YEAR_END}' AS is_next
                  FROM shop_customers JOIN {SINGLE_ORDERS} USING (customer_id))
            GROUP BY ALL HAVING min(order_date) <= '2025-09-30'""",
    )


def repeat_purchase_model(rows, conn, patterned):
    assert columns(rows, "customer_id", "bought_again") == _query_next_quarter_outcomes(
        conn, "bool_or(is_next)"
    )
    probabilities = [row.probability for row in rows]
    labels = [row.bought_again for row in rows]
    assert all(0 <= probability <= 1 for probability in probabilities)
    if patterned:
        assert area_under_roc(probabilities, labels) >= 0.78
        assert abs(fmean(probabilities) - fmean(labels)) <= 0.10


def customer_spend_forecast(rows, conn, patterned):
    expected = _query_next_quarter_outcomes(
        conn, "coalesce(sum(amount) FILTER (is_next), 0)"
    )
    assert columns(rows, "customer_id", "actual_spend") == expected
    assert all(0 <= row.predicted_spend < math.inf for row in rows)
    if patterned:
        actual_total = float(sum(row.actual_spend for row in rows))
        ranked_rows = sorted(
            rows, key=lambda row: (-row.predicted_spend, row.customer_id)
        )
        assert (
            sum(row.actual_spend for row in ranked_rows[: len(rows) // 5])
            >= actual_total / 2
        )
        assert (
            actual_total / 2
            <= sum(row.predicted_spend for row in rows)
            <= actual_total * 2
        )


def order_loss_risk(rows, conn, patterned):
    holdout_sql = """SELECT DISTINCT order_id, status IN ('Cancelled', 'Refunded') FROM shop_orders
        WHERE order_date > '2025-06-30' AND status IS NOT NULL"""
    assert columns(rows, "order_id", "is_lost") == run_sql(conn, holdout_sql)
    risks = [row.risk for row in rows]
    labels = [row.is_lost for row in rows]
    assert all(0 <= risk <= 1 for risk in risks)
    if patterned:
        assert area_under_roc(risks, labels) >= 0.60
        assert abs(fmean(risks) - fmean(labels)) <= 0.04


def product_recommendations(rows, conn, patterned):
    purchases_sql = """SELECT DISTINCT customer_id, product_id, order_date > '2025-09-30'
        FROM shop_orders JOIN shop_order_items USING (order_id)
        JOIN shop_customers USING (customer_id) JOIN shop_products USING (product_id)
        WHERE order_date IS NOT NULL"""
    history = defaultdict(set)
    holdout = defaultdict(set)
    recs_by_customer = defaultdict(list)
    for customer, product, is_holdout in run_sql(conn, purchases_sql):
        (holdout if is_holdout else history)[customer].add(product)
    for row in sorted(rows):
        recs_by_customer[row.customer_id].append(row)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert set(recs_by_customer) <= set(history)
    hits = baseline_hits = 0
    for customer, products in history.items():
        recs, candidates = recs_by_customer[customer], [
            p for p in by_popularity if p not in products
        ]
        recommended_ids = {row.product_id for row in recs}
        assert [row.position for row in recs] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len(recommended_ids) == len(recs) and recommended_ids <= set(candidates)
        assert recs == sorted(recs, key=lambda row: (-row.score, row.product_id))
        assert all(math.isfinite(row.score) for row in recs)
        hits += len(holdout[customer] & recommended_ids)
        baseline_hits += len(holdout[customer] & set(candidates[:10]))
    if patterned:
        assert hits > 1.2 * baseline_hits


def category_demand_forecast(rows, conn, patterned):
    cutoff = date(2025, 12, 3)
    daily_units_sql = """SELECT category, order_date, coalesce(sum(quantity), 0)
        FROM (SELECT DISTINCT * FROM shop_order_items)
        JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
        JOIN shop_products USING (product_id)
        WHERE category IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL"""
    units = Counter(
        {
            (category, day): quantity
            for category, day, quantity in run_sql(conn, daily_units_sql)
        }
    )
    known_categories = sorted({category for category, day in units if day <= cutoff})
    forecast_keys = [
        (category, cutoff + timedelta(step))
        for category in known_categories
        for step in range(1, 29)
    ]
    actual = columns(rows, "category", "forecast_date", "actual_units")
    assert actual == [(*key, units[key]) for key in forecast_keys]
    assert all(0 <= row.forecast_units < math.inf for row in rows)
    if patterned and sum(row.actual_units for row in rows) >= 10_000:
        baseline = {
            c: fmean(units[c, cutoff - timedelta(lag)] for lag in range(28))
            for c in known_categories
        }
        error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
        assert error <= 0.95 * sum(
            abs(baseline[row.category] - row.actual_units) for row in rows
        )
