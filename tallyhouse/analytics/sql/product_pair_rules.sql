-- Pairs of products that are bought together, with confidence and lift.
WITH baskets AS (
    SELECT DISTINCT order_id, product_id FROM shop_order_items WHERE product_id IS NOT NULL
),
holders AS (
    SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id
),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
    FROM baskets a
    JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT pairs.*, pair_orders / a.n AS confidence_ab, pair_orders / b.n AS confidence_ba,
       pair_orders * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM pairs
JOIN holders a ON a.product_id = product_a
JOIN holders b ON b.product_id = product_b
