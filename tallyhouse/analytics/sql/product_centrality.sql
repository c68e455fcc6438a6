-- How central each product is in the network of products bought together.
WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, product_id FROM shop_order_items WHERE product_id IS NOT NULL
),
links AS (
    SELECT a.product_id AS source, b.product_id AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM baskets a
    JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
    HAVING count(*) >= 2
),
scores AS (
    SELECT 0 AS step, source AS product_id, count(*) AS neighbours, count(*) OVER () AS n,
           1 / count(*) OVER () AS score
    FROM links
    GROUP BY source
    UNION ALL
    SELECT step + 1, target, count(*), n, 0.15 / n + 0.85 * sum(score * share)
    FROM scores
    JOIN links ON source = product_id
    WHERE step < 10
    GROUP BY step, target, n
)
SELECT product_id, neighbours, score FROM scores WHERE step = 10
