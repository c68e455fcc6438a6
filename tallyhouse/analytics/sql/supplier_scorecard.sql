-- Suppliers compared on revenue, profit, refund rate and customer rating.
WITH single_orders AS (
    SELECT DISTINCT * FROM shop_orders
),
single_lines AS (
    SELECT DISTINCT * FROM shop_order_items
),
listed AS (
    SELECT supplier, count(*) AS product_count,
           sum(rating * review_count) FILTER (rated) / sum(review_count) FILTER (rated)
               AS avg_rating
    FROM (SELECT *, rating BETWEEN 1 AND 5 AND review_count > 0 AS rated FROM shop_products)
    WHERE supplier IS NOT NULL
    GROUP BY supplier
),
sold AS (
    SELECT supplier, count(DISTINCT order_id) AS orders, sum(total_amount) AS revenue,
           sum(total_amount - quantity * cost) AS profit,
           count(DISTINCT order_id) FILTER (status = 'Refunded') AS refunds
    FROM single_lines
    JOIN single_orders USING (order_id)
    JOIN shop_products USING (product_id)
    GROUP BY supplier
)
SELECT supplier, product_count, coalesce(sold.orders, 0) AS order_count,
       coalesce(revenue, 0)::DECIMAL(18, 2) AS revenue,
       coalesce(profit, 0)::DECIMAL(18, 2) AS profit,
       100 * refunds / sold.orders AS refund_pct, avg_rating
FROM listed
LEFT JOIN sold USING (supplier)
