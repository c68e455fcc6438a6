-- Publish the warehouse, write all dashboard data sets from it and return their digest.
WITH amounts AS (
    SELECT order_id, sum(total_amount) AS amount, count(product_id) AS lines
    FROM shop_order_items
    GROUP BY order_id
),
priced AS (
    SELECT o.*, coalesce(amount, 0) AS amount, coalesce(lines, 0) AS lines
    FROM shop_orders o
    LEFT JOIN amounts USING (order_id)
),
chosen AS (
    SELECT * FROM priced
    WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
      AND status IN ('Completed', 'Shipped')
),
earnings AS (
    SELECT product_id,
           count(order_item_id) AS lines,
           coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue,
           coalesce(sum(quantity), 0)::BIGINT AS units_sold,
           coalesce(revenue - units_sold * cost, 0)::DECIMAL(18, 2) AS profit
    FROM shop_products
    LEFT JOIN shop_order_items USING (product_id)
    GROUP BY product_id, cost
)
SELECT 'total' AS panel, 'all' AS label, count(*) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
FROM chosen
UNION ALL
SELECT 'status', status, count(*), sum(amount)::DECIMAL(18, 2) FROM chosen GROUP BY status
UNION ALL
SELECT 'payment', payment_method, count(*), sum(amount)::DECIMAL(18, 2)
FROM chosen WHERE payment_method IS NOT NULL GROUP BY payment_method
UNION ALL
SELECT 'day', order_date::VARCHAR, count(*), sum(amount)::DECIMAL(18, 2)
FROM chosen GROUP BY order_date
UNION ALL
(SELECT 'top_product', product_id::VARCHAR, lines, revenue
 FROM earnings ORDER BY revenue DESC, product_id LIMIT 10)
