-- The best-selling products of each category in each month.
WITH single_orders AS (
    SELECT DISTINCT * FROM shop_orders
),
single_lines AS (
    SELECT DISTINCT * FROM shop_order_items
),
monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, category, product_id,
           coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue,
           coalesce(sum(quantity), 0)::BIGINT AS units_sold
    FROM single_lines
    JOIN single_orders USING (order_id)
    JOIN shop_products USING (product_id)
    WHERE order_date IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
SELECT order_month, category, (row_number() OVER w)::INT AS position, product_id, revenue,
       units_sold
FROM monthly
WINDOW w AS (PARTITION BY order_month, category ORDER BY revenue DESC, product_id)
QUALIFY position <= 10
