-- Days of stock left per product at its recent selling rate, and that stock's value.
WITH single_orders AS (
    SELECT DISTINCT * FROM shop_orders
),
single_lines AS (
    SELECT DISTINCT * FROM shop_order_items
),
sales AS (
    SELECT product_id, max(order_date) AS last_sold,
           sum(quantity) FILTER (order_date >= DATE '2025-10-03') AS units
    FROM single_lines
    JOIN single_orders USING (order_id)
    WHERE quantity > 0 AND order_date <= DATE '2025-12-31'
    GROUP BY product_id
)
SELECT product_id, stock_quantity, last_sold, coalesce(units, 0)::BIGINT AS units_90d,
       90 * on_hand / units AS days_of_cover, (on_hand * cost)::DECIMAL(18, 2) AS stock_value
FROM (SELECT *, if(stock_quantity < 0, 0, stock_quantity)::BIGINT AS on_hand FROM shop_products)
LEFT JOIN sales USING (product_id)
