-- Order facts from streams of orders and of lines, either of which may come first.
WITH single_orders AS (
    SELECT DISTINCT * FROM shop_orders
),
single_lines AS (
    SELECT DISTINCT * FROM shop_order_items
),
amounts AS (
    SELECT order_id, sum(total_amount) AS amount, count(product_id) AS lines
    FROM single_lines
    GROUP BY order_id
),
priced AS (
    SELECT o.*, coalesce(amount, 0) AS amount, coalesce(lines, 0) AS lines
    FROM single_orders o
    LEFT JOIN amounts USING (order_id)
)
SELECT order_id, coalesce(customer_id, 0) AS customer_id, order_date, status,
       payment_method, amount::DECIMAL(18, 2) AS total_amount, lines AS item_count
FROM priced
