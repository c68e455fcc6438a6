-- Publish every order row with its amount and line count.
WITH amounts AS (
    SELECT order_id, sum(total_amount) AS amount, count(product_id) AS lines
    FROM shop_order_items
    GROUP BY order_id
),
priced AS (
    SELECT o.*, coalesce(amount, 0) AS amount, coalesce(lines, 0) AS lines
    FROM shop_orders o
    LEFT JOIN amounts USING (order_id)
)
SELECT order_id, coalesce(customer_id, 0) AS customer_id, order_date, status,
       payment_method, amount::DECIMAL(18, 2) AS total_amount, lines AS item_count
FROM priced
