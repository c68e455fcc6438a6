-- Orders, spend and first and last order of every buyer id, with an account or not.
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
SELECT customer_id, count(*) AS total_orders, sum(amount)::DECIMAL(18, 2) AS total_spent,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM priced
WHERE customer_id IS NOT NULL
GROUP BY customer_id
