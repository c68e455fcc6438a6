-- Publish the order facts and answer SQL over them, by default for the headline figures.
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
SELECT count(DISTINCT coalesce(customer_id, 0)) AS total_customers,
       count(DISTINCT order_id) AS total_orders,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total_revenue,
       coalesce(avg(amount), 0) AS avg_order_value,
       count(DISTINCT order_id) FILTER (status = 'Completed') AS completed_orders
FROM priced
