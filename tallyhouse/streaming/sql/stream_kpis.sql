-- The five headline figures, kept current from a stream of orders.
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
SELECT count(DISTINCT coalesce(customer_id, 0)) AS total_customers,
       count(*) AS total_orders,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total_revenue,
       coalesce(avg(amount), 0) AS avg_order_value,
       count(*) FILTER (status = 'Completed') AS completed_orders
FROM priced
