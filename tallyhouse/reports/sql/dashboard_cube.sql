-- The headline figures by month, status and payment method, with all subtotals.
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
SELECT grouping(order_month, status, payment_method)::INT AS level,
       order_month, status, payment_method,
       count(DISTINCT coalesce(customer_id, 0)) AS total_customers,
       count(*) AS total_orders,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total_revenue,
       coalesce(avg(amount), 0) AS avg_order_value,
       count(*) FILTER (status = 'Completed') AS completed_orders
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM priced)
GROUP BY CUBE (order_month, status, payment_method)
HAVING count(*) > 0
