-- Store every customer's totals and apply the change feed to them, delivery by delivery.
WITH latest AS (
    SELECT * FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
),
merged AS (
    SELECT DISTINCT order_id, customer_id, order_date, status, payment_method
    FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM latest)
    UNION ALL
    SELECT order_id, customer_id, order_date, status, payment_method
    FROM latest WHERE NOT is_deleted
),
amounts AS (
    SELECT order_id, sum(total_amount) AS amount, count(product_id) AS lines
    FROM shop_order_items
    GROUP BY order_id
),
priced AS (
    SELECT o.*, coalesce(amount, 0) AS amount, coalesce(lines, 0) AS lines
    FROM merged o
    LEFT JOIN amounts USING (order_id)
)
SELECT customer_id, count(order_id) AS total_orders,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total_spent,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM shop_customers
LEFT JOIN priced USING (customer_id)
GROUP BY customer_id
