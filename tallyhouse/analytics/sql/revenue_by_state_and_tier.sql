-- Customers, share who buy, and total and median spend, by home state and tier.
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
lifetime AS (
    SELECT customer_id,
           count(order_id) AS total_orders,
           coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total_spent,
           min(order_date) AS first_order,
           max(order_date) AS last_order,
           coalesce(DATE '2025-12-31' - max(order_date), 999)::INT AS days_since_last_order
    FROM shop_customers
    LEFT JOIN priced USING (customer_id)
    GROUP BY customer_id
)
SELECT state, customer_segment, count(*) AS customer_count,
       100 * count(*) FILTER (l.total_orders > 0) / count(*) AS buyer_pct,
       sum(l.total_orders)::BIGINT AS total_orders,
       sum(l.total_spent)::DECIMAL(18, 2) AS total_spent,
       median(l.total_spent::DOUBLE) FILTER (l.total_orders > 0) AS median_spent
FROM shop_customers
JOIN lifetime l USING (customer_id)
WHERE state IS NOT NULL AND customer_segment IS NOT NULL
GROUP BY ALL
