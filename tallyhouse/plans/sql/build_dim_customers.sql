-- Publish every customer with order count, spend, recency and RFM segment.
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
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY days_since_last_order, customer_id) AS place,
           count(*) OVER () AS n
    FROM lifetime
),
segmented AS (
    SELECT *, ['🏆 Champions', '⭐ Loyal', '🔄 Potential Loyalists', '⚠️ At Risk'][
               greatest(ceil(4 * (place - 1) / greatest(n - 1, 1)), 1)::INT
           ] AS rfm_segment
    FROM ranked
)
SELECT customer_id, first_name, last_name, email, city, state, customer_segment,
       total_orders, total_spent, rfm_segment, days_since_last_order
FROM shop_customers
JOIN segmented USING (customer_id)
