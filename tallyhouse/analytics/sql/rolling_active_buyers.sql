-- Exact distinct buyers of each day and of the 7 and 30 days that end on it.
WITH bought AS (
    SELECT DISTINCT customer_id, order_date
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
               AS order_date
    FROM bought
)
SELECT c.order_date,
       count(DISTINCT customer_id) FILTER (b.order_date = c.order_date) AS buyers_1d,
       count(DISTINCT customer_id) FILTER (b.order_date > c.order_date - 7) AS buyers_7d,
       count(DISTINCT customer_id) AS buyers_30d
FROM calendar c
LEFT JOIN bought b ON b.order_date BETWEEN c.order_date - 29 AND c.order_date
GROUP BY c.order_date
