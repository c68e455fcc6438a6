-- Retention and cumulative revenue per buyer, by month of first order.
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
),
placed AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
                  AS cohort_month
    FROM priced
    WHERE order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM shop_customers)
),
sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL
),
cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS month_offset,
           count(DISTINCT customer_id) AS active_customers, sum(amount)::DECIMAL(18, 2) AS revenue
    FROM placed
    GROUP BY ALL
)
SELECT cohort_month, month_offset, cohort_size, active_customers,
       100 * active_customers / cohort_size AS retention_pct, revenue,
       (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_offset))::DOUBLE / cohort_size
           AS value_per_customer
FROM cells
JOIN sizes USING (cohort_month)
