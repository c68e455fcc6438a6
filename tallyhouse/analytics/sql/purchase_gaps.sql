-- Each repeat buyer's days between purchases, and whether the next one is overdue.
WITH gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
                  AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM shop_orders WHERE order_date IS NOT NULL)
    SEMI JOIN shop_customers USING (customer_id)
)
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap, median(gap) AS median_gap,
       max(gap)::INT AS max_gap, DATE '2025-12-31' - max(order_date) > max(gap) AS is_overdue
FROM gaps
GROUP BY customer_id
HAVING count(*) >= 2
