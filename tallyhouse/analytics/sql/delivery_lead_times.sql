-- Delivery times per buyer's state and month, against the standard of five days.
WITH single_orders AS (
    SELECT DISTINCT * FROM shop_orders
)
SELECT state, date_trunc('month', order_date)::DATE AS order_month, count(*) AS deliveries,
       avg(took) AS mean_days,
       list_sort(list(took))[ceil(0.5 * count(*))::BIGINT]::INT AS p50_days,
       list_sort(list(took))[ceil(0.95 * count(*))::BIGINT]::INT AS p95_days,
       count(*) FILTER (took > 5) AS late_deliveries
FROM (SELECT *, delivery_date - order_date AS took FROM single_orders)
JOIN shop_customers USING (customer_id)
WHERE status = 'Completed' AND took >= 0 AND state IS NOT NULL
GROUP BY state, order_month
