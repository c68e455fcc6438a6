-- Order activity per hour and status, and how much of it arrived late.
SELECT date_trunc('hour', changed_at) AS window_start, status, count(*) AS update_count,
       count(DISTINCT order_id) AS order_count,
       count(*) FILTER (received_at > changed_at + INTERVAL 300 SECOND) AS late_updates
FROM (SELECT DISTINCT * FROM order_updates)
WHERE NOT is_deleted AND status IS NOT NULL
GROUP BY ALL
