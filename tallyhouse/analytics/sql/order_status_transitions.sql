-- How often orders move from one status to another, and how long they wait first.
WITH stays AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM order_updates WHERE NOT is_deleted AND status IS NOT NULL)
    QUALIFY status IS DISTINCT FROM
            lag(status) OVER (PARTITION BY order_id ORDER BY changed_at, update_id)
),
moves AS (
    SELECT lag(status) OVER w AS from_status, status AS to_status,
           (epoch_us(changed_at) - epoch_us(lag(changed_at) OVER w)) / 3600e6 AS waited
    FROM stays
    WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, update_id)
)
SELECT from_status, to_status, count(*) AS transitions, avg(waited) AS mean_hours,
       median(waited) AS median_hours
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
