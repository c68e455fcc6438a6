-- Each day's revenue, flagged when it is far from the usual level of its weekday.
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
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
               AS order_date
    FROM priced
),
daily AS (
    SELECT order_date, count(order_id) AS order_count,
           coalesce(sum(amount), 0)::DECIMAL(18, 2) AS revenue
    FROM calendar
    LEFT JOIN priced USING (order_date)
    GROUP BY order_date
),
compared AS (
    SELECT *, median(revenue::DECIMAL(30, 3)) OVER earlier AS usual
    FROM daily
    WINDOW earlier AS (PARTITION BY dayofweek(order_date) ORDER BY order_date
                       ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 8
)
SELECT order_date, revenue, usual::DOUBLE AS expected_revenue,
       CASE WHEN usual > 0 AND revenue > 2 * usual THEN 'high'
            WHEN usual > 0 AND 2 * revenue < usual THEN 'low'
            ELSE 'normal' END AS flag
FROM compared
