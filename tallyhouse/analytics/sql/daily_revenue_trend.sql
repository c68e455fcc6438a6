-- Revenue on every calendar day, with moving averages and the year's total so far.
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
)
SELECT *, avg(revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS avg_7d,
       avg(revenue) OVER (ORDER BY order_date ROWS 27 PRECEDING) AS avg_28d,
       (sum(revenue) OVER (PARTITION BY year(order_date) ORDER BY order_date))::DECIMAL(18, 2)
           AS revenue_ytd
FROM daily
