-- Each month's first purchases, repeat purchases and those without a known buyer.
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
typed AS (
    SELECT order_date, amount, c.customer_id,
           CASE WHEN c.customer_id IS NULL THEN 'unknown'
                WHEN row_number() OVER (PARTITION BY c.customer_id ORDER BY order_date, order_id)
                     = 1 THEN 'new'
                ELSE 'returning' END AS buyer_type
    FROM priced
    LEFT JOIN shop_customers c USING (customer_id)
    WHERE order_date IS NOT NULL
)
SELECT date_trunc('month', order_date)::DATE AS order_month, buyer_type, count(*) AS order_count,
       count(DISTINCT customer_id) AS customer_count, sum(amount)::DECIMAL(18, 2) AS revenue
FROM typed
GROUP BY ALL
