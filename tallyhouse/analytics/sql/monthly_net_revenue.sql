-- Monthly revenue net of cancellations and refunds, with monthly and yearly growth.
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
monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           sum(amount)::DECIMAL(18, 2) AS gross_revenue,
           sum(if(status = 'Cancelled', amount, 0))::DECIMAL(18, 2) AS cancelled_revenue,
           sum(if(status = 'Refunded', amount, 0))::DECIMAL(18, 2) AS refunded_revenue,
           (gross_revenue - cancelled_revenue - refunded_revenue)::DECIMAL(18, 2) AS net_revenue
    FROM priced
    WHERE order_date IS NOT NULL
    GROUP BY order_month
)
SELECT t.*, 100 * (t.net_revenue - m.net_revenue)::DOUBLE / m.net_revenue AS mom_pct,
       100 * (t.net_revenue - y.net_revenue)::DOUBLE / y.net_revenue AS yoy_pct
FROM monthly t
LEFT JOIN monthly m ON m.order_month = t.order_month - INTERVAL 1 MONTH AND m.net_revenue > 0
LEFT JOIN monthly y ON y.order_month = t.order_month - INTERVAL 12 MONTH AND y.net_revenue > 0
