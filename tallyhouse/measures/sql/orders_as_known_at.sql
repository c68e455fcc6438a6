-- The order facts as they were known at a past moment, to reproduce an old report.
WITH latest AS (
    SELECT * FROM order_updates
    WHERE received_at <= TIMESTAMP '2026-01-08'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
),
known AS (
    SELECT DISTINCT order_id, customer_id, order_date, status, payment_method, NULL AS update_id
    FROM shop_orders LEFT JOIN order_arrivals USING (order_id)
    WHERE coalesce(received_at <= TIMESTAMP '2026-01-08', true)
      AND order_id NOT IN (SELECT order_id FROM latest)
    UNION ALL
    SELECT order_id, customer_id, order_date, status, payment_method, update_id
    FROM latest WHERE NOT is_deleted
),
amounts AS (
    SELECT order_id, sum(total_amount) AS amount, count(product_id) AS lines
    FROM shop_order_items LEFT JOIN line_arrivals USING (order_item_id)
    WHERE coalesce(received_at <= TIMESTAMP '2026-01-08', true)
    GROUP BY order_id
)
SELECT order_id, coalesce(customer_id, 0) AS customer_id, order_date, status, payment_method,
       coalesce(amount, 0)::DECIMAL(18, 2) AS total_amount, coalesce(lines, 0) AS item_count,
       update_id::BIGINT AS update_id
FROM known LEFT JOIN amounts USING (order_id)
