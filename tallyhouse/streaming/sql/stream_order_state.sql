-- The latest state of every changed order, from an out-of-order stream of changes.
WITH latest AS (
    SELECT * FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT order_id, update_id, changed_at, is_deleted, customer_id, order_date, status,
       payment_method, delivery_date
FROM latest
