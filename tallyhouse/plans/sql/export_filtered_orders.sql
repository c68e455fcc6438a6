-- Export the chosen order facts as a date-stamped CSV.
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
chosen AS (
    SELECT * FROM priced
    WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
      AND status IN ('Completed', 'Shipped')
)
SELECT order_id, coalesce(customer_id, 0) AS customer_id, order_date, status,
       nullif(payment_method, '') AS payment_method,
       amount::DECIMAL(18, 2) AS total_amount, lines AS item_count
FROM chosen
