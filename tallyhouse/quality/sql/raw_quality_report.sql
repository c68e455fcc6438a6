-- For each of ten rules, how many raw rows were checked and how many break it.
WITH o AS (
    SELECT shop_orders.*, c.customer_id AS account, signup_date
    FROM shop_orders
    LEFT JOIN shop_customers c USING (customer_id)
)
SELECT 'repeated_order' AS rule, count(*) AS checked_rows,
       count(*) - count(DISTINCT order_id) AS failed_rows
FROM o
UNION ALL
SELECT 'unknown_customer', count(*), count(*) FILTER (account IS NULL) FROM o
UNION ALL
SELECT 'no_lines', count(*),
       count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_order_items))
FROM o
UNION ALL
SELECT 'bad_status', count(*), count(*) - count(*) FILTER (
           status IN ('Completed', 'Shipped', 'Processing', 'Cancelled', 'Refunded'))
FROM o
UNION ALL
SELECT 'order_before_signup', count(*), count(*) FILTER (order_date < signup_date) FROM o
UNION ALL
SELECT 'delivery_before_order', count(*), count(*) FILTER (delivery_date < order_date) FROM o
UNION ALL
SELECT 'missing_delivery', count(*),
       count(*) FILTER (status = 'Completed' AND delivery_date IS NULL)
FROM o
UNION ALL
SELECT 'repeated_line', count(*), count(*) - count(DISTINCT order_item_id) FROM shop_order_items
UNION ALL
SELECT 'unknown_order', count(*), count(*) FILTER (order_id NOT IN (SELECT order_id FROM o))
FROM shop_order_items
UNION ALL
SELECT 'cost_above_price', count(*), count(*) FILTER (cost > price) FROM shop_products
