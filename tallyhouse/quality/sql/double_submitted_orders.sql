-- Orders that repeat the buyer, day and basket of an order with a lower id.
WITH single_orders AS (
    SELECT DISTINCT * FROM shop_orders
),
single_lines AS (
    SELECT DISTINCT * FROM shop_order_items
),
baskets AS (
    SELECT order_id, count(*) AS line_count,
           list_sort(list(concat(product_id, 'x', quantity))) AS basket
    FROM single_lines
    GROUP BY order_id
)
SELECT order_id,
       min(order_id) OVER (PARTITION BY customer_id, order_date, basket) AS original_order_id,
       customer_id, order_date, line_count
FROM single_orders
JOIN baskets USING (order_id)
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
QUALIFY order_id > original_order_id
