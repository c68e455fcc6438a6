-- Publish every line with its date, status, buyer, tier, category and profit.
WITH single_orders AS (
    SELECT DISTINCT * FROM shop_orders
),
single_lines AS (
    SELECT DISTINCT * FROM shop_order_items
)
SELECT order_item_id, order_id, product_id, customer_id, order_date, status, customer_segment,
       category, quantity, total_amount, (total_amount - quantity * cost)::DECIMAL(18, 2) AS profit
FROM single_lines
LEFT JOIN single_orders USING (order_id)
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN shop_products USING (product_id)
