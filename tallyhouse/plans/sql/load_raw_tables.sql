-- Replace the four stored raw tables, and count their rows, ids and nulls.
SELECT 'shop_customers' AS table_name, count(*) AS row_count,
       count(DISTINCT customer_id) AS distinct_ids,
       11 * count(*) - count(customer_id) - count(first_name) - count(last_name) - count(email)
           - count(phone) - count(city) - count(state) - count(zip_code) - count(signup_date)
           - count(customer_segment) - count(is_active) AS null_cells
FROM shop_customers
UNION ALL
SELECT 'shop_products' AS table_name, count(*) AS row_count,
       count(DISTINCT product_id) AS distinct_ids,
       11 * count(*) - count(product_id) - count(product_name) - count(category)
           - count(sub_category) - count(price) - count(cost) - count(stock_quantity)
           - count(supplier) - count(rating) - count(review_count) - count(created_at)
           AS null_cells
FROM shop_products
UNION ALL
SELECT 'shop_orders' AS table_name, count(*) AS row_count,
       count(DISTINCT order_id) AS distinct_ids,
       8 * count(*) - count(order_id) - count(customer_id) - count(order_date) - count(status)
           - count(shipping_address) - count(payment_method) - count(delivery_date)
           - count(is_gift) AS null_cells
FROM shop_orders
UNION ALL
SELECT 'shop_order_items' AS table_name, count(*) AS row_count,
       count(DISTINCT order_item_id) AS distinct_ids,
       7 * count(*) - count(order_item_id) - count(order_id) - count(product_id)
           - count(quantity) - count(unit_price) - count(discount_percent) - count(total_amount)
           AS null_cells
FROM shop_order_items
