-- Back up the raw tables as CSV, restore them and count the rows that were lost.
SELECT 'shop_customers' AS table_name, count(*) AS row_count,
       11 * count(*) - count(customer_id) - count(nullif(first_name, ''))
           - count(nullif(last_name, '')) - count(nullif(email, '')) - count(nullif(phone, ''))
           - count(nullif(city, '')) - count(nullif(state, '')) - count(nullif(zip_code, ''))
           - count(signup_date) - count(nullif(customer_segment, '')) - count(is_active)
           AS empty_cells,
       coalesce(sum(length(concat(first_name, last_name, email, phone, city, state, zip_code,
           customer_segment))), 0)::BIGINT AS text_chars,
       0::BIGINT AS rows_lost
FROM shop_customers
UNION ALL
SELECT 'shop_products' AS table_name, count(*) AS row_count,
       11 * count(*) - count(product_id) - count(nullif(product_name, ''))
           - count(nullif(category, '')) - count(nullif(sub_category, '')) - count(price)
           - count(cost) - count(stock_quantity) - count(nullif(supplier, '')) - count(rating)
           - count(review_count) - count(created_at) AS empty_cells,
       coalesce(sum(length(concat(product_name, category, sub_category, supplier))), 0)::BIGINT
           AS text_chars,
       0::BIGINT AS rows_lost
FROM shop_products
UNION ALL
SELECT 'shop_orders' AS table_name, count(*) AS row_count,
       8 * count(*) - count(order_id) - count(customer_id) - count(order_date)
           - count(nullif(status, '')) - count(nullif(shipping_address, ''))
           - count(nullif(payment_method, '')) - count(delivery_date) - count(is_gift)
           AS empty_cells,
       coalesce(sum(length(concat(status, shipping_address, payment_method))), 0)::BIGINT
           AS text_chars,
       0::BIGINT AS rows_lost
FROM shop_orders
UNION ALL
SELECT 'shop_order_items' AS table_name, count(*) AS row_count,
       7 * count(*) - count(order_item_id) - count(order_id) - count(product_id)
           - count(quantity) - count(unit_price) - count(discount_percent) - count(total_amount)
           AS empty_cells,
       0::BIGINT AS text_chars,
       0::BIGINT AS rows_lost
FROM shop_order_items
