-- The number of rows in each of the four raw tables.
SELECT 'shop_customers' AS table_name, count(*) AS row_count FROM shop_customers
UNION ALL
SELECT 'shop_products' AS table_name, count(*) AS row_count FROM shop_products
UNION ALL
SELECT 'shop_orders' AS table_name, count(*) AS row_count FROM shop_orders
UNION ALL
SELECT 'shop_order_items' AS table_name, count(*) AS row_count FROM shop_order_items
