-- Write the raw tables without repeated rows and label variants, and return the corrections.
WITH cells AS (
    SELECT 'shop_customers' AS table_name, customer_id AS id,
           unnest(['customer_segment', 'state']) AS column_name,
           unnest([customer_segment, state]) AS old_value
    FROM shop_customers
    UNION ALL
    SELECT 'shop_products', product_id, unnest(['category', 'sub_category', 'supplier']),
           unnest([category, sub_category, supplier])
    FROM shop_products
    UNION ALL
    SELECT 'shop_orders', order_id, unnest(['status', 'payment_method']),
           unnest([status, payment_method])
    FROM shop_orders
),
spellings AS (
    SELECT column_name, trim(old_value, ' ') AS new_value
    FROM cells WHERE column_name IN ('state', 'supplier')
    UNION ALL
    -- The standard spellings of the other labels.
    SELECT column_name, unnest(standard) FROM (VALUES
        ('status', ['Completed', 'Shipped', 'Processing', 'Cancelled', 'Refunded']),
        ('payment_method', ['Credit Card', 'Debit Card', 'UPI', 'Net Banking', 'COD']),
        ('customer_segment', ['Premium', 'Gold', 'Silver', 'Bronze']),
        ('category', ['Electronics', 'Clothing', 'Home & Kitchen', 'Books', 'Sports', 'Beauty',
                      'Toys', 'Automotive', 'Health', 'Garden']),
        ('sub_category', ['Premium', 'Standard', 'Budget', 'Luxury', 'Eco-friendly'])
    ) listed(column_name, standard)
),
standards AS (
    SELECT column_name, new_value,
           translate(new_value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM spellings
    GROUP BY column_name, new_value
    QUALIFY row_number() OVER (PARTITION BY column_name, folded ORDER BY -count(*), new_value) = 1
),
ids AS (
    SELECT 'shop_orders' AS table_name, order_id AS id FROM shop_orders
    UNION ALL
    SELECT 'shop_order_items', order_item_id FROM shop_order_items
)
SELECT table_name, id, c.column_name, old_value, new_value, count(*) AS rows_affected
FROM cells c
JOIN standards s ON s.column_name = c.column_name AND folded =
     translate(trim(old_value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE old_value <> new_value
GROUP BY ALL
UNION ALL
SELECT table_name, id, '*', NULL, NULL, count(*) - 1 FROM ids GROUP BY ALL HAVING count(*) > 1
