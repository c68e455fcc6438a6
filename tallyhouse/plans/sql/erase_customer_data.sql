-- Store and back up the tables with personal details, erase some accounts, and audit that.
WITH accounts AS (
    SELECT *, is_active IS FALSE AS erased FROM shop_customers
),
addressed AS (
    SELECT 'shop_orders' AS table_name, order_id AS id, order_id, customer_id, shipping_address
    FROM shop_orders
    UNION ALL
    SELECT 'order_updates', update_id, order_id, customer_id, shipping_address FROM order_updates
),
audited AS (
    SELECT table_name, id, [shipping_address] AS details,
           order_id IN (SELECT order_id FROM addressed JOIN accounts USING (customer_id)
                        WHERE erased) AS erased
    FROM addressed
    UNION ALL
    SELECT 'shop_customers', customer_id, [first_name, last_name, email, city, phone, zip_code],
           erased
    FROM accounts
    UNION ALL
    SELECT 'dim_customers', customer_id, [first_name, last_name, email, city], erased FROM accounts
)
SELECT table_name, id, count(*) AS copies, erased,
       if(erased, 0, list_count(details))::INT AS details_left
FROM audited
GROUP BY ALL
