-- A one-line address and a phone of at most 15 characters for each order.
SELECT DISTINCT order_id, replace(shipping_address, chr(10), ', ') AS address_line,
       substring(phone, 1, 15) AS phone
FROM shop_orders
LEFT JOIN shop_customers USING (customer_id)
