-- Orders with the standard delivery date on the completed ones.
SELECT order_id, order_date, status,
       CASE WHEN status = 'Completed' THEN order_date + 5 ELSE delivery_date END AS delivery_date
FROM shop_orders
