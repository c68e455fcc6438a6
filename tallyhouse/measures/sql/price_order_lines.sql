-- Each line at today's list price, against the amount that was charged.
SELECT order_item_id, order_id, product_id, price AS list_price,
       round(quantity * price::DECIMAL(30, 2) * (1 - discount_percent), 2)::DECIMAL(18, 2)
           AS line_total,
       (total_amount - line_total)::DECIMAL(18, 2) AS difference
FROM shop_order_items
JOIN shop_products USING (product_id)
