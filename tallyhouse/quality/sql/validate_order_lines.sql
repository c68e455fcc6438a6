-- Write accepted and quarantined lines apart, and return the latter with their reason.
WITH checked AS (
    SELECT order_item_id, order_id, copies,
           CASE WHEN product_id IS NULL OR quantity IS NULL OR unit_price IS NULL
                     OR discount_percent IS NULL OR total_amount IS NULL THEN 'missing_value'
                WHEN order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'unknown_order'
                WHEN product_id NOT IN (SELECT product_id FROM shop_products) THEN 'unknown_product'
                WHEN quantity < 1 THEN 'bad_quantity'
                WHEN discount_percent < 0 OR discount_percent > 0.30 THEN 'bad_discount'
                WHEN abs(total_amount - quantity * unit_price * (1 - discount_percent))
                     > 0.005 * quantity * unit_price + 0.01 THEN 'wrong_total'
           END AS reason
    FROM (SELECT *, count(*) AS copies FROM shop_order_items GROUP BY ALL)
)
SELECT * FROM checked WHERE reason IS NOT NULL
