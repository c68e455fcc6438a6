-- Lines that were sold at another unit price than the list price of their day.
WITH single_orders AS (
    SELECT DISTINCT * FROM shop_orders
),
single_lines AS (
    SELECT DISTINCT * FROM shop_order_items
),
entries AS (
    SELECT * FROM price_changes
    QUALIFY row_number() OVER (PARTITION BY product_id, effective_date ORDER BY change_id DESC) = 1
)
SELECT order_item_id, order_id, l.product_id, order_date, quantity, unit_price,
       price AS list_price, (quantity * (unit_price - price))::DECIMAL(18, 2) AS overcharge
FROM (FROM single_lines JOIN single_orders USING (order_id) WHERE order_date IS NOT NULL) l
ASOF JOIN entries e ON e.product_id = l.product_id AND order_date >= effective_date
WHERE unit_price <> price
