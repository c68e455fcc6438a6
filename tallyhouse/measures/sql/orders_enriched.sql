-- Every order row with its amount, units and line count, which are null without lines.
WITH amounts AS (
    SELECT order_id, coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS total_amount,
           coalesce(sum(quantity), 0)::BIGINT AS quantity, count(product_id) AS item_count
    FROM shop_order_items
    GROUP BY order_id
)
SELECT * FROM shop_orders LEFT JOIN amounts USING (order_id)
