-- Publish orders and products without their late lines, merge those in, and show the change.
WITH lines AS (
    SELECT i.*, l.received_at IS NOT NULL AND coalesce(o.received_at < l.received_at, true) AS late
    FROM shop_order_items i
    LEFT JOIN line_arrivals l USING (order_item_id)
    LEFT JOIN order_arrivals o USING (order_id)
)
SELECT 'fact_orders' AS table_name, order_id AS id,
       coalesce(sum(total_amount) FILTER (NOT late), 0)::DECIMAL(18, 2) AS amount_before,
       count(*) FILTER (late) AS late_lines,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS amount_sum,
       count(product_id) AS count_sum, NULL::DECIMAL(18, 2) AS profit
FROM (SELECT DISTINCT order_id FROM shop_orders) LEFT JOIN lines USING (order_id)
GROUP BY order_id
UNION ALL
SELECT 'dim_products', product_id,
       coalesce(sum(total_amount) FILTER (NOT late), 0)::DECIMAL(18, 2), count(*) FILTER (late),
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(revenue - units * cost, 0)::DECIMAL(18, 2)
FROM shop_products LEFT JOIN lines USING (product_id)
GROUP BY product_id, cost
