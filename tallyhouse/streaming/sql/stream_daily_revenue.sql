-- Lines, units and revenue per day, kept current from a stream of lines.
WITH single_orders AS (
    SELECT DISTINCT * FROM shop_orders
),
single_lines AS (
    SELECT DISTINCT * FROM shop_order_items
)
SELECT order_date, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
FROM single_lines
JOIN single_orders USING (order_id)
WHERE order_date IS NOT NULL
GROUP BY order_date
