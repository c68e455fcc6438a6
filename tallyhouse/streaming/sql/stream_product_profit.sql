-- Revenue, units and profit per product, kept current from a stream of lines.
WITH single_lines AS (
    SELECT DISTINCT * FROM shop_order_items
)
SELECT product_id, coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       coalesce(revenue - units_sold * cost, 0)::DECIMAL(18, 2) AS profit
FROM single_lines
JOIN shop_products USING (product_id)
GROUP BY product_id, cost
