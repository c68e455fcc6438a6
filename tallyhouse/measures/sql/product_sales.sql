-- Revenue, units and lines of every product id that was sold, in the catalogue or not.
SELECT product_id, coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold, count(*) AS line_count
FROM shop_order_items
WHERE product_id IS NOT NULL
GROUP BY product_id
