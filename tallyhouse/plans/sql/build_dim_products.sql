-- Publish every product with its revenue, units, profit and margin.
WITH earnings AS (
    SELECT product_id,
           count(order_item_id) AS lines,
           coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue,
           coalesce(sum(quantity), 0)::BIGINT AS units_sold,
           coalesce(revenue - units_sold * cost, 0)::DECIMAL(18, 2) AS profit
    FROM shop_products
    LEFT JOIN shop_order_items USING (product_id)
    GROUP BY product_id, cost
)
SELECT product_id, product_name, category, sub_category,
       coalesce(price, 0)::DECIMAL(12, 2) AS price, coalesce(cost, 0)::DECIMAL(12, 2) AS cost,
       CASE WHEN NOT isnan(rating) THEN rating ELSE 0 END AS rating,
       coalesce(review_count, 0) AS review_count, revenue, units_sold, profit,
       CASE WHEN revenue <> 0 THEN 100 * profit::DOUBLE / revenue
            WHEN profit = 0 THEN 0
            ELSE sign(profit) * 'Infinity'::DOUBLE END AS profit_margin
FROM shop_products
JOIN earnings USING (product_id)
