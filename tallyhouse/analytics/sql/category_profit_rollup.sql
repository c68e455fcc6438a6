-- Revenue, units, profit and margin by sub-category, by category and in total.
WITH earnings AS (
    SELECT product_id,
           count(order_item_id) AS lines,
           coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue,
           coalesce(sum(quantity), 0)::BIGINT AS units_sold,
           coalesce(revenue - units_sold * cost, 0)::DECIMAL(18, 2) AS profit
    FROM shop_products
    LEFT JOIN shop_order_items USING (product_id)
    GROUP BY product_id, cost
),
rolled AS (
    SELECT (grouping(category) + grouping(sub_category))::INT AS level, category, sub_category,
           count(*) AS product_count, count(*) FILTER (lines = 0) AS unsold_products,
           coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue,
           coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
           coalesce(sum(profit), 0)::DECIMAL(18, 2) AS profit
    FROM shop_products
    JOIN earnings USING (product_id)
    GROUP BY ROLLUP (category, sub_category)
)
SELECT *,
       CASE WHEN revenue <> 0 THEN 100 * profit::DOUBLE / revenue
            WHEN profit = 0 THEN 0
            ELSE sign(profit) * 'Infinity'::DOUBLE END AS profit_margin
FROM rolled
