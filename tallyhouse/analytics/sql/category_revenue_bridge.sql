-- Each category's yearly change in revenue, by volume, price, new and dropped products.
WITH single_orders AS (
    SELECT DISTINCT * FROM shop_orders
),
single_lines AS (
    SELECT DISTINCT * FROM shop_order_items
),
yearly AS (
    SELECT category, product_id,
           coalesce(sum(quantity) FILTER (year(order_date) = 2024), 0) AS u0,
           coalesce(sum(quantity) FILTER (year(order_date) = 2025), 0) AS u1,
           coalesce(sum(total_amount) FILTER (year(order_date) = 2024), 0) AS r0,
           coalesce(sum(total_amount) FILTER (year(order_date) = 2025), 0) AS r1,
           (u1 - u0) * (100 * r0)::HUGEINT // nullif(u0, 0) * 0.01 AS volume
    FROM single_lines
    JOIN single_orders USING (order_id)
    JOIN shop_products USING (product_id)
    WHERE year(order_date) IN (2024, 2025) AND category IS NOT NULL
    GROUP BY category, product_id
)
SELECT category, sum(r0)::DECIMAL(18, 2) AS revenue_before,
       sum(if(u0 > 0 AND u1 > 0, volume, 0))::DECIMAL(18, 2) AS volume_effect,
       sum(if(u0 > 0 AND u1 > 0, r1 - r0 - volume, 0))::DECIMAL(18, 2) AS price_effect,
       sum(if(u0 <= 0 AND u1 > 0, r1 - r0, 0))::DECIMAL(18, 2) AS new_products,
       sum(if(u1 <= 0, r1 - r0, 0))::DECIMAL(18, 2) AS dropped_products,
       sum(r1)::DECIMAL(18, 2) AS revenue
FROM yearly
GROUP BY category
