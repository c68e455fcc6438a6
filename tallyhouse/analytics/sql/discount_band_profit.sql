-- Revenue given up, profit and loss-making lines per category and depth of discount.
WITH single_lines AS (
    SELECT DISTINCT * FROM shop_order_items
)
SELECT category,
       CASE WHEN discount_percent <= 0 THEN 'none'
            WHEN discount_percent <= 0.10 THEN 'low'
            WHEN discount_percent <= 0.20 THEN 'medium'
            WHEN discount_percent <= 0.30 THEN 'high'
            ELSE 'extreme' END AS band,
       count(*) AS line_count, sum(quantity)::BIGINT AS units_sold,
       sum(total_amount)::DECIMAL(18, 2) AS revenue,
       sum(quantity * unit_price - total_amount)::DECIMAL(18, 2) AS discount_given,
       sum(total_amount - quantity * cost)::DECIMAL(18, 2) AS profit,
       count(*) FILTER (total_amount < quantity * cost) AS loss_lines
FROM single_lines
JOIN shop_products USING (product_id)
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND discount_percent IS NOT NULL
  AND total_amount IS NOT NULL AND category IS NOT NULL AND cost IS NOT NULL
GROUP BY ALL
