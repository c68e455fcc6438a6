-- How many more units a line sells as its discount grows, per sub-category.
WITH single_lines AS (
    SELECT DISTINCT * FROM shop_order_items
),
fits AS (
    SELECT category, sub_category, count(*) AS line_count,
           count(DISTINCT discount_percent) > 1 AS x_varies,
           count(DISTINCT quantity) > 1 AS y_varies,
           regr_slope(quantity, discount_percent) AS slope,
           regr_intercept(quantity, discount_percent) AS intercept,
           corr(quantity, discount_percent) AS r
    FROM single_lines
    JOIN shop_products USING (product_id)
    WHERE quantity > 0 AND discount_percent BETWEEN 0 AND 0.30
      AND category IS NOT NULL AND sub_category IS NOT NULL
    GROUP BY ALL
)
SELECT category, sub_category, line_count, if(x_varies, slope, NULL) AS slope,
       if(x_varies, intercept, NULL) AS intercept,
       if(x_varies AND y_varies, r * r, NULL) AS r_squared
FROM fits
