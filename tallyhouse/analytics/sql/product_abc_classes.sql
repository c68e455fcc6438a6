-- The catalogue ranked by revenue, in classes A, B and C by cumulative share.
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
ranked AS (
    SELECT *, row_number() OVER w AS position, sum(revenue) OVER w AS so_far,
           sum(revenue) OVER () AS overall
    FROM earnings
    WHERE revenue > 0
    WINDOW w AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, position, 100 * so_far::DOUBLE / overall AS cumulative_pct,
       CASE WHEN so_far - revenue < 0.80 * overall THEN 'A'
            WHEN so_far - revenue < 0.95 * overall THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
