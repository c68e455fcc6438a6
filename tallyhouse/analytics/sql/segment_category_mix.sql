-- What each RFM segment buys: buyers, revenue and its share, per category.
WITH lifetime AS (
    SELECT customer_id,
           coalesce(DATE '2025-12-31' - max(order_date), 999)::INT AS days_since_last_order
    FROM shop_customers
    LEFT JOIN shop_orders USING (customer_id)
    GROUP BY customer_id
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY days_since_last_order, customer_id) AS place,
           count(*) OVER () AS n
    FROM lifetime
),
segmented AS (
    SELECT *, ['🏆 Champions', '⭐ Loyal', '🔄 Potential Loyalists', '⚠️ At Risk'][
               greatest(ceil(4 * (place - 1) / greatest(n - 1, 1)), 1)::INT
           ] AS rfm_segment
    FROM ranked
),
single_orders AS (
    SELECT DISTINCT * FROM shop_orders
),
single_lines AS (
    SELECT DISTINCT * FROM shop_order_items
),
mix AS (
    SELECT rfm_segment, category, count(DISTINCT customer_id) AS buyers,
           coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
    FROM single_lines
    JOIN single_orders USING (order_id)
    JOIN segmented USING (customer_id)
    JOIN shop_products USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY rfm_segment), 0)
              AS revenue_pct
FROM mix
