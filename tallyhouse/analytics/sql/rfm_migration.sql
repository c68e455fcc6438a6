-- How many customers moved between RFM segments from one quarter end to the next.
WITH snapshots AS (
    SELECT customer_id,
           unnest(['2024-12-31', '2025-03-31', '2025-06-30', '2025-09-30', '2025-12-31'])::DATE
               AS as_of
    FROM shop_customers
),
idle AS (
    SELECT s.customer_id, as_of, coalesce(as_of - max(order_date), 999) AS days
    FROM snapshots s
    LEFT JOIN shop_orders o ON o.customer_id = s.customer_id AND order_date <= as_of
    GROUP BY s.customer_id, as_of
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY days, customer_id) AS place,
           count(*) OVER (PARTITION BY as_of) AS n
    FROM idle
),
segmented AS (
    SELECT *, ['🏆 Champions', '⭐ Loyal', '🔄 Potential Loyalists', '⚠️ At Risk'][
               greatest(ceil(4 * (place - 1) / greatest(n - 1, 1)), 1)::INT
           ] AS rfm_segment
    FROM ranked
),
moves AS (
    SELECT as_of, lag(rfm_segment) OVER (PARTITION BY customer_id ORDER BY as_of) AS from_segment,
           rfm_segment AS to_segment
    FROM segmented
)
SELECT *, count(*) AS customer_count FROM moves WHERE from_segment IS NOT NULL GROUP BY ALL
