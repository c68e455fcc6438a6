-- Exact RFM ranks, scores, code and segment of every customer.
WITH amounts AS (
    SELECT order_id, sum(total_amount) AS amount, count(product_id) AS lines
    FROM shop_order_items
    GROUP BY order_id
),
priced AS (
    SELECT o.*, coalesce(amount, 0) AS amount, coalesce(lines, 0) AS lines
    FROM shop_orders o
    LEFT JOIN amounts USING (order_id)
),
lifetime AS (
    SELECT customer_id,
           count(order_id) AS total_orders,
           coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total_spent,
           min(order_date) AS first_order,
           max(order_date) AS last_order,
           coalesce(DATE '2025-12-31' - max(order_date), 999)::INT AS days_since_last_order
    FROM shop_customers
    LEFT JOIN priced USING (customer_id)
    GROUP BY customer_id
),
ranked AS (
    SELECT customer_id,
           row_number() OVER (ORDER BY days_since_last_order, customer_id) AS r_rank,
           row_number() OVER (ORDER BY total_orders, customer_id) AS f_rank,
           row_number() OVER (ORDER BY total_spent, customer_id) AS m_rank,
           count(*) OVER () AS n
    FROM lifetime
)
SELECT customer_id, r_rank, f_rank, m_rank,
       5 - greatest(ceil(4 * (r_rank - 1) / greatest(n - 1, 1)), 1)::INT AS r_score,
       greatest(ceil(4 * (f_rank - 1) / greatest(n - 1, 1)), 1)::INT AS f_score,
       greatest(ceil(4 * (m_rank - 1) / greatest(n - 1, 1)), 1)::INT AS m_score,
       100 * r_score + 10 * f_score + m_score AS rfm_score,
       ['🏆 Champions', '⭐ Loyal', '🔄 Potential Loyalists', '⚠️ At Risk'][5 - r_score]
           AS rfm_segment
FROM ranked
