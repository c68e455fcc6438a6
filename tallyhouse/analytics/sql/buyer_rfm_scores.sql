-- RFM measures, code and segment of each buyer, with their linked accounts taken together.
WITH RECURSIVE contacts AS (
    SELECT customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS contact
    FROM shop_customers WHERE email LIKE '%@%'
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact
    FROM shop_customers WHERE length(contact) >= 7
),
seeds AS (
    SELECT customer_id FROM shop_customers
    EXCEPT
    SELECT customer_id FROM contacts
    QUALIFY customer_id > min(customer_id) OVER (PARTITION BY contact)
),
reached AS (
    SELECT customer_id AS seed, customer_id FROM seeds
    UNION
    SELECT seed, customer_id
    FROM (SELECT DISTINCT seed, contact FROM reached JOIN contacts USING (customer_id))
    JOIN contacts USING (contact)
),
amounts AS (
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
buyers AS (
    SELECT group_id, count(*) AS accounts,
           coalesce(DATE '2025-12-31' - max(last_order), 999)::INT AS days_since_last_order,
           sum(total_orders)::BIGINT AS total_orders,
           sum(total_spent)::DECIMAL(18, 2) AS total_spent
    FROM (SELECT customer_id, min(seed) AS group_id FROM reached GROUP BY customer_id)
    JOIN lifetime USING (customer_id)
    GROUP BY group_id
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY days_since_last_order, group_id) AS r,
           row_number() OVER (ORDER BY total_orders, group_id) AS f,
           row_number() OVER (ORDER BY total_spent, group_id) AS m,
           count(*) OVER () AS n
    FROM buyers
)
SELECT * EXCLUDE (r, f, m, n),
       100 * (5 - greatest(ceil(4 * (r - 1) / greatest(n - 1, 1)), 1)::INT)
           + 10 * greatest(ceil(4 * (f - 1) / greatest(n - 1, 1)), 1)::INT
           + greatest(ceil(4 * (m - 1) / greatest(n - 1, 1)), 1)::INT AS rfm_score,
       ['🏆 Champions', '⭐ Loyal', '🔄 Potential Loyalists', '⚠️ At Risk'][5 - rfm_score // 100]
           AS rfm_segment
FROM ranked
