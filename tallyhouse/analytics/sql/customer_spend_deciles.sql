-- How much of all spend comes from the top tenth of buyers, from the next, and so on.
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
    SELECT total_spent AS spent, count(*) OVER () AS n,
           row_number() OVER (ORDER BY total_spent DESC, customer_id) AS place
    FROM lifetime
    WHERE total_orders > 0
),
deciles AS (
    SELECT greatest(ceil(10 * (place - 1) / greatest(n - 1, 1)), 1)::INT AS decile,
           count(*) AS buyers, min(spent) AS min_spent, sum(spent)::DECIMAL(18, 2) AS total_spent
    FROM ranked
    GROUP BY decile
)
SELECT *, 100 * total_spent::DOUBLE / nullif(sum(total_spent) OVER (), 0) AS pct,
       100 * (sum(total_spent) OVER (ORDER BY decile))::DOUBLE
           / nullif(sum(total_spent) OVER (), 0) AS cumulative_pct
FROM deciles
