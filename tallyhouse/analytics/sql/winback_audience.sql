-- Lapsed repeat buyers who can still be reached, with the category they spent most on.
WITH single_orders AS (
    SELECT DISTINCT * FROM shop_orders
),
single_lines AS (
    SELECT DISTINCT * FROM shop_order_items
),
amounts AS (
    SELECT order_id, sum(total_amount) AS amount, count(product_id) AS lines
    FROM single_lines
    GROUP BY order_id
),
priced AS (
    SELECT o.*, coalesce(amount, 0) AS amount, coalesce(lines, 0) AS lines
    FROM single_orders o
    LEFT JOIN amounts USING (order_id)
),
favourites AS (
    SELECT customer_id, category AS top_category
    FROM single_lines
    JOIN single_orders USING (order_id)
    JOIN shop_products USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY coalesce(sum(total_amount), 0) DESC, category) = 1
)
SELECT customer_id, email, (DATE '2025-12-31' - max(order_date))::INT AS days_since_last_order,
       count(*) AS total_orders, sum(amount)::DECIMAL(18, 2) AS total_spent, top_category
FROM shop_customers
JOIN priced USING (customer_id)
LEFT JOIN favourites USING (customer_id)
WHERE is_active AND email LIKE '%@%'
GROUP BY customer_id, email, top_category
HAVING count(*) >= 2 AND days_since_last_order > 180
