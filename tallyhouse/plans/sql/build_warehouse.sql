-- Rebuild the order facts and both dimensions, and return their control totals.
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
earnings AS (
    SELECT product_id,
           count(order_item_id) AS lines,
           coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue,
           coalesce(sum(quantity), 0)::BIGINT AS units_sold,
           coalesce(revenue - units_sold * cost, 0)::DECIMAL(18, 2) AS profit
    FROM shop_products
    LEFT JOIN shop_order_items USING (product_id)
    GROUP BY product_id, cost
)
SELECT 'fact_orders' AS table_name, count(*) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount_sum,
       coalesce(sum(lines), 0)::BIGINT AS count_sum
FROM priced
UNION ALL
SELECT 'dim_customers' AS table_name, count(*) AS row_count,
       coalesce(sum(total_spent), 0)::DECIMAL(18, 2) AS amount_sum,
       coalesce(sum(total_orders), 0)::BIGINT AS count_sum
FROM lifetime
UNION ALL
SELECT 'dim_products' AS table_name, count(*) AS row_count,
       coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS amount_sum,
       coalesce(sum(units_sold), 0)::BIGINT AS count_sum
FROM earnings
