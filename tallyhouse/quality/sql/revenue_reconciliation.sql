-- Revenue by lines, facts, customers and products, with what explains the differences.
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
of_lines AS (
    SELECT sum(total_amount) AS line_revenue,
           sum(total_amount) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders))
               AS orphan_revenue,
           sum(total_amount) FILTER (p.product_id IS NOT NULL) AS product_revenue,
           sum(total_amount) FILTER (p.product_id IS NULL) AS no_product_revenue
    FROM shop_order_items
    LEFT JOIN shop_products p USING (product_id)
),
of_facts AS (
    SELECT sum(amount) AS fact_revenue,
           sum(amount) FILTER (nth > 1) AS repeat_revenue,
           sum(amount) FILTER (c.customer_id IS NOT NULL) AS customer_revenue,
           sum(amount) FILTER (c.customer_id IS NULL) AS no_customer_revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS nth FROM priced)
    LEFT JOIN shop_customers c USING (customer_id)
)
SELECT coalesce(line_revenue, 0)::DECIMAL(18, 2) AS line_revenue,
       coalesce(orphan_revenue, 0)::DECIMAL(18, 2) AS orphan_revenue,
       coalesce(repeat_revenue, 0)::DECIMAL(18, 2) AS repeat_revenue,
       coalesce(fact_revenue, 0)::DECIMAL(18, 2) AS fact_revenue,
       coalesce(customer_revenue, 0)::DECIMAL(18, 2) AS customer_revenue,
       coalesce(no_customer_revenue, 0)::DECIMAL(18, 2) AS no_customer_revenue,
       coalesce(product_revenue, 0)::DECIMAL(18, 2) AS product_revenue,
       coalesce(no_product_revenue, 0)::DECIMAL(18, 2) AS no_product_revenue
FROM of_lines POSITIONAL JOIN of_facts
