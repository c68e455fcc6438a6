-- Product profit at the cost in force on each order's date.
WITH single_orders AS (
    SELECT DISTINCT * FROM shop_orders
),
single_lines AS (
    SELECT DISTINCT * FROM shop_order_items
),
entries AS (
    SELECT * FROM price_changes
    QUALIFY row_number() OVER (PARTITION BY product_id, effective_date ORDER BY change_id DESC) = 1
),
periods AS (
    SELECT *, lead(effective_date) OVER (PARTITION BY product_id ORDER BY effective_date) AS until
    FROM entries
),
costed AS (
    SELECT l.product_id, coalesce(total_amount, 0) AS amount, coalesce(quantity, 0) AS units,
           h.cost IS NULL AS fell_back, coalesce(h.cost, p.cost) AS unit_cost
    FROM single_lines l
    JOIN single_orders USING (order_id)
    JOIN shop_products p USING (product_id)
    LEFT JOIN periods h ON h.product_id = l.product_id AND order_date >= effective_date
                       AND order_date < coalesce(until, DATE 'infinity')
)
SELECT product_id, sum(amount)::DECIMAL(18, 2) AS revenue, sum(units)::BIGINT AS units_sold,
       count(*) FILTER (fell_back) AS fallback_lines,
       if(count(unit_cost) = count(*), sum(amount - units * unit_cost), NULL)::DECIMAL(18, 2)
           AS profit
FROM costed
GROUP BY product_id
