-- Each change of a list price, with the units sold in the four weeks before and after.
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
changes AS (
    SELECT product_id, effective_date,
           lag(price) OVER (PARTITION BY product_id ORDER BY effective_date) AS old_price,
           price AS new_price
    FROM entries
    WHERE price IS NOT NULL
    QUALIFY old_price <> new_price
),
sales AS (
    FROM single_lines JOIN single_orders USING (order_id)
),
observed AS (
    SELECT effective_date,
           count(*) FILTER (step < 0 AND effective_date + step::INT BETWEEN first AND last) AS before,
           count(*) FILTER (step >= 0 AND effective_date + step::INT BETWEEN first AND last) AS after
    FROM (SELECT DISTINCT effective_date FROM changes), range(-28, 28) steps(step),
         (SELECT min(order_date) AS first, max(order_date) AS last FROM shop_orders)
    GROUP BY effective_date
)
SELECT c.*, 100 * (new_price - old_price)::DOUBLE / nullif(old_price, 0) AS price_pct,
       coalesce(sum(quantity) FILTER (order_date < effective_date), 0)::BIGINT AS units_before,
       coalesce(sum(quantity) FILTER (order_date >= effective_date), 0)::BIGINT AS units_after,
       before::INT AS days_before, after::INT AS days_after
FROM changes c
JOIN observed USING (effective_date)
LEFT JOIN sales s ON s.product_id = c.product_id
                 AND order_date BETWEEN effective_date - 28 AND effective_date + 27
GROUP BY ALL
