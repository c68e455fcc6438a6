-- Publish each product's prices and costs with the periods in which they held.
WITH entries AS (
    SELECT * FROM price_changes
    QUALIFY row_number() OVER (PARTITION BY product_id, effective_date ORDER BY change_id DESC) = 1
),
starts AS (
    SELECT * FROM entries
    WINDOW w AS (PARTITION BY product_id ORDER BY effective_date)
    QUALIFY row_number() OVER w = 1
         OR price IS DISTINCT FROM lag(price) OVER w
         OR cost IS DISTINCT FROM lag(cost) OVER w
)
SELECT product_id, (row_number() OVER w)::INT AS version, price, cost,
       effective_date AS valid_from, lead(effective_date) OVER w AS valid_to
FROM starts
WINDOW w AS (PARTITION BY product_id ORDER BY effective_date)
