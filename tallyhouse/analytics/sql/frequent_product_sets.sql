-- Sets of products that are often ordered together, as candidates for bundles.
WITH baskets AS (
    SELECT DISTINCT order_id, product_id FROM shop_order_items WHERE product_id IS NOT NULL
),
ones AS (
    SELECT order_id, [product_id] AS members FROM baskets
),
twos AS (
    SELECT s.order_id, list_append(members, product_id) AS members
    FROM ones s
    JOIN baskets b ON b.order_id = s.order_id AND product_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY s.members, product_id) >= 10
),
threes AS (
    SELECT s.order_id, list_append(members, product_id) AS members
    FROM twos s
    JOIN baskets b ON b.order_id = s.order_id AND product_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY s.members, product_id) >= 10
),
fours AS (
    SELECT s.order_id, list_append(members, product_id) AS members
    FROM threes s
    JOIN baskets b ON b.order_id = s.order_id AND product_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY s.members, product_id) >= 10
)
SELECT array_to_string(members, ',') AS product_ids, len(members)::INT AS set_size,
       count(*) AS order_count
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY members
