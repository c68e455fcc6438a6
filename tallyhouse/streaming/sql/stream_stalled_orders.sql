-- The orders that stay in processing too long, with alerts withdrawn on late news.
WITH entries AS (
    SELECT order_id, changed_at, update_id
    FROM order_updates
    WHERE NOT is_deleted AND status = 'Processing'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at, update_id) = 1
),
stays AS (
    SELECT e.order_id, e.changed_at AS processing_since, min(u.changed_at) AS resolved_at
    FROM entries e
    LEFT JOIN order_updates u ON u.order_id = e.order_id
          AND (u.changed_at, u.update_id) > (e.changed_at, e.update_id)
          AND (u.is_deleted OR u.status <> 'Processing')
    GROUP BY ALL
)
SELECT * FROM stays
WHERE coalesce(resolved_at, (SELECT max(changed_at) FROM order_updates))
      > processing_since + INTERVAL 48 HOUR
