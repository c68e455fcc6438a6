-- Restore archived orders and quarantine damaged records; return both, told by is_valid.
WITH split AS (
    SELECT record_id,
           regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",]*),){8}') AS well_formed,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM order_csv_records
    WHERE record_text NOT IN ('', 'order_id,customer_id,order_date,status,shipping_address,'
                                  || 'payment_method,delivery_date,is_gift')
),
checked AS (
    SELECT *, well_formed AND f[1] IS NOT NULL
           AND list_bool_and([
               x IS NULL OR regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL
               FOR x IN [f[1], f[2]]])
           AND list_bool_and([
               x IS NULL OR regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                            AND x NOT LIKE '0000%' AND try_cast(x AS DATE) IS NOT NULL
               FOR x IN [f[3], f[7]]])
           AND (f[8] IS NULL OR lower(f[8]) IN ('true', 'false')) AS is_valid
    FROM split
)
SELECT record_id, is_valid, v[1]::BIGINT AS order_id, v[2]::BIGINT AS customer_id,
       v[3]::DATE AS order_date, v[4] AS status, v[5] AS shipping_address, v[6] AS payment_method,
       v[7]::DATE AS delivery_date, v[8]::BOOLEAN AS is_gift
FROM (SELECT *, CASE WHEN is_valid THEN f END AS v FROM checked)
