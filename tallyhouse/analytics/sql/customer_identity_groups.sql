-- Groups of accounts that share an email or phone, directly or through other accounts.
WITH RECURSIVE contacts AS (
    SELECT customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS contact
    FROM shop_customers WHERE email LIKE '%@%'
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact
    FROM shop_customers WHERE length(contact) >= 7
),
seeds AS (
    SELECT customer_id FROM shop_customers
    EXCEPT
    SELECT customer_id FROM contacts
    QUALIFY customer_id > min(customer_id) OVER (PARTITION BY contact)
),
reached AS (
    SELECT customer_id AS seed, customer_id FROM seeds
    UNION
    SELECT seed, customer_id
    FROM (SELECT DISTINCT seed, contact FROM reached JOIN contacts USING (customer_id))
    JOIN contacts USING (contact)
)
SELECT customer_id, min(seed) AS group_id, count(*) OVER (PARTITION BY min(seed)) AS group_size
FROM reached
GROUP BY customer_id
