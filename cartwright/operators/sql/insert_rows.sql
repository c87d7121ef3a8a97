-- Catalogue plus every distinct submitted row of a new discount id, as inserts.
SELECT discount_id, description, discount_type, percent_value, amount, status,
       start_on, ends_on, created_at, modified_at
FROM discounts
UNION ALL
SELECT discount_id, description, discount_type, percent_value, amount, status,
       start_on, ends_on, TIMESTAMP '2025-01-01 00:00:00' AS created_at, modified_at
FROM (SELECT DISTINCT * FROM discount_changes) c
WHERE c.discount_id NOT IN (SELECT discount_id FROM discounts)
