-- Order updates that cannot be applied: unknown order, or the status would be NULL.
WITH start AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
                  ORDER BY modified_at DESC NULLS LAST, status DESC NULLS LAST) AS rn
        FROM shop_orders
    ) WHERE rn = 1
),
ch AS (
    SELECT DISTINCT seq, order_id, sets_status, status, sets_total FROM order_changes
    WHERE sets_status OR sets_total
),
t AS (
    SELECT ch.*, s.order_id IS NOT NULL AS known, s.status AS s0,
           MIN(CASE WHEN ch.sets_status AND ch.status IS NOT NULL THEN ch.seq END)
               OVER (PARTITION BY ch.order_id) AS first_ok
    FROM ch LEFT JOIN start s ON s.order_id = ch.order_id
)
SELECT seq, order_id, CASE WHEN NOT known THEN 'unknown_order' ELSE 'null_status' END AS reason
FROM t
WHERE NOT known
   OR (sets_status AND status IS NULL)
   OR NOT (s0 IS NOT NULL OR COALESCE(seq >= first_ok, FALSE))
