-- Order snapshot after replaying the order update feed.
WITH start AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
                  ORDER BY modified_at DESC NULLS LAST, status DESC NULLS LAST) AS rn
        FROM shop_orders
    ) WHERE rn = 1
),
ch AS (
    SELECT DISTINCT seq, changed_at, order_id, sets_status, status, sets_total, total_amount
    FROM order_changes
),
k AS (
    SELECT ch.*, s.status AS s0, s.total_amount AS t0,
           MIN(CASE WHEN ch.sets_status AND ch.status IS NOT NULL THEN ch.seq END)
               OVER (PARTITION BY ch.order_id) AS first_ok
    FROM ch JOIN start s ON s.order_id = ch.order_id
    WHERE ch.sets_status OR ch.sets_total
),
applied AS (
    SELECT * FROM k
    WHERE NOT (sets_status AND status IS NULL) AND (s0 IS NOT NULL OR seq >= first_ok)
),
last AS (
    SELECT order_id,
           arg_max(status, seq) FILTER (WHERE sets_status) AS st,
           arg_max({'v': total_amount}, seq) FILTER (WHERE sets_total) AS tt
    FROM applied GROUP BY order_id
),
snapshot AS (
    SELECT s.order_id, COALESCE(l.st, s.status) AS status,
           CASE WHEN l.tt IS NULL THEN s.total_amount ELSE l.tt.v END AS total_amount,
           s.created_at, s.modified_at, s.user_id, s.payment_det_id
    FROM start s LEFT JOIN last l ON l.order_id = s.order_id
)
SELECT * FROM snapshot
