-- PAID revenue per category on the order snapshot after the cascade.
WITH start AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
                  ORDER BY modified_at DESC NULLS LAST, status DESC NULLS LAST) AS rn
        FROM shop_orders
    ) WHERE rn = 1
),
pch AS (
    SELECT r.seq, r.changed_at, l.order_id,
           CASE r.status WHEN 'PAID' THEN 'IN_PREPARATION'
                         WHEN 'IN_PROGRESS' THEN 'IN_PROCESS'
                         WHEN 'UNPAID' THEN 'AWAIT_PAYMENT'
                         ELSE 'BLOCKED' END AS status
    FROM (
        SELECT k.*, COALESCE(lag(k.status) OVER (PARTITION BY k.payment_det_id ORDER BY k.seq),
                             k.s0) AS prev
        FROM (
            SELECT c.*, p.status AS s0
            FROM (SELECT DISTINCT seq, changed_at, payment_det_id, status FROM payment_changes) c
            JOIN payment_details p ON p.payment_det_id = c.payment_det_id
        ) k
    ) r
    JOIN (SELECT DISTINCT payment_det_id, order_id FROM shop_orders
          WHERE payment_det_id IS NOT NULL) l ON l.payment_det_id = r.payment_det_id
    WHERE r.prev IS DISTINCT FROM 'PAID'
),
ch AS (
    SELECT DISTINCT seq, changed_at, order_id, sets_status, status, sets_total, total_amount
    FROM order_changes
    UNION ALL
    SELECT seq, changed_at, order_id, TRUE, status, FALSE, CAST(NULL AS DECIMAL(10, 2))
    FROM pch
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
SELECT p.category,
       SUM(CASE WHEN o.status = 'PAID' THEN l.quantity * p.price ELSE 0 END) AS revenue
FROM snapshot o
JOIN order_lines l ON o.order_id = l.order_id
JOIN products p ON l.product_id = p.product_id
GROUP BY p.category
ORDER BY p.category
