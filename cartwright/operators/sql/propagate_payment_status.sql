-- Order status updates caused by payment status changes.
WITH pch AS (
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
)
SELECT seq, changed_at, order_id, status FROM pch
