-- Payment snapshot after applying the payment status feed.
WITH last AS (
    SELECT payment_det_id, arg_max(status, seq) AS st FROM payment_changes GROUP BY payment_det_id
)
SELECT p.payment_det_id, COALESCE(l.st, p.status) AS status, p.amount, p.created_at,
       p.modified_at, p.order_id, p.payment_id
FROM payment_details p LEFT JOIN last l ON l.payment_det_id = p.payment_det_id
