WITH changes AS (SELECT DISTINCT seq, changed_at, payment_det_id, status FROM payment_changes
                 WHERE received_at <= changed_at + INTERVAL 2 DAY)
SELECT changed_at::DATE AS day, c.status, count(*) AS n_changes,
       coalesce(sum(p.amount), 0)::BIGINT AS amount
FROM changes c LEFT JOIN payment_details p USING (payment_det_id) GROUP BY ALL
