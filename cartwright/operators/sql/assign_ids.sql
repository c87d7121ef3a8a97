-- Consecutive ids from 1 in seq order for the distinct order updates.
SELECT seq, row_number() OVER (ORDER BY seq) AS change_id
FROM (SELECT DISTINCT seq FROM order_changes)
