-- Audit rows of every applied order update, replayed in seq order.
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
r AS (
    SELECT seq, changed_at, order_id, t0,
           COALESCE(last_value(CASE WHEN sets_status THEN status END IGNORE NULLS) OVER wb, s0)
               AS old_status,
           COALESCE(last_value(CASE WHEN sets_status THEN status END IGNORE NULLS) OVER wn, s0)
               AS new_status,
           last_value(CASE WHEN sets_total THEN {'v': total_amount} END IGNORE NULLS) OVER wb AS tb,
           last_value(CASE WHEN sets_total THEN {'v': total_amount} END IGNORE NULLS) OVER wn AS tn
    FROM applied
    WINDOW wb AS (PARTITION BY order_id ORDER BY seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           wn AS (PARTITION BY order_id ORDER BY seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
v AS (
    SELECT seq, changed_at, order_id, old_status, new_status,
           CASE WHEN tb IS NULL THEN t0 ELSE tb.v END AS old_total,
           CASE WHEN tn IS NULL THEN t0 ELSE tn.v END AS new_total
    FROM r
)
SELECT (SELECT COALESCE(MAX(log_id), 0) FROM order_log)
           + row_number() OVER (ORDER BY seq, order_id) AS log_id,
       seq, order_id, new_status AS status,
       CASE WHEN old_status <> new_status
                THEN 'Order: ' || order_id || ' changed status to: ' || new_status
            WHEN old_total <> new_total
                THEN 'Order: ' || order_id || ' changed total amount to: '
                     || regexp_replace(regexp_replace(CAST(new_total AS VARCHAR),
                                                      '[.]?0{1,2}$', ''), '^(-?)0[.]', '\1.')
            ELSE 'Order: ' || order_id || ' was updated without a change'
       END AS msg,
       changed_at AS reported
FROM v
