-- Per feed and seq: copies, whether the key is known, and late arrival.
WITH per_seq AS (
    SELECT 'order_changes' AS feed, seq, COUNT(*) AS n_copies, MIN(order_id) AS k,
           MIN(received_at) AS recv,
           MIN(order_id) IN (SELECT order_id FROM shop_orders) AS key_known
    FROM order_changes GROUP BY seq
    UNION ALL
    SELECT 'payment_changes', seq, COUNT(*), MIN(payment_det_id), MIN(received_at),
           MIN(payment_det_id) IN (SELECT payment_det_id FROM payment_details)
    FROM payment_changes GROUP BY seq
    UNION ALL
    SELECT 'discount_changes', seq, COUNT(*), MIN(discount_id), MIN(received_at),
           MIN(discount_id) IN (SELECT discount_id FROM discounts)
    FROM discount_changes GROUP BY seq
)
SELECT feed, seq, n_copies, key_known,
       COALESCE(MIN(recv) OVER (PARTITION BY feed, k ORDER BY seq
                                ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) < recv,
                FALSE) AS late
FROM per_seq
