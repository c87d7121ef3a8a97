-- Orders with status INITIAL set to BLOCKED.
SELECT order_id,
       CASE WHEN status = 'INITIAL' THEN 'BLOCKED' ELSE status END AS status,
       total_amount, created_at, modified_at, user_id, payment_det_id
FROM shop_orders
