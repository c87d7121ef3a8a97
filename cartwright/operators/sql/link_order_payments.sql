-- Every order row with its link set to the (smallest) payment that names it.
SELECT o.order_id, o.status, o.total_amount, o.created_at, o.modified_at, o.user_id,
       COALESCE((SELECT MIN(p.payment_det_id) FROM payment_details p
                 WHERE p.order_id = o.order_id), o.payment_det_id) AS payment_det_id
FROM shop_orders o
