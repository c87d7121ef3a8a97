-- Order links whose payment does not name the order back.
SELECT DISTINCT o.order_id, o.payment_det_id,
       (SELECT MIN(p.order_id) FROM payment_details p
        WHERE p.payment_det_id = o.payment_det_id) AS payment_order_id
FROM shop_orders o
WHERE o.payment_det_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM payment_details p
                  WHERE p.payment_det_id = o.payment_det_id AND p.order_id = o.order_id)
