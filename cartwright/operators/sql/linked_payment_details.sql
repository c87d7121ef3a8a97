-- Payments that some order's link points back to.
SELECT * FROM payment_details p
WHERE EXISTS (SELECT 1 FROM shop_orders o WHERE o.payment_det_id = p.payment_det_id)
