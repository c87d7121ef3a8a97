-- Distinct orders no payment row names, with their stored link.
SELECT order_id, MAX(payment_det_id) AS payment_det_id
FROM shop_orders
WHERE order_id NOT IN (SELECT order_id FROM payment_details)
GROUP BY order_id
