-- Repeated non-NULL values on either side of the order-payment link.
SELECT 'shop_orders' AS table_name, 'unique:payment_det_id' AS constraint_name, CAST(payment_det_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM shop_orders WHERE payment_det_id IS NOT NULL GROUP BY payment_det_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'payment_details' AS table_name, 'unique:order_id' AS constraint_name, CAST(order_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM payment_details WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
