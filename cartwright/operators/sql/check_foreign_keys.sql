-- Child rows whose link matches no parent row.
SELECT 'shop_orders' AS table_name, 'fk:payment_det_id' AS constraint_name, CAST(order_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM shop_orders WHERE payment_det_id IS NOT NULL AND payment_det_id NOT IN (SELECT payment_det_id FROM payment_details WHERE payment_det_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'shop_orders' AS table_name, 'fk:user_id' AS constraint_name, CAST(order_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM shop_orders WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'order_lines' AS table_name, 'fk:order_id' AS constraint_name, CAST(order_product_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'order_lines' AS table_name, 'fk:product_id' AS constraint_name, CAST(order_product_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM order_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'payment_methods' AS table_name, 'fk:user_id' AS constraint_name, CAST(payment_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM payment_methods WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'payment_details' AS table_name, 'fk:order_id' AS constraint_name, CAST(payment_det_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM payment_details WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'payment_details' AS table_name, 'fk:payment_id' AS constraint_name, CAST(payment_det_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM payment_details WHERE payment_id IS NOT NULL AND payment_id NOT IN (SELECT payment_id FROM payment_methods WHERE payment_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'line_discounts' AS table_name, 'fk:discount_id' AS constraint_name, CAST(orderproduct_id AS VARCHAR) || ',' || CAST(discount_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM line_discounts WHERE discount_id IS NOT NULL AND discount_id NOT IN (SELECT discount_id FROM discounts WHERE discount_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'line_discounts' AS table_name, 'fk:orderproduct_id' AS constraint_name, CAST(orderproduct_id AS VARCHAR) || ',' || CAST(discount_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM line_discounts WHERE orderproduct_id IS NOT NULL AND orderproduct_id NOT IN (SELECT order_product_id FROM order_lines WHERE order_product_id IS NOT NULL) GROUP BY 3
