-- NULLs in mandatory columns, per table, column and row key.
SELECT 'shop_users' AS table_name, 'not_null:user_id' AS constraint_name, CAST(user_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM shop_users WHERE user_id IS NULL GROUP BY 3
UNION ALL
SELECT 'shop_users' AS table_name, 'not_null:passwd' AS constraint_name, CAST(user_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM shop_users WHERE passwd IS NULL GROUP BY 3
UNION ALL
SELECT 'shop_users' AS table_name, 'not_null:created_at' AS constraint_name, CAST(user_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM shop_users WHERE created_at IS NULL GROUP BY 3
UNION ALL
SELECT 'shop_users' AS table_name, 'not_null:modified_at' AS constraint_name, CAST(user_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM shop_users WHERE modified_at IS NULL GROUP BY 3
UNION ALL
SELECT 'products' AS table_name, 'not_null:product_id' AS constraint_name, CAST(product_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM products WHERE product_id IS NULL GROUP BY 3
UNION ALL
SELECT 'products' AS table_name, 'not_null:price' AS constraint_name, CAST(product_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM products WHERE price IS NULL GROUP BY 3
UNION ALL
SELECT 'products' AS table_name, 'not_null:category' AS constraint_name, CAST(product_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM products WHERE category IS NULL GROUP BY 3
UNION ALL
SELECT 'products' AS table_name, 'not_null:created_at' AS constraint_name, CAST(product_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM products WHERE created_at IS NULL GROUP BY 3
UNION ALL
SELECT 'products' AS table_name, 'not_null:updated_at' AS constraint_name, CAST(product_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM products WHERE updated_at IS NULL GROUP BY 3
UNION ALL
SELECT 'shop_orders' AS table_name, 'not_null:order_id' AS constraint_name, CAST(order_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM shop_orders WHERE order_id IS NULL GROUP BY 3
UNION ALL
SELECT 'order_lines' AS table_name, 'not_null:order_product_id' AS constraint_name, CAST(order_product_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM order_lines WHERE order_product_id IS NULL GROUP BY 3
UNION ALL
SELECT 'order_lines' AS table_name, 'not_null:quantity' AS constraint_name, CAST(order_product_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM order_lines WHERE quantity IS NULL GROUP BY 3
UNION ALL
SELECT 'order_lines' AS table_name, 'not_null:created_at' AS constraint_name, CAST(order_product_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM order_lines WHERE created_at IS NULL GROUP BY 3
UNION ALL
SELECT 'order_lines' AS table_name, 'not_null:updated_at' AS constraint_name, CAST(order_product_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM order_lines WHERE updated_at IS NULL GROUP BY 3
UNION ALL
SELECT 'order_lines' AS table_name, 'not_null:order_id' AS constraint_name, CAST(order_product_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM order_lines WHERE order_id IS NULL GROUP BY 3
UNION ALL
SELECT 'payment_methods' AS table_name, 'not_null:payment_id' AS constraint_name, CAST(payment_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM payment_methods WHERE payment_id IS NULL GROUP BY 3
UNION ALL
SELECT 'payment_methods' AS table_name, 'not_null:pay_type' AS constraint_name, CAST(payment_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM payment_methods WHERE pay_type IS NULL GROUP BY 3
UNION ALL
SELECT 'payment_methods' AS table_name, 'not_null:created_at' AS constraint_name, CAST(payment_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM payment_methods WHERE created_at IS NULL GROUP BY 3
UNION ALL
SELECT 'payment_methods' AS table_name, 'not_null:modified_at' AS constraint_name, CAST(payment_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM payment_methods WHERE modified_at IS NULL GROUP BY 3
UNION ALL
SELECT 'payment_details' AS table_name, 'not_null:payment_det_id' AS constraint_name, CAST(payment_det_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM payment_details WHERE payment_det_id IS NULL GROUP BY 3
UNION ALL
SELECT 'payment_details' AS table_name, 'not_null:status' AS constraint_name, CAST(payment_det_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM payment_details WHERE status IS NULL GROUP BY 3
UNION ALL
SELECT 'payment_details' AS table_name, 'not_null:amount' AS constraint_name, CAST(payment_det_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM payment_details WHERE amount IS NULL GROUP BY 3
UNION ALL
SELECT 'payment_details' AS table_name, 'not_null:created_at' AS constraint_name, CAST(payment_det_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM payment_details WHERE created_at IS NULL GROUP BY 3
UNION ALL
SELECT 'payment_details' AS table_name, 'not_null:modified_at' AS constraint_name, CAST(payment_det_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM payment_details WHERE modified_at IS NULL GROUP BY 3
UNION ALL
SELECT 'payment_details' AS table_name, 'not_null:order_id' AS constraint_name, CAST(payment_det_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM payment_details WHERE order_id IS NULL GROUP BY 3
UNION ALL
SELECT 'discounts' AS table_name, 'not_null:discount_id' AS constraint_name, CAST(discount_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM discounts WHERE discount_id IS NULL GROUP BY 3
UNION ALL
SELECT 'discounts' AS table_name, 'not_null:discount_type' AS constraint_name, CAST(discount_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM discounts WHERE discount_type IS NULL GROUP BY 3
UNION ALL
SELECT 'discounts' AS table_name, 'not_null:status' AS constraint_name, CAST(discount_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM discounts WHERE status IS NULL GROUP BY 3
UNION ALL
SELECT 'discounts' AS table_name, 'not_null:start_on' AS constraint_name, CAST(discount_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM discounts WHERE start_on IS NULL GROUP BY 3
UNION ALL
SELECT 'discounts' AS table_name, 'not_null:ends_on' AS constraint_name, CAST(discount_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM discounts WHERE ends_on IS NULL GROUP BY 3
UNION ALL
SELECT 'line_discounts' AS table_name, 'not_null:orderproduct_id' AS constraint_name, CAST(orderproduct_id AS VARCHAR) || ',' || CAST(discount_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM line_discounts WHERE orderproduct_id IS NULL GROUP BY 3
UNION ALL
SELECT 'line_discounts' AS table_name, 'not_null:discount_id' AS constraint_name, CAST(orderproduct_id AS VARCHAR) || ',' || CAST(discount_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM line_discounts WHERE discount_id IS NULL GROUP BY 3
UNION ALL
SELECT 'order_log' AS table_name, 'not_null:order_id' AS constraint_name, CAST(log_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM order_log WHERE order_id IS NULL GROUP BY 3
UNION ALL
SELECT 'order_log' AS table_name, 'not_null:status' AS constraint_name, CAST(log_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM order_log WHERE status IS NULL GROUP BY 3
UNION ALL
SELECT 'order_log' AS table_name, 'not_null:msg' AS constraint_name, CAST(log_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM order_log WHERE msg IS NULL GROUP BY 3
UNION ALL
SELECT 'order_log' AS table_name, 'not_null:reported' AS constraint_name, CAST(log_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM order_log WHERE reported IS NULL GROUP BY 3
