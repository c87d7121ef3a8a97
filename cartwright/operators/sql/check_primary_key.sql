-- NULL or repeated primary keys.
SELECT 'shop_users' AS table_name, 'pk' AS constraint_name, CAST(user_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM shop_users GROUP BY 3 HAVING CAST(user_id AS VARCHAR) IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'products' AS table_name, 'pk' AS constraint_name, CAST(product_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM products GROUP BY 3 HAVING CAST(product_id AS VARCHAR) IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'shop_orders' AS table_name, 'pk' AS constraint_name, CAST(order_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM shop_orders GROUP BY 3 HAVING CAST(order_id AS VARCHAR) IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'order_lines' AS table_name, 'pk' AS constraint_name, CAST(order_product_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM order_lines GROUP BY 3 HAVING CAST(order_product_id AS VARCHAR) IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'payment_methods' AS table_name, 'pk' AS constraint_name, CAST(payment_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM payment_methods GROUP BY 3 HAVING CAST(payment_id AS VARCHAR) IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'payment_details' AS table_name, 'pk' AS constraint_name, CAST(payment_det_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM payment_details GROUP BY 3 HAVING CAST(payment_det_id AS VARCHAR) IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'discounts' AS table_name, 'pk' AS constraint_name, CAST(discount_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM discounts GROUP BY 3 HAVING CAST(discount_id AS VARCHAR) IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'line_discounts' AS table_name, 'pk' AS constraint_name, CAST(orderproduct_id AS VARCHAR) || ',' || CAST(discount_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM line_discounts GROUP BY 3 HAVING CAST(orderproduct_id AS VARCHAR) || ',' || CAST(discount_id AS VARCHAR) IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'order_log' AS table_name, 'pk' AS constraint_name, CAST(log_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM order_log GROUP BY 3 HAVING CAST(log_id AS VARCHAR) IS NULL OR COUNT(*) > 1
