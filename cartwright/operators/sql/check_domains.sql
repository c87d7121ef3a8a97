-- Text beyond its declared length and totals beyond their precision.
SELECT 'shop_users' AS table_name, 'length:user_id' AS constraint_name, CAST(user_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM shop_users WHERE length(user_id) > 20 GROUP BY 3
UNION ALL
SELECT 'shop_users' AS table_name, 'length:passwd' AS constraint_name, CAST(user_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM shop_users WHERE length(passwd) > 60 GROUP BY 3
UNION ALL
SELECT 'products' AS table_name, 'length:description' AS constraint_name, CAST(product_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM products WHERE length(description) > 50 GROUP BY 3
UNION ALL
SELECT 'products' AS table_name, 'length:category' AS constraint_name, CAST(product_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM products WHERE length(category) > 15 GROUP BY 3
UNION ALL
SELECT 'shop_orders' AS table_name, 'length:status' AS constraint_name, CAST(order_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM shop_orders WHERE length(status) > 15 GROUP BY 3
UNION ALL
SELECT 'shop_orders' AS table_name, 'length:user_id' AS constraint_name, CAST(order_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM shop_orders WHERE length(user_id) > 20 GROUP BY 3
UNION ALL
SELECT 'shop_orders' AS table_name, 'precision:total_amount' AS constraint_name, CAST(order_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM shop_orders WHERE abs(total_amount) >= 100000000 GROUP BY 3
UNION ALL
SELECT 'payment_methods' AS table_name, 'length:pay_type' AS constraint_name, CAST(payment_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM payment_methods WHERE length(pay_type) > 15 GROUP BY 3
UNION ALL
SELECT 'payment_methods' AS table_name, 'length:account_num' AS constraint_name, CAST(payment_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM payment_methods WHERE length(account_num) > 25 GROUP BY 3
UNION ALL
SELECT 'payment_methods' AS table_name, 'length:card_number' AS constraint_name, CAST(payment_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM payment_methods WHERE length(card_number) > 19 GROUP BY 3
UNION ALL
SELECT 'payment_methods' AS table_name, 'length:cc_exp_date' AS constraint_name, CAST(payment_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM payment_methods WHERE length(cc_exp_date) > 14 GROUP BY 3
UNION ALL
SELECT 'payment_methods' AS table_name, 'length:cc_code' AS constraint_name, CAST(payment_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM payment_methods WHERE length(cc_code) > 4 GROUP BY 3
UNION ALL
SELECT 'payment_methods' AS table_name, 'length:user_id' AS constraint_name, CAST(payment_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM payment_methods WHERE length(user_id) > 20 GROUP BY 3
UNION ALL
SELECT 'payment_details' AS table_name, 'length:status' AS constraint_name, CAST(payment_det_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM payment_details WHERE length(status) > 15 GROUP BY 3
UNION ALL
SELECT 'discounts' AS table_name, 'length:description' AS constraint_name, CAST(discount_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM discounts WHERE length(description) > 30 GROUP BY 3
UNION ALL
SELECT 'discounts' AS table_name, 'length:discount_type' AS constraint_name, CAST(discount_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM discounts WHERE length(discount_type) > 15 GROUP BY 3
UNION ALL
SELECT 'discounts' AS table_name, 'length:status' AS constraint_name, CAST(discount_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM discounts WHERE length(status) > 15 GROUP BY 3
UNION ALL
SELECT 'order_log' AS table_name, 'length:status' AS constraint_name, CAST(log_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM order_log WHERE length(status) > 15 GROUP BY 3
UNION ALL
SELECT 'order_log' AS table_name, 'length:msg' AS constraint_name, CAST(log_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM order_log WHERE strlen(msg) > 150 GROUP BY 3
