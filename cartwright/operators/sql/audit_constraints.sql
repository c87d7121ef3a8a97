-- Number of violating rows per violated (table, constraint).
SELECT table_name, constraint_name, SUM(n_rows) AS n_violations FROM (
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
UNION ALL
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
UNION ALL
SELECT 'shop_orders' AS table_name, 'unique:payment_det_id' AS constraint_name, CAST(payment_det_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM shop_orders WHERE payment_det_id IS NOT NULL GROUP BY payment_det_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'payment_details' AS table_name, 'unique:order_id' AS constraint_name, CAST(order_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows
FROM payment_details WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
UNION ALL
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
UNION ALL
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
) v
GROUP BY table_name, constraint_name
