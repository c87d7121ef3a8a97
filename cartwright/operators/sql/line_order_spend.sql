-- Each line with its product name, its order's total and that order's payments.
SELECT p.description AS product_name,
       o.total_amount,
       (SELECT SUM(pd.amount) FROM payment_details pd WHERE pd.order_id = o.order_id)
           AS total_spent
FROM order_lines l
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN shop_orders o ON o.order_id = l.order_id
