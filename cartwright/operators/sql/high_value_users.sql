-- Owners with at least 10 order rows or more than 1000 in linked payments.
WITH user_orders AS (
    SELECT o.user_id, COUNT(*) AS order_count, SUM(p.amount) AS money_spent
    FROM shop_orders o
    LEFT JOIN payment_details p ON o.payment_det_id = p.payment_det_id
    GROUP BY o.user_id
)
SELECT user_id FROM user_orders WHERE order_count >= 10 OR money_spent > 1000
