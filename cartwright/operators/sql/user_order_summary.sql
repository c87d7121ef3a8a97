-- Per account: distinct paid-for orders and summed payment amounts.
SELECT u.user_id,
       COUNT(DISTINCT o.order_id) AS num_orders,
       SUM(p.amount) AS total_amount
FROM shop_users u
JOIN shop_orders o ON o.user_id = u.user_id
JOIN payment_details p ON p.order_id = o.order_id
GROUP BY u.user_id
