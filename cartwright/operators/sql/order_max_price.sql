-- Highest catalogue price per order with a known owner.
SELECT o.order_id, u.user_id, MAX(p.price) AS max_price
FROM shop_orders o
JOIN shop_users u ON o.user_id = u.user_id
JOIN order_lines op ON o.order_id = op.order_id
JOIN products p ON op.product_id = p.product_id
GROUP BY o.order_id, u.user_id
ORDER BY o.order_id
