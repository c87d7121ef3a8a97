-- (account, order) once per distinct product at the catalogue's top price.
SELECT u.user_id, o.order_id
FROM shop_users u
JOIN shop_orders o ON u.user_id = o.user_id
JOIN order_lines l ON o.order_id = l.order_id
JOIN products p ON l.product_id = p.product_id
GROUP BY u.user_id, o.order_id, p.product_id
HAVING MAX(p.price) = (SELECT MAX(price) FROM products)
