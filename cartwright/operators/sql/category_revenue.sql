-- Revenue per sold category from lines of PAID orders, 0 when none.
SELECT p.category,
       SUM(CASE WHEN o.status = 'PAID' THEN l.quantity * p.price ELSE 0 END) AS revenue
FROM shop_orders o
JOIN order_lines l ON o.order_id = l.order_id
JOIN products p ON l.product_id = p.product_id
GROUP BY p.category
ORDER BY p.category
