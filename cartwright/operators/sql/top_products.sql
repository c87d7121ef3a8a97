-- The ten catalogue products with the most units sold.
SELECT p.product_id, p.description, SUM(l.quantity) AS total_quantity
FROM order_lines l JOIN products p ON l.product_id = p.product_id
GROUP BY p.product_id, p.description
ORDER BY total_quantity DESC, p.product_id
LIMIT 10
