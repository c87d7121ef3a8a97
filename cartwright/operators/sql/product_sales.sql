-- Units and value per catalogue product; unknown products form one NULL group.
SELECT p.product_id, p.description,
       SUM(l.quantity) AS total_quantity,
       SUM(l.quantity * p.price) AS total_sales
FROM products p
RIGHT JOIN order_lines l ON p.product_id = l.product_id
GROUP BY p.product_id, p.description
HAVING SUM(l.quantity) > 10
ORDER BY p.product_id NULLS LAST
