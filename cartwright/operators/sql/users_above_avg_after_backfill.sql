-- Owners above the mean recomputed order total, after the total backfill.
WITH o AS (
    SELECT o.user_id,
           CAST((SELECT SUM(l.quantity * p.price)
                 FROM order_lines l JOIN products p ON l.product_id = p.product_id
                 WHERE l.order_id = o.order_id) AS DECIMAL(10, 2)) AS total_amount
    FROM shop_orders o
)
SELECT user_id FROM o
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING SUM(total_amount) * (SELECT COUNT(total_amount) FROM o) > (SELECT SUM(total_amount) FROM o)
