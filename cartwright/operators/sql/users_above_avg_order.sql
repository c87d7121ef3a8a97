-- Owners whose summed order totals exceed the mean single-order total.
SELECT o.user_id
FROM shop_orders o
WHERE o.user_id IS NOT NULL
GROUP BY o.user_id
HAVING SUM(o.total_amount) * (SELECT COUNT(total_amount) FROM shop_orders)
       > (SELECT SUM(total_amount) FROM shop_orders)
