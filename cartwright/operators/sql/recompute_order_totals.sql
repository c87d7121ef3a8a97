-- Every stored order row with its total recomputed from lines and current prices.
SELECT o.order_id, o.status,
       CAST((SELECT SUM(l.quantity * p.price)
             FROM order_lines l JOIN products p ON l.product_id = p.product_id
             WHERE l.order_id = o.order_id) AS DECIMAL(10, 2)) AS total_amount,
       o.created_at, o.modified_at, o.user_id, o.payment_det_id
FROM shop_orders o
