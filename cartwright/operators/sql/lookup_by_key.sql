-- Stored order rows named by the order update feed.
SELECT * FROM shop_orders o
WHERE EXISTS (SELECT 1 FROM order_changes c WHERE c.order_id = o.order_id)
