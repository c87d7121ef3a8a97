-- Highest catalogue price of every stored order row, NULL without priced lines.
SELECT o.order_id, o.user_id,
       (SELECT MAX(p.price)
        FROM products p JOIN order_lines op ON p.product_id = op.product_id
        WHERE op.order_id = o.order_id) AS most_expensive_product_price
FROM shop_orders o
