-- One row per sold line linked to a discount of more than 20 percent.
SELECT p.product_id, p.price, p.description, p.category, d.percent_value
FROM products p
JOIN order_lines l ON p.product_id = l.product_id
JOIN line_discounts ld ON l.order_product_id = ld.orderproduct_id
JOIN discounts d ON ld.discount_id = d.discount_id
WHERE d.percent_value > 20
