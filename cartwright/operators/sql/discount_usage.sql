-- Distinct linked order lines, their units and their catalogue value per stored discount.
WITH links AS (
    SELECT DISTINCT orderproduct_id, discount_id FROM line_discounts
), lines AS (
    SELECT DISTINCT order_product_id, quantity, product_id FROM order_lines
), used AS (
    SELECT k.discount_id, COUNT(*) AS n_lines, SUM(l.quantity) AS units,
           SUM(l.quantity * p.price) AS sales_value
    FROM links k
    JOIN lines l ON l.order_product_id = k.orderproduct_id
    LEFT JOIN products p ON p.product_id = l.product_id
    GROUP BY k.discount_id
)
SELECT d.discount_id, d.discount_type,
       COALESCE(u.n_lines, 0) AS n_lines,
       COALESCE(u.units, 0) AS units,
       COALESCE(u.sales_value, 0) AS sales_value
FROM discounts d
LEFT JOIN used u ON u.discount_id = d.discount_id
ORDER BY d.discount_id
