WITH links AS (SELECT DISTINCT orderproduct_id, discount_id FROM line_discounts),
     off AS (SELECT orderproduct_id, sum(greatest(coalesce(percent_value, 0), 0)) AS pct,
                    sum(greatest(coalesce(amount, 0), 0)) AS amt
             FROM links JOIN discounts USING (discount_id) GROUP BY orderproduct_id),
     lines AS (SELECT order_id, quantity * price AS v,
                      least(100 * quantity * price,
                            quantity * price * coalesce(pct, 0) + 100 * coalesce(amt, 0)) AS cents
               FROM order_lines JOIN products USING (product_id)
               LEFT JOIN off ON orderproduct_id = order_product_id),
     totals AS (SELECT order_id, sum(v)::DECIMAL(38,2) AS gross,
                       (sum(cents)::DECIMAL(36,0) * 0.01)::DECIMAL(38,2) AS taken
                FROM lines GROUP BY order_id)
SELECT order_id, gross AS gross_total, taken AS discount_total, gross - taken AS net_total
FROM (SELECT DISTINCT order_id FROM shop_orders) LEFT JOIN totals USING (order_id)
