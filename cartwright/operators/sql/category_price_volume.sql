-- Per category: exact mean price over sold line rows (half away from zero,
-- 2 places) and units sold, above a unit threshold of 5.
WITH g AS (
    SELECT p.category, SUM(p.price)::HUGEINT AS s, COUNT(*)::HUGEINT AS n,
           SUM(l.quantity) AS total_quantity
    FROM products p JOIN order_lines l ON p.product_id = l.product_id
    GROUP BY p.category
    HAVING SUM(l.quantity) > 5
), q AS (
    SELECT category, total_quantity, (2 * s * 100 + n) // (2 * n) AS cents FROM g
)
SELECT category,
       CAST(CAST(cents // 100 AS VARCHAR) || '.' || LPAD(CAST(cents % 100 AS VARCHAR), 2, '0')
            AS DECIMAL(38, 2)) AS avg_price,
       total_quantity
FROM q
