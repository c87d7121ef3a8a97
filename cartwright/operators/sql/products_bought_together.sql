WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_lines JOIN products USING (product_id)),
     sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
     pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
               FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
               GROUP BY ALL)
SELECT product_a, product_b, n_orders,
       n_orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
