WITH due AS (SELECT order_id, sum(quantity * price) AS due FROM order_lines JOIN products USING (product_id)
             WHERE order_id IN (SELECT order_id FROM shop_orders) GROUP BY order_id),
     bills AS (SELECT order_id, sum(amount) AS billed,
                      coalesce(sum(amount) FILTER (status = 'PAID'), 0) AS paid
               FROM payment_details GROUP BY order_id)
SELECT order_id, due::BIGINT AS due, billed::BIGINT AS billed, coalesce(paid, 0)::BIGINT AS paid,
       (coalesce(billed, 0) - coalesce(due, 0))::BIGINT AS difference
FROM due FULL JOIN bills USING (order_id) WHERE due IS DISTINCT FROM billed
