WITH orders AS (
         SELECT order_id, date_trunc('month', created_at)::DATE AS month, status, user_id
         FROM shop_orders
         QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC NULLS LAST,
             status DESC NULLS LAST, total_amount DESC NULLS LAST, created_at DESC NULLS LAST,
             user_id DESC NULLS LAST, payment_det_id DESC NULLS LAST) = 1),
     lines AS (
         SELECT order_product_id, any_value(order_id) AS order_id, any_value(product_id) AS product_id,
                any_value(quantity) AS quantity
         FROM order_lines GROUP BY order_product_id)
SELECT grouping(month) = 1 AS all_months, grouping(category) = 1 AS all_categories,
       grouping(status) = 1 AS all_statuses, month, category, status,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT user_id) AS n_buyers,
       sum(quantity)::BIGINT AS units, sum(quantity * price)::BIGINT AS sales
FROM lines JOIN products USING (product_id) JOIN orders USING (order_id)
GROUP BY CUBE (month, category, status)
