WITH pairs AS (SELECT user_id, order_id, max(created_at) AS ordered_at FROM shop_orders
               WHERE user_id IN (SELECT user_id FROM shop_users) GROUP BY ALL),
     paid AS (SELECT order_id, sum(amount) AS paid FROM payment_details GROUP BY order_id),
     accounts AS (SELECT user_id, max(ordered_at) AS last_order_at, count(*) AS n_orders,
                         coalesce(sum(paid), 0)::BIGINT AS spend
                  FROM pairs LEFT JOIN paid USING (order_id) GROUP BY user_id)
SELECT user_id, last_order_at, n_orders, spend,
       (1 + 5 * (rank() OVER (ORDER BY last_order_at NULLS FIRST) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM accounts
