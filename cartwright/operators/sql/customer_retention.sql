WITH months AS (SELECT DISTINCT user_id, date_trunc('month', created_at)::DATE AS m
                FROM shop_orders WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
     firsts AS (SELECT user_id, min(m) AS c FROM months GROUP BY user_id),
     sizes AS (SELECT c, count(*) AS n FROM firsts GROUP BY c)
SELECT c AS cohort_month, date_diff('month', c, m)::INT AS months_since, count(*) AS n_users,
       any_value(n) AS cohort_users, count(*)::DOUBLE / any_value(n) AS retention
FROM months JOIN firsts USING (user_id) JOIN sizes USING (c) GROUP BY c, m
