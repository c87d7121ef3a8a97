WITH RECURSIVE held AS (
         SELECT DISTINCT user_id, 'card' AS kind, card_number AS number FROM payment_methods
         WHERE user_id IS NOT NULL AND card_number <> ''
         UNION ALL
         SELECT DISTINCT user_id, 'account', account_num FROM payment_methods
         WHERE user_id IS NOT NULL AND account_num <> ''),
     links AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b
               FROM held a JOIN held b USING (kind, number) WHERE a.user_id <> b.user_id),
     reached AS (SELECT DISTINCT a AS user_id, a AS other FROM links
                 UNION SELECT user_id, b FROM reached JOIN links ON other = a)
SELECT user_id, min(other) AS group_id, count(*) AS n_accounts FROM reached GROUP BY user_id
