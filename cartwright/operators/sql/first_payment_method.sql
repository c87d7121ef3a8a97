-- The lowest stored payment method id per account.
SELECT user_id, MIN(payment_id) AS payment_id
FROM payment_methods WHERE user_id IS NOT NULL GROUP BY user_id
