-- Payments and paid amount per payment type; missing or unknown methods form one NULL group.
SELECT m.pay_type, COUNT(*) AS n_payments, SUM(d.amount) AS total_amount
FROM payment_details d
LEFT JOIN payment_methods m ON m.payment_id = d.payment_id
GROUP BY m.pay_type
ORDER BY m.pay_type NULLS LAST
