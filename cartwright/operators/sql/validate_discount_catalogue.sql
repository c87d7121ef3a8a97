-- Stored discounts that break a discount rule.
WITH coded AS (
    SELECT discount_id,
           CAST(CASE
               WHEN percent_value > 100 THEN -20001
               WHEN NOT COALESCE(amount > 0, FALSE) AND NOT COALESCE(percent_value > 0, FALSE)
                   THEN -20002
               WHEN length(NULLIF(discount_type, '')) < 3
                    OR length(NULLIF(description, '')) < 3 THEN -20003
               WHEN start_on >= ends_on THEN -20004
           END AS INTEGER) AS error_code
    FROM discounts
)
SELECT discount_id, error_code,
       CASE error_code
           WHEN -20001 THEN 'Discount percent_value cannot be greater than 100'
           WHEN -20002 THEN 'Discount must have a non-zero, positive value for amount or percent_value'
           WHEN -20003 THEN 'Discount type and description characters length cannot be less than 3'
           WHEN -20004 THEN 'Discount starting date cannot be after or on the same day as ending date'
       END AS error_msg
FROM coded
WHERE error_code IS NOT NULL
