-- Distinct submitted discount rows that break a rule, with the rule's code.
SELECT DISTINCT seq, discount_id,
       CAST(CASE
           WHEN percent_value > 100 THEN -20001
           WHEN NOT COALESCE(amount > 0, FALSE) AND NOT COALESCE(percent_value > 0, FALSE)
               THEN -20002
           WHEN length(NULLIF(discount_type, '')) < 3
                OR length(NULLIF(description, '')) < 3 THEN -20003
           WHEN start_on >= ends_on THEN -20004
       END AS INTEGER) AS error_code
FROM discount_changes
WHERE percent_value > 100
   OR (NOT COALESCE(amount > 0, FALSE) AND NOT COALESCE(percent_value > 0, FALSE))
   OR length(NULLIF(discount_type, '')) < 3 OR length(NULLIF(description, '')) < 3
   OR start_on >= ends_on
