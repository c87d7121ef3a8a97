-- Discount catalogue after applying the submitted rows that pass the rules.
WITH ch AS (SELECT DISTINCT * FROM discount_changes),
ok AS (
    SELECT * FROM ch
    WHERE NOT COALESCE(percent_value > 100, FALSE)
      AND (COALESCE(amount > 0, FALSE) OR COALESCE(percent_value > 0, FALSE))
      AND NOT COALESCE(length(NULLIF(discount_type, '')) < 3, FALSE)
      AND NOT COALESCE(length(NULLIF(description, '')) < 3, FALSE)
      AND NOT COALESCE(start_on >= ends_on, FALSE)
),
last AS (
    SELECT * FROM (
        SELECT ok.*, row_number() OVER (PARTITION BY discount_id ORDER BY seq DESC) AS rn,
               first_value(changed_at) OVER (PARTITION BY discount_id ORDER BY seq) AS first_at
        FROM ok
    ) WHERE rn = 1
)
SELECT COALESCE(d.discount_id, l.discount_id) AS discount_id,
       CASE WHEN l.seq IS NULL THEN d.description ELSE l.description END AS description,
       CASE WHEN l.seq IS NULL THEN d.discount_type ELSE l.discount_type END AS discount_type,
       CASE WHEN l.seq IS NULL THEN d.percent_value ELSE l.percent_value END AS percent_value,
       CASE WHEN l.seq IS NULL THEN d.amount ELSE l.amount END AS amount,
       CASE WHEN l.seq IS NULL THEN d.status ELSE l.status END AS status,
       CASE WHEN l.seq IS NULL THEN d.start_on ELSE l.start_on END AS start_on,
       CASE WHEN l.seq IS NULL THEN d.ends_on ELSE l.ends_on END AS ends_on,
       CASE WHEN d.discount_id IS NULL THEN l.first_at ELSE d.created_at END AS created_at,
       CASE WHEN l.seq IS NULL THEN d.modified_at ELSE l.changed_at END AS modified_at
FROM discounts d FULL JOIN last l ON d.discount_id = l.discount_id
