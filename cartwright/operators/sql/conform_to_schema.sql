-- Catalogue rows with empty text turned into NULL.
SELECT product_id, price, NULLIF(description, '') AS description,
       NULLIF(category, '') AS category, created_at, updated_at
FROM products
