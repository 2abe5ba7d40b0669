-- Distinct credited products and cities of the fact with their row counts.
SELECT 'product' AS dimension, product AS value, count(*) AS rows FROM fact WHERE product IS NOT NULL GROUP BY product
UNION ALL
SELECT 'city' AS dimension, city AS value, count(*) AS rows FROM fact WHERE city IS NOT NULL GROUP BY city
