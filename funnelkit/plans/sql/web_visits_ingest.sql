-- Distinct valid visit rows with their copy counts.
SELECT visitor_id, visit_date, unit, city, product, is_paid, loaded_at, count(*) AS copies
FROM web_visits
WHERE visit_date IS NOT NULL AND loaded_at IS NOT NULL
  AND loaded_at >= CAST(visit_date AS TIMESTAMP) AT TIME ZONE 'UTC'
  AND (is_paid IS NULL OR is_paid IN (0, 1))
GROUP BY ALL
