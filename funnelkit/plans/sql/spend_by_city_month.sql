-- Exact marketing spend per event month and city.
SELECT event_month AS month, city, CAST(sum(value) AS DECIMAL(38,6)) AS spend, count(*) AS rows
FROM fact WHERE measure = 'marketing_spend' GROUP BY event_month, city
