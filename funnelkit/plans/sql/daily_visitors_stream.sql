-- Distinct visitors (a null id counting as one) and rows per visit day and city.
SELECT visit_date, city,
       count(DISTINCT visitor_id) + max(CASE WHEN visitor_id IS NULL THEN 1 ELSE 0 END) AS visitors,
       count(*) AS rows
FROM web_visits GROUP BY visit_date, city
