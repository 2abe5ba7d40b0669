-- The web_traffic rows of the fact.
SELECT * FROM fact WHERE measure = 'web_traffic'
