-- The leads rows of the fact.
SELECT * FROM fact WHERE measure = 'leads'
