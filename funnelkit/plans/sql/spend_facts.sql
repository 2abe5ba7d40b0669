-- The marketing_spend rows of the fact.
SELECT * FROM fact WHERE measure = 'marketing_spend'
