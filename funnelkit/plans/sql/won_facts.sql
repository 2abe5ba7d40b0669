-- The won rows of the fact.
SELECT * FROM fact WHERE measure = 'won'
