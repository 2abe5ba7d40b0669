-- The whole fact.
SELECT * FROM fact
