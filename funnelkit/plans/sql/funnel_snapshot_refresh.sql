-- Rows and total of non-null values per measure of the fact.
SELECT measure, count(*) AS rows, CAST(sum(value) AS DECIMAL(38,6)) AS total FROM fact GROUP BY measure
