-- Cities with more than one distinct complete (country, region) pair.
WITH c AS (
    SELECT city, count(DISTINCT (country, region)) AS pairs, string_agg(DISTINCT region, ', ' ORDER BY region) AS regions
    FROM geo WHERE city IS NOT NULL AND country IS NOT NULL AND region IS NOT NULL GROUP BY city
)
SELECT c.city, c.pairs, c.regions, (SELECT count(*) FROM geo g WHERE g.city = c.city) AS locations
FROM c WHERE c.pairs >= 2
