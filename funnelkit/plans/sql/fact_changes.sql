-- Multiset difference of the fact as known before July 2024 and the current one.
WITH copies AS (
    SELECT * EXCLUDE (side), sum(side) AS more
    FROM (SELECT *, -1 AS side FROM reported_fact UNION ALL SELECT *, 1 FROM fact)
    GROUP BY ALL
)
SELECT * EXCLUDE (more), CASE WHEN more > 0 THEN 'added' ELSE 'removed' END AS change, abs(more) AS copies
FROM copies WHERE more <> 0
