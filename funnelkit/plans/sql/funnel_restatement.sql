-- Monthly totals of the fact as known before July 2024 beside the current ones.
WITH sides AS (
    SELECT event_month AS month, measure, value AS reported, NULL AS current FROM reported_fact WHERE event_date < DATE '2024-07-01'
    UNION ALL
    SELECT event_month, measure, NULL, value FROM fact WHERE event_date < DATE '2024-07-01'
),
totals AS (
    SELECT month, measure, coalesce(sum(reported), 0) AS reported, coalesce(sum(current), 0) AS current
    FROM sides GROUP BY month, measure
)
SELECT *, current - reported AS change, CAST(current - reported AS DOUBLE) / nullif(CAST(reported AS DOUBLE), 0) AS change_share FROM totals
