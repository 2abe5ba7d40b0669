-- Leads of the monthly trend with the first and last month of the series.
WITH t AS (
    SELECT event_month AS month, coalesce(CAST(trunc(sum(value) FILTER (WHERE measure = 'leads')) AS BIGINT), 0) AS leads
    FROM fact WHERE event_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30' GROUP BY 1
)
SELECT month, leads, min(month) OVER () AS first_month, max(month) OVER () AS last_month FROM t
