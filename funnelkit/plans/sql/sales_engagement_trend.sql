-- Engagements per month and engagement type in the window.
SELECT CAST(date_trunc('month', engagement_date) AS DATE) AS month, engagement_type, CAST(sum(engagements) AS BIGINT) AS engagements
FROM sales_detail
WHERE engagement_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30' AND product IS NOT NULL AND city IS NOT NULL
GROUP BY ALL
