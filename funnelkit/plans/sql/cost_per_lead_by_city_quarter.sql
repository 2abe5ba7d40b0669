-- Spend per marketing lead per event quarter and city.
SELECT event_quarter AS quarter, city,
       CAST(coalesce(sum(value) FILTER (WHERE measure = 'marketing_spend'), 0) AS DECIMAL(38,6)) AS spend,
       CAST(coalesce(sum(value) FILTER (WHERE measure = 'leads'), 0) AS DOUBLE) AS leads,
       CASE WHEN coalesce(sum(value) FILTER (WHERE measure = 'leads'), 0) <> 0 THEN
            CAST(coalesce(sum(value) FILTER (WHERE measure = 'marketing_spend'), 0) AS DOUBLE) / CAST(sum(value) FILTER (WHERE measure = 'leads') AS DOUBLE) END AS cost_per_lead
FROM fact WHERE measure IN ('marketing_spend', 'leads') AND event_date IS NOT NULL
GROUP BY event_quarter, city
