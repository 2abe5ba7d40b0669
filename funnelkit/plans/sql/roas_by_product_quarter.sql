-- Won contract value over spend per event quarter and credited product.
SELECT event_quarter AS quarter, product,
       CAST(coalesce(sum(value) FILTER (WHERE measure = 'marketing_spend'), 0) AS DECIMAL(38,6)) AS spend,
       CAST(coalesce(sum(value) FILTER (WHERE measure = 'deal_revenue'), 0) AS DECIMAL(38,6)) AS revenue,
       CASE WHEN coalesce(sum(value) FILTER (WHERE measure = 'marketing_spend'), 0) <> 0 THEN
            CAST(coalesce(sum(value) FILTER (WHERE measure = 'deal_revenue'), 0) AS DOUBLE) / CAST(sum(value) FILTER (WHERE measure = 'marketing_spend') AS DOUBLE) END AS roas
FROM fact WHERE measure IN ('marketing_spend', 'deal_revenue') AND event_date IS NOT NULL
GROUP BY event_quarter, product
