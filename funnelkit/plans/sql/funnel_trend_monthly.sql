-- Monthly event trend: truncated measure totals and conversions from them.
WITH t AS (
    SELECT event_month AS month,
           coalesce(CAST(trunc(sum(value) FILTER (WHERE measure = 'marketing_spend')) AS BIGINT), 0) AS marketing_spend,
           coalesce(CAST(trunc(sum(value) FILTER (WHERE measure = 'web_traffic')) AS BIGINT), 0) AS web_traffic,
           coalesce(CAST(trunc(sum(value) FILTER (WHERE measure = 'leads')) AS BIGINT), 0) AS leads,
           coalesce(CAST(trunc(sum(value) FILTER (WHERE measure = 'opptys')) AS BIGINT), 0) AS opptys,
           coalesce(CAST(trunc(sum(value) FILTER (WHERE measure = 'tour_created')) AS BIGINT), 0) AS tour_created,
           coalesce(CAST(trunc(sum(value) FILTER (WHERE measure = 'tour_scheduled')) AS BIGINT), 0) AS tour_scheduled,
           coalesce(CAST(trunc(sum(value) FILTER (WHERE measure = 'won')) AS BIGINT), 0) AS won,
           coalesce(CAST(trunc(sum(value) FILTER (WHERE measure = 'deal_revenue')) AS BIGINT), 0) AS deal_revenue
    FROM fact
    WHERE event_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30'
    GROUP BY 1
)
SELECT *,
       CASE WHEN web_traffic <> 0 THEN CAST(leads AS DOUBLE) / web_traffic END AS visit_conversion,
       CASE WHEN leads <> 0 THEN CAST(opptys AS DOUBLE) / leads END AS lead_to_oppty_conversion,
       CASE WHEN leads <> 0 THEN CAST(won AS DOUBLE) / leads END AS lead_to_won_conversion
FROM t
