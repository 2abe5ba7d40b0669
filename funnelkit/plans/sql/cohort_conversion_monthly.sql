-- Leads, opportunities, wins and revenue per lead-cohort month.
SELECT cohort_month,
       CAST(coalesce(sum(value) FILTER (WHERE measure = 'leads'), 0) AS DOUBLE) AS leads,
       CAST(coalesce(sum(value) FILTER (WHERE measure = 'opptys'), 0) AS DOUBLE) AS opptys,
       CAST(coalesce(sum(value) FILTER (WHERE measure = 'won'), 0) AS DOUBLE) AS won,
       CAST(coalesce(sum(value) FILTER (WHERE measure = 'deal_revenue'), 0) AS DECIMAL(38,6)) AS deal_revenue,
       CASE WHEN coalesce(sum(value) FILTER (WHERE measure = 'leads'), 0) <> 0 THEN
            CAST(coalesce(sum(value) FILTER (WHERE measure = 'won'), 0) AS DOUBLE) / CAST(sum(value) FILTER (WHERE measure = 'leads') AS DOUBLE) END AS lead_to_won
FROM fact WHERE measure IN ('leads', 'opptys', 'won', 'deal_revenue') AND cohort_month IS NOT NULL
GROUP BY cohort_month
