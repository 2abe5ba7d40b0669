-- Leads per event month up to day 19, beside the full month.
SELECT event_month AS month,
       CAST(coalesce(sum(value) FILTER (WHERE day_of_month <= 19), 0) AS DOUBLE) AS leads_to_date,
       CAST(coalesce(sum(value), 0) AS DOUBLE) AS leads_full,
       CASE WHEN coalesce(sum(value), 0) <> 0 THEN
            CAST(coalesce(sum(value) FILTER (WHERE day_of_month <= 19), 0) AS DOUBLE) / CAST(sum(value) AS DOUBLE) END AS to_date_share
FROM fact WHERE event_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30' AND measure = 'leads'
GROUP BY event_month
