-- Web traffic per event month on first-visit days and on return visits.
SELECT event_month AS month,
       CAST(coalesce(sum(value) FILTER (WHERE cohort_date = event_date), 0) AS DOUBLE) AS new_visits,
       CAST(coalesce(sum(value) FILTER (WHERE NOT coalesce(cohort_date = event_date, false)), 0) AS DOUBLE) AS returning_visits
FROM fact WHERE measure = 'web_traffic' GROUP BY event_month
