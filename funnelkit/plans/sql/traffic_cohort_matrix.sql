-- Web traffic per first-visit month and event month.
SELECT cohort_month, event_month,
       CAST((year(event_month) - year(cohort_month)) * 12 + month(event_month) - month(cohort_month) AS INTEGER) AS months_after,
       CAST(sum(value) AS DOUBLE) AS traffic
FROM fact WHERE measure = 'web_traffic' GROUP BY cohort_month, event_month
