-- First visit date of every visitor, its periods, and its row count.
SELECT visitor_id, min(visit_date) AS cohort_date,
       CAST(date_trunc('week', min(visit_date)) AS DATE) AS cohort_week,
       CAST(date_trunc('month', min(visit_date)) AS DATE) AS cohort_month,
       CAST(date_trunc('quarter', min(visit_date)) AS DATE) AS cohort_quarter,
       count(*) AS visits
FROM web_visits GROUP BY visitor_id
