-- Weekly first-visit cohorts and the share of their visitors active in each later week.
WITH firsts AS (
    SELECT visitor_id, CAST(date_trunc('week', min(visit_date)) AS DATE) AS cohort FROM web_visits GROUP BY visitor_id
),
active AS (
    SELECT DISTINCT visitor_id, CAST(date_trunc('week', visit_date) AS DATE) AS period FROM web_visits
),
counts AS (
    SELECT f.cohort, CAST((a.period - f.cohort) / 7 AS INTEGER) AS periods_after, count(*) AS visitors
    FROM active a JOIN firsts f ON f.visitor_id IS NOT DISTINCT FROM a.visitor_id
    GROUP BY 1, 2
)
SELECT c.cohort AS cohort_week, c.periods_after, c.visitors, s.visitors AS cohort_size,
       CAST(c.visitors AS DOUBLE) / s.visitors AS retention
FROM counts c JOIN counts s ON s.cohort = c.cohort AND s.periods_after = 0
