-- Wins of each monthly lead cohort up to June 2024, grown as older cohorts grew.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY modified_at DESC) AS rn FROM deals) WHERE rn = 1
), wins AS (
    SELECT date_trunc('month', contact_create_date)::DATE AS cohort_month,
           greatest(date_diff('month', date_trunc('month', contact_create_date), date_trunc('month', close_date)), 0) AS age
    FROM cur WHERE pipeline_stage = 'Closed Won' AND acquisition_channel = 'Marketing'
        AND contact_create_date IS NOT NULL AND date_trunc('month', close_date) <= DATE '2024-06-01'
), cohorts AS (
    SELECT m::DATE AS cohort_month, date_diff('month', m, TIMESTAMP '2024-06-01') AS age_months
    FROM (SELECT unnest(generate_series((SELECT min(cohort_month) FROM wins)::TIMESTAMP, TIMESTAMP '2024-06-01', INTERVAL 1 MONTH)) AS m)
), growth AS (
    SELECT a.age_months AS a,
           coalesce(count(*) FILTER (w.age <= a.age_months + 1)::DOUBLE / nullif(count(*) FILTER (w.age <= a.age_months), 0), 1) AS g
    FROM cohorts a JOIN cohorts c ON c.age_months >= a.age_months + 1 JOIN wins w ON w.cohort_month = c.cohort_month
    GROUP BY a.age_months
)
SELECT c.cohort_month, c.age_months::INT AS age_months, (SELECT count(*) FROM wins w WHERE w.cohort_month = c.cohort_month) AS won,
       (SELECT count(*) FROM wins w WHERE w.cohort_month = c.cohort_month)
           * coalesce((SELECT product(g) FROM growth WHERE a >= c.age_months), 1) AS expected_won
FROM cohorts c
